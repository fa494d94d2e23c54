"""Jobs whose stored results grow or are shared: packing, daily clients, the follow graph, replaced files."""

import datetime
import random
from collections import defaultdict

import pytest

from conftest import duck_for, tables_dir
from helpers import rows_of
from tallyloom.operators import daily_clients as D
from tallyloom.operators import logs as L
from tallyloom.operators.packing import pack_lines
from tallyloom.plans import graph, jobs, logs
from tallyloom.sources import sinks
from tallyloom.sources.graphs import read_graph, write_graph
from tallyloom.sources.keyvalue import read_pairs, write_pairs

LOG = "entry_id long, received_at timestamp, logged_at timestamp, line string"


def at(day, hour=12, minute=0):
    return datetime.datetime(2026, 3, day, hour, minute)


# packing

@pytest.mark.parametrize("seed", range(4))
def test_outputs_are_full_and_keep_files_together(spark, seed):
    draw, target = random.Random(seed), 100
    widths = [(1, 20), (30, 48), (20, 110), (1, 110)][seed]
    files = {f"d/{n}": ["x" * (draw.randint(*widths) - 1)] * draw.choice([1, 1, 1, 2, 9]) for n in range(41)}
    rows = [(n, path, line) for n, (path, line) in enumerate((p, text) for p, t in files.items() for text in [*t, ""])]
    packed = pack_lines(spark.createDataFrame(rows, "line_id long, path string, line string"), target)
    outputs, places, lines = defaultdict(list), defaultdict(set), defaultdict(int)
    for path, line, output in rows_of(packed.lines):
        outputs[output].append(len(line) + 1)
        places[path].add(output)
        lines[output, path] += 1
    assert set(outputs) == set(range(len(outputs)))
    assert all(sum(o) <= target or len(o) == 1 for o in outputs.values())
    assert sum(2 * sum(o) < target for o in outputs.values()) <= 1
    kept = {p: [line for line in t if line] for p, t in files.items()}
    assert {p for p, t in kept.items() if t} == set(places)
    assert all(len(places[p]) == 1 for p, t in kept.items() if t and sum(len(x) + 1 for x in t) <= target)
    assert sorted(lines.items()) == sorted(((r.output, r.path), r.lines) for r in packed.contents.collect())
    assert sum(lines.values()) == sum(map(len, kept.values()))


def test_packed_corpus_is_stored_one_file_per_output(spark, scratch):
    for _ in range(2):  # the second run replaces the first
        jobs.pack_corpus_by_size(spark, tables_dir("odd"), scratch, target_bytes=5000)
    stored = spark.read.parquet(f"{scratch}/files")
    found = stored.selectExpr("output", "_metadata.file_path f").distinct().groupBy("output").count()
    assert {r["count"] for r in found.collect()} == {1}
    lines = duck_for("odd").execute("SELECT count(*) FROM corpus_lines WHERE line <> ''").fetchone()[0]
    assert stored.count() == lines == spark.read.parquet(f"{scratch}/contents").agg({"lines": "sum"}).first()[0]


@pytest.mark.parametrize("fmt", ["parquet", "sequence"])
def test_key_value_files_are_replaced(spark, scratch, fmt):
    for text in ("old", "new"):
        write_pairs(spark.createDataFrame([("k", text)], "a string, b string"), f"{scratch}/pairs", "a", "b", fmt)
    assert rows_of(read_pairs(spark, f"{scratch}/pairs", fmt=fmt)) == [("k", "new")]


# clients of any period

def test_every_period_is_close_to_the_exact_count(spark):
    exact = {(f, last): n for f, last, n in duck_for("sf0.01").execute(logs.EXACT_IPS_BY_PERIOD_SQL).fetchall()}
    found = {(r.first_day, r.last_day): r.ips for r in logs.distinct_ips_by_period(spark, tables_dir("sf0.01")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 100 else 0) for k, n in exact.items())


def test_summaries_take_late_and_repeated_deliveries(spark, scratch):
    rows = [(n, at(5), at(1 + n % 3), f"10.0.0.{n % 40} get /") for n in range(90)] + [(99, at(5), at(2), "broken")]
    parts = [rows[60:], rows[:60], rows[30:70]]
    for n, part in enumerate(parts):
        spark.createDataFrame(part, LOG).write.parquet(f"{scratch}/in{n}/access_log.parquet")
        jobs.daily_client_summaries(spark, f"{scratch}/in{n}", f"{scratch}/days", f"{scratch}/bad{n}")
    stored = spark.read.parquet(f"{scratch}/days")
    assert stored.count() == 3
    seen = {d: {n % 40 for n in range(90) if 1 + n % 3 == d} for d in (1, 2, 3)}
    for first, last in ((1, 1), (1, 3), (2, 3), (3, 9), (8, 9)):
        jobs.clients_in_period(spark, f"{scratch}/days", f"{scratch}/out", f"2026-03-0{first}", f"2026-03-0{last}")
        expected = len(set().union(*(seen.get(d, set()) for d in range(first, last + 1))))
        assert spark.read.parquet(f"{scratch}/out").first().ips == expected
    assert spark.read.parquet(f"{scratch}/bad0").first().entry_id == 99
    assert D.clients_in_every_period(stored.limit(0)).count() == 0


# stored follow graph

def test_rank_and_hops_read_the_stored_graph(spark, scratch):
    tables, stored = tables_dir("sf0.01"), f"{scratch}/graph"
    jobs.follow_graph_store(spark, tables, stored, f"{scratch}/bad")
    source = graph.busiest_user(spark, tables)
    assert sorted(rows_of(graph.hops_from_user(spark, tables, source, stored))) == sorted(
        rows_of(graph.hops_from_user(spark, tables, source)))
    ranks = [{r.user: r.rank for r in graph.follow_rank(spark, tables, s).collect()} for s in (None, stored)]
    assert ranks[0].keys() == ranks[1].keys()
    assert all(abs(ranks[1][u] - r) < 1e-9 for u, r in ranks[0].items())
    assert spark.read.parquet(f"{scratch}/bad").columns == ["line_id", "line"]


def test_stored_graph_is_replaced_and_grouped_without_a_shuffle(spark, scratch):
    for edges in ([("a", "b")], [("a", "b"), ("b", "c")]):
        write_graph(spark.createDataFrame(edges, "src string, dst string"), f"{scratch}/graph", 4)
    stored = read_graph(spark, f"{scratch}/graph")
    assert sorted(rows_of(stored)) == [("a", "b"), ("b", "c")]
    assert "Exchange" not in stored.groupBy("src").count()._jdf.queryExecution().executedPlan().toString()


# unusual log records

def test_sizes_too_large_for_a_number_count_as_none(spark):
    rows = [(1, at(1), at(1), "ip get /a 200 " + "9" * 20), (2, at(1), at(1), "ip get /a 500 7"), (3, at(1), at(1), "ip get /a 200 x")]
    health = L.path_daily_health(L.parse_web_requests(spark.createDataFrame(rows, LOG)).accepted).first()
    assert (health.requests, health.failed, health.bytes) == (3, 1, 7)


def test_archive_of_an_empty_log(spark, scratch):
    spark.createDataFrame([], LOG).write.parquet(f"{scratch}/access_log.parquet")
    assert logs.access_log_archive(spark, scratch).count() == 0


@pytest.mark.parametrize("lost_after", range(5))
def test_archive_is_whole_after_a_run_lost_between_moves(spark, scratch, monkeypatch, lost_after):
    def deliver(name, rows):
        spark.createDataFrame(rows, LOG).write.parquet(f"{scratch}/{name}/access_log.parquet")
        jobs.access_log_archive(spark, f"{scratch}/{name}", f"{scratch}/archive")

    def stored():
        return sorted(r.entry_id for r in spark.read.parquet(f"{scratch}/archive").collect())

    deliver("first", [(1, at(1), at(1), "a get"), (2, at(2), at(2), "a get")])
    moves, move = [], sinks._move

    def lost(*args):  # neither this move nor any attempt to take it back happens
        if len(moves) >= lost_after:
            raise KeyboardInterrupt
        moves.append(move(*args))

    monkeypatch.setattr(sinks, "_move", lost)
    with pytest.raises(KeyboardInterrupt):
        deliver("second", [(3, at(2), at(1), "b get"), (4, at(2), at(2), "b get"), (5, at(3), at(3), "b get")])
    monkeypatch.undo()
    assert sinks.undo_unfinished(spark, f"{scratch}/archive") == 1
    assert stored() == [1, 2]
    deliver("third", [(6, at(3), at(2), "c get")])
    assert stored() == [1, 2, 6]
