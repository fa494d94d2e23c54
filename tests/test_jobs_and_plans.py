"""Standalone jobs write the promised layouts and order; plans stay JVM-side."""

import glob
import os

import pytest

from conftest import tables_dir
from tallyloom.plans import corpus, graph, jobs, logs, staff
from tallyloom.sources.keyvalue import read_pairs, write_pairs


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_total_sort_writes_five_ordered_files(spark, scratch):
    out = os.path.join(scratch, "sorted")
    jobs.total_sort_numbers(spark, tables_dir("sf0.001"), out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 5
    lines = _lines(out)
    assert lines == sorted(set(lines), key=lambda s: s.encode("utf-8"))


def test_rate_bands_are_ordered_per_band(spark, scratch):
    out = os.path.join(scratch, "bands")
    jobs.hero_rate_bands(spark, tables_dir("odd"), out, os.path.join(scratch, "q"))
    for band in ("0", "1", "2"):
        rates = [float(x.rsplit("=", 1)[1]) for x in _lines(os.path.join(out, f"band={band}"))]
        assert rates == sorted(rates)
    rejected = spark.read.parquet(os.path.join(scratch, "q")).count()
    total = spark.read.parquet(os.path.join(tables_dir("odd"), "rate_lines.parquet")).count()
    banded = sum(len(_lines(os.path.join(out, f"band={b}"))) for b in ("0", "1", "2"))
    assert rejected + banded == total


def test_word_counts_job_reports_counters(spark, scratch):
    out = os.path.join(scratch, "wc")
    result = jobs.word_file_counts(spark, tables_dir("sf0.001"), out)
    counters = corpus.corpus_counters(spark, tables_dir("sf0.001")).first()
    assert (result["lines"], result["words"]) == (counters.lines, counters.words)
    lines = _lines(out)
    assert len(lines) == corpus.word_file_counts(spark, tables_dir("sf0.001")).count()
    assert all("\t" in x and "---" in x for x in lines)


def test_compact_then_index_equals_direct_index(spark, scratch):
    out = os.path.join(scratch, "pipeline")
    jobs.compact_then_index(spark, tables_dir("sf0.001"), out)
    pairs = read_pairs(spark, os.path.join(out, "compacted"), "file", "line")
    assert pairs.count() == corpus.non_empty_corpus_lines(spark, tables_dir("sf0.001")).count()
    assert len(_lines(os.path.join(out, "index"))) == corpus.inverted_index(spark, tables_dir("sf0.001")).count()


def test_sequence_file_round_trip(spark, scratch):
    # Made-up pairs, with blanks and non-ASCII text.
    df = spark.createDataFrame([("a b+c.txt", "x"), ("é.txt", " "), ("a b+c.txt", "x")], "file string, line string")
    path = os.path.join(scratch, "seq")
    write_pairs(df, path, "file", "line", fmt="sequence")
    back = read_pairs(spark, path, "file", "line", fmt="sequence")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_lookup_job_prints_null_and_shuffle_job_prints_empty(spark, scratch):
    bc, sh = os.path.join(scratch, "bc"), os.path.join(scratch, "sh")
    jobs.department_lookup_broadcast(spark, tables_dir("odd"), bc)
    jobs.department_lookup_shuffle(spark, tables_dir("odd"), sh)
    assert any(x.endswith("\tnull") for x in _lines(bc))
    assert any(x.endswith("\t") for x in _lines(sh))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(logs.requests_per_ip(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(staff.filter_users(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,10)]" in plan


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    for query in (corpus.top_three_files_per_word, corpus.inverted_index, logs.requests_per_ip_action,
                  graph.common_followee_counts, graph.follow_suggestions, graph.follow_triangles,
                  staff.department_lookup_broadcast):
        plan = _plan(query(spark, tables_dir("sf0.001")))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (query.__name__, bad)


def test_top_per_group_limits_before_shuffle(spark):
    plan = _plan(corpus.top_three_files_per_word(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def _write_avro(spark, path, contents):
    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(
        '{"type":"record","name":"EmployeeRecord","fields":[{"name":"content","type":"string"}]}')
    writer = jvm.org.apache.avro.file.DataFileWriter(jvm.org.apache.avro.generic.GenericDatumWriter(schema))
    writer.create(schema, jvm.java.io.File(path))
    for c in contents:
        rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
        rec.put("content", c)
        writer.append(rec)
    writer.close()


def test_load_records_from_avro_appends(spark, scratch):
    folder = os.path.join(scratch, "records")
    os.makedirs(folder)
    # Made-up employee records, one malformed on purpose.
    _write_avro(spark, os.path.join(folder, "part-0.avro"),
                ["7 kim 30 1", "7 ann 31 2", "8  bo\t40 3 extra", "9 cy old 1"])
    target, quarantine = os.path.join(scratch, "employee"), os.path.join(scratch, "q")
    jobs.load_employee_records(spark, folder, target, quarantine, fmt="avro")
    jobs.load_employee_records(spark, folder, target, quarantine, fmt="avro")
    rows = sorted(map(tuple, spark.read.parquet(target).collect()))
    assert rows == [(7, "ann", 31, 2), (7, "ann", 31, 2), (8, "bo", 40, 3), (8, "bo", 40, 3)]
    assert [r.content for r in spark.read.parquet(quarantine).collect()] == ["9 cy old 1"]


def test_command_line_runs_jobs(spark, scratch):
    from tallyloom.plans.cli import main
    out = os.path.join(scratch, "edges")
    main(["follow_edges", "--input", tables_dir("odd"), "--output", out,
          "--quarantine", os.path.join(scratch, "q")])
    assert spark.read.parquet(out).count() == graph.follow_edges(spark, tables_dir("odd")).count()
    main(["upsert_employee_records", "--employees", os.path.join(tables_dir("odd"), "employees.parquet"),
          "--records", os.path.join(tables_dir("odd"), "employee_records.parquet"),
          "--output", os.path.join(scratch, "merged")])
    merged = spark.read.parquet(os.path.join(scratch, "merged"))
    assert merged.count() == staff.upsert_employee_records(spark, tables_dir("odd")).count()


def test_read_corpus_keeps_file_names_exact(spark, scratch):
    from tallyloom.operators import corpus as C
    from tallyloom.sources.text import read_corpus
    folder = os.path.join(scratch, "texts", "a")
    os.makedirs(folder)
    for name, body in [("plain.txt", "x y\n\nz\n"), ("with blank+plus.txt", "a, b\n"), ("é 100%.txt", "c\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = C.with_file(read_corpus(spark, os.path.join(scratch, "texts", "a"))).select("file", "line")
    got = sorted(map(tuple, rows.collect()))
    assert got == sorted([("plain.txt", "x y"), ("plain.txt", ""), ("plain.txt", "z"),
                          ("with blank+plus.txt", "a, b"), ("é 100%.txt", "c")])


def test_random_ints_are_bounded_and_reproducible(spark):
    from pyspark.sql import functions as F
    from tallyloom.sources.generated import random_ints
    a = random_ints(spark, 50_000, 100, seed=3, partitions=7)
    b = random_ints(spark, 50_000, 100, seed=3, partitions=2)
    stats = a.agg(F.count("*"), F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert tuple(stats) == (50_000, 0, 99, 100)
    assert sorted(r.n for r in a.collect()) == sorted(r.n for r in b.collect())


def test_copy_table_keeps_one_row_per_key(spark, scratch):
    users = spark.createDataFrame([(1, "a", 10), (2, "b", 11), (2, "c", 12), (3, None, 40)],
                                  "id long, name string, age int")
    target = os.path.join(scratch, "user_bak")
    jobs.copy_table(spark, users, target)
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [(2, "b", 11), (3, None, 40)]


LAYOUT_PATTERNS = {
    "requests_per_ip": r"^\S+\t\d+$",
    "requests_per_ip_action": r"^\S+\+\+\S+\t\d+$",
    "word_file_counts": r"^[^\t]+\t.*---\d+$",
    "word_postings": r"^[^\t]+\t([^\t]*-->\d+\t)+$",
    "inverted_index_of_tables": r"^[^\t]*\t(.*    )+$",
    "follower_lists": r"^[^\t]*\t.*$",
    "mutual_follows": r"^.*-.*$",
    "common_followees": r"^.*-.*:\t.*$",
    "rate_prefix_groups": r"^.{4}\t(.* )+$",
    "game_win_rates": r"^[^\t]*\t-?\d+(\.\d+)?(E-?\d+)?$",
    "export_all_employees": r"^-?\d+ \S+ (\d+|null) (\d+|null)$",
}


@pytest.mark.parametrize("job,pattern", sorted(LAYOUT_PATTERNS.items()))
def test_text_jobs_write_their_layouts(spark, scratch, job, pattern):
    import re
    out = os.path.join(scratch, job)
    getattr(jobs, job)(spark, tables_dir("sf0.001"), out)
    lines = _lines(out)
    assert lines
    bad = [x for x in lines if not re.match(pattern, x, re.S)]
    assert not bad, bad[:3]


def test_command_line_streams_resume(spark, scratch):
    from tallyloom.plans.cli import main
    from tallyloom.streaming.keyed_table import current
    args = ["stream_win_rates", "--input", tables_dir("sf0.001"), "--output", os.path.join(scratch, "t"),
            "--checkpoint", os.path.join(scratch, "ck"), "--quarantine", os.path.join(scratch, "q"), "--once"]
    main(args)
    main(args)
    got = sorted((r.name, r.rate) for r in current(spark, os.path.join(scratch, "t"), ["name"]).collect())
    from tallyloom.plans import games
    assert got == sorted(map(tuple, games.game_win_rates(spark, tables_dir("sf0.001")).collect()))


def test_compact_text_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "small")
    os.makedirs(folder)
    # Made-up small files: an empty line, a blank line and repeated lines.
    files = {"a b+c.txt": "one\n\n  \none\n", "d.txt": "two, three\n"}
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    out = os.path.join(scratch, "compacted")
    jobs.compact_text_files(spark, folder, out, fmt="sequence")
    got = sorted(map(tuple, read_pairs(spark, out, "file", "line", fmt="sequence").collect()))
    assert got == sorted([("a b+c.txt", "one"), ("a b+c.txt", "  "), ("a b+c.txt", "one"),
                          ("d.txt", "two, three")])


def test_employee_table_survives_merging_into_itself(spark, scratch):
    from tallyloom.plans import jobs
    table, records = os.path.join(scratch, "staff"), os.path.join(scratch, "records")
    spark.createDataFrame([(1, "Ann", 30, 2), (2, "Bo", None, 3)], "id long, name string, age int, department int"
                          ).write.parquet(table)
    spark.createDataFrame([("2 Bob 41 4",), ("3 Cy 20 1",), ("bad",)], "content string").write.parquet(records)
    for _ in range(2):
        kept = jobs.upsert_employee_records(spark, table, records, table)["previous"]
        rows = sorted(tuple(r) for r in spark.read.parquet(table).select("id", "name", "age", "department").collect())
        assert rows == [(1, "Ann", 30, 2), (2, "Bob", 41, 4), (3, "Cy", 20, 1)]
        assert spark.read.parquet(kept).count() in (2, 3)


def test_many_small_files_compact_into_one_and_counts_read_back(spark, scratch):
    from tallyloom.plans import jobs
    from tallyloom.sources.text import read_word_counts
    os.makedirs(os.path.join(scratch, "small"))
    for i in range(60):
        with open(os.path.join(scratch, "small", f"f{i}.txt"), "w") as f:
            f.write(f"line {i}\n\n")
    out = os.path.join(scratch, "packed")
    jobs.compact_text_files(spark, os.path.join(scratch, "small"), out)
    assert sum(n.endswith(".parquet") for n in os.listdir(out)) == 1
    assert spark.read.parquet(out).count() == 60
    counts = os.path.join(scratch, "counts")
    jobs.word_file_counts(spark, tables_dir("odd"), counts)
    back = read_word_counts(spark, counts)
    expected = corpus.word_file_counts(spark, tables_dir("odd")).select("word", "file", "n")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_archive_merges_late_records_into_their_day(spark, scratch):
    import datetime
    schema = "entry_id long, received_at timestamp, logged_at timestamp, line string"
    day = lambda d, hour=12: datetime.datetime(2026, 3, d, hour)
    rows = [(1, day(2), day(2), "10.0.0.1 get"), (1, day(2), day(2), "10.0.0.1 get"), (2, day(3), day(3), "")]
    late = [(3, day(4), day(2), "10.0.0.1 put"), (2, day(3), day(3), ""), (4, day(4), day(4), "x")]
    archive = os.path.join(scratch, "archive")
    for name, delivery in (("a", rows), ("b", late), ("b2", late)):
        folder = os.path.join(scratch, name)
        spark.createDataFrame(delivery, schema).repartition(3).write.parquet(f"{folder}/access_log.parquet")
        jobs.access_log_archive(spark, folder, archive)
    kept = spark.read.parquet(archive)
    assert sorted((r.entry_id, str(r.day), r.line) for r in kept.collect()) == [
        (1, "2026-03-02", "10.0.0.1 get"), (2, "2026-03-03", ""), (3, "2026-03-02", "10.0.0.1 put"),
        (4, "2026-03-04", "x")]
    for folder in os.listdir(archive):
        assert len([f for f in os.listdir(os.path.join(archive, folder)) if f.endswith(".parquet")]) == 1
