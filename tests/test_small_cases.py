"""Small hand-built inputs for the rules that are easy to get wrong.

All rows below are made up for the tests, including the deliberately
malformed lines.
"""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import layouts
from tallyloom.operators import corpus as C
from tallyloom.operators import graph as GR
from tallyloom.operators import logs as L
from tallyloom.operators import numbers as N

T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)


def corpus_df(spark, lines, path="corpus/a/2024/f 1+x.txt"):
    return spark.createDataFrame([(i, path, i + 1, l) for i, l in enumerate(lines)],
                                 "line_id long, path string, line_no int, line string")


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_clean_words_delete_punctuation_symbols_numbers(spark):
    words = C.word_tokens(corpus_df(spark, ["The the don't GPL-2.0 2004 a+b", "", " \t "]))
    assert [r.word for r in words.orderBy("line_id").collect()] == ["The", "the", "dont", "GPL", "ab"]
    assert {r.file for r in words.collect()} == {"f 1+x.txt"}


def test_clean_words_keep_letters_of_any_script(spark):
    words = C.word_tokens(corpus_df(spark, ["“Café” 東京… naïve—done"]))
    assert [r.word for r in words.collect()] == ["Café", "東京", "naïvedone"]


@pytest.mark.parametrize("line,tokens", [
    (" a, b ", ["", "a", "", "b"]),
    ("", [""]),
    (" , ,", []),
    ("a,,b,", ["a", "", "b"]),
    ("x\ty  z", ["x", "y", "z"]),
])
def test_raw_tokens_follow_split_rules(spark, line, tokens):
    rows = C.token_rows(corpus_df(spark, [line])).collect()
    assert [r.token for r in rows] == tokens


def test_counters_count_every_line(spark):
    df = corpus_df(spark, ["x y", "", " ", "z"])
    row = C.corpus_counters(df).first()
    assert (row.lines, row.words) == (4, 3)
    assert C.non_empty_lines(df).count() == 3


def _counts(spark, rows):
    return spark.createDataFrame(rows, "word string, file string, n long")


def test_top_three_files_drop_ties_past_the_cut(spark):
    counts = _counts(spark, [("w", "f1", 2), ("w", "f2", 11), ("w", "f3", 2), ("w", "f4", 2)])
    assert [r.file for r in C.top_files_per_word(counts, 3).collect()] == ["f2", "f1", "f3"]
    ranked = C.ranked_postings(counts).first().postings
    assert [(p.file, p.n) for p in ranked] == [("f2", 11), ("f1", 2), ("f3", 2), ("f4", 2)]


def test_top_distinct_counts_keep_smallest_pair(spark):
    counts = _counts(spark, [("a", "f", 9), ("b", "f", 9), ("c", "f", 4)])
    assert [tuple(r) for r in C.top_distinct_counts(counts, 2).collect()] == [("a", "f", 9), ("c", "f", 4)]


def test_search_ranks_files_holding_every_term(spark):
    counts = _counts(spark, [("a", "f1", 2), ("b", "f1", 1), ("a", "f2", 1), ("b", "f2", 2),
                             ("a", "f3", 5), ("c", "f3", 1)])
    got = [tuple(r) for r in C.search_all_terms(counts, ["a", "b", "a"]).collect()]
    assert got == [(1, "f1", 3), (2, "f2", 3)]
    assert C.search_all_terms(counts, []).count() == 0


def test_access_log_fields_and_rejects(spark):
    log = spark.createDataFrame(
        [(1, T0, T0, "x get /a 200 1"), (2, T0, T0, "x put"), (3, T0, T0, "  y\tget"),
         (4, T0, T0, "y GET"), (5, T0, T0, "lonely"), (6, T0, T0, "   "), (7, T0, T0, "")],
        "entry_id long, received_at timestamp, logged_at timestamp, line string")
    parsed = L.parse_access_log(log)
    got = {tuple(r) for r in L.requests_per_key(parsed.accepted, ["ip"]).collect()}
    assert got == {("x", 2), ("y", 2)}
    per_action = {tuple(r) for r in L.requests_per_key(parsed.accepted, ["ip", "action"]).collect()}
    assert ("y", "GET", 1) in per_action and ("y", "get", 1) in per_action
    assert sorted(r.entry_id for r in parsed.rejected.collect()) == [5, 6, 7]


def test_numbers_parse_sort_and_bucket(spark):
    # Made-up number lines, some malformed on purpose.
    lines = lines_df(spark, ["2", "10", "2", "1", "+7", "0042", " 5 ", "x", "1.5", "-1", "8000"])
    text_keys = [r.n for r in N.distinct_text_keys(lines_df(spark, ["2", "10", "2", "1"])).collect()]
    assert text_keys == ["1", "10", "2"]
    parsed = N.parse_numbers(lines)
    assert sorted(r.n for r in parsed.accepted.collect()) == [-1, 1, 2, 2, 5, 7, 10, 42, 8000]
    assert parsed.rejected.count() == 2
    assert [r.n for r in N.smallest_distinct(parsed.accepted, 2).collect()] == [-1, 1]
    b = spark.createDataFrame([(i, v) for i, v in enumerate([-1, 1999, 2000, 7999, 8000])], "line_id long, n long")
    assert [r.bucket for r in N.range_buckets(b).orderBy("line_id").collect()] == [0, 0, 1, 3, 4]


def test_quantiles_stay_within_rank_error(spark):
    nums = spark.range(0, 10_001).select(F.col("id").alias("line_id"), F.col("id").alias("n"))
    got = {r.p: r.value for r in N.quantiles(nums).collect()}
    for p, v in got.items():
        assert abs(v - p * 10_000) <= 0.005 * 10_000


SAMPLE_GRAPH = ["A:B,C,D", "B:A,C", "C:A", "D:C"]


def edges_of(spark, lines):
    parsed = GR.parse_follow_lines(lines_df(spark, lines))
    return GR.follow_edges(parsed.accepted), parsed


def test_edges_keep_repeats_and_drop_trailing_members(spark):
    edges, parsed = edges_of(spark, ["A:B,B,C,", "u5:", "nocolon", "E:F,,G", "H: I"])
    got = sorted((r.src, r.dst) for r in edges.collect())
    assert got == [("A", "B"), ("A", "B"), ("A", "C"), ("E", ""), ("E", "F"), ("E", "G"), ("H", " I")]
    assert [r.line for r in parsed.rejected.collect()] == ["nocolon"]


def test_follow_lists_and_pairs(spark):
    edges, parsed = edges_of(spark, SAMPLE_GRAPH)
    followers = {r.user: r.followers for r in GR.follower_lists(edges).collect()}
    assert followers == {"A": ["B", "C"], "B": ["A"], "C": ["A", "B", "D"], "D": ["A"]}
    assert {tuple(r) for r in GR.mutual_seen_twice(edges).collect()} == {("A", "B"), ("A", "C")}
    fe = {(r.a, r.b): r.shared for r in GR.common_followees(edges).collect()}
    assert fe == {("A", "B"): ["C"], ("A", "D"): ["C"], ("B", "C"): ["A"], ("B", "D"): ["C"]}
    fr = {(r.a, r.b): r.shared for r in GR.common_followers(edges).collect()}
    assert fr == {("A", "C"): ["B"], ("B", "C"): ["A"], ("B", "D"): ["A"], ("C", "D"): ["A"]}
    adj = {r.user: r.lists for r in GR.adjacency_lists(lines_df(spark, ["A:B,C", "A:D"])
                                                       .transform(lambda d: GR.parse_follow_lines(d).accepted)).collect()}
    assert adj == {"A": ["B,C", "D"]}


def test_positional_repeats(spark):
    edges, _ = edges_of(spark, ["A:B,B,C"])
    fr = {(r.a, r.b): r.shared for r in GR.common_followers(edges).collect()}
    assert fr == {("B", "B"): ["A"], ("B", "C"): ["A", "A"]}
    twice, _ = edges_of(spark, ["A:B,B"])
    assert {tuple(r) for r in GR.mutual_seen_twice(twice).collect()} == {("A", "B")}
    assert GR.mutual_pairs(GR.simple_edges(twice)).count() == 0


def test_salted_pairs_equal_plain_pairs(spark):
    lines = [f"u{i}:" + ",".join(f"h{j}" for j in range(i % 7 + 1)) for i in range(60)]
    edges, _ = edges_of(spark, lines)
    simple = GR.simple_edges(edges)
    plain = GR.common_followee_counts(simple)
    salted = GR.common_followee_counts(simple, block=3)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
    p2 = GR.common_followees(edges)
    s2 = GR.common_followees(edges, block=3)
    assert sorted(map(repr, p2.collect())) == sorted(map(repr, s2.collect()))


@pytest.mark.parametrize("pairs", [
    GR.common_followees, GR.common_followers,
    lambda edges, **cells: GR.common_followee_counts(GR.simple_edges(edges), **cells),
    lambda edges, **cells: layouts.shared_line(GR.common_followees(edges, **cells))])
def test_pairs_are_put_together_where_they_are_made(spark, pairs):
    edges, _ = edges_of(spark, [f"u{i:03}:star,u{i + 1:03}" for i in range(200)])
    found = pairs(edges, block=20)
    assert not re.search(r"hashpartitioning\(a#\d+, b#", found._jdf.queryExecution().executedPlan().toString())
    if pairs is GR.common_followees:
        assert found.where("shared = array('star')").count() == 200 * 199 // 2


def test_only_groups_and_cells_of_pairs_are_shuffled(spark):
    edges, _ = edges_of(spark, [f"u{i:03}:star,u{i + 1:03}" for i in range(200)])
    for pairs in (GR.common_followers(edges), GR.common_followee_counts(GR.simple_edges(edges), block=20)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))) == {"x", "row, column"}


def test_repeats_are_sent_to_cells_only_where_there_are_any(spark):
    edges, _ = edges_of(spark, ["A:B,C", "D:B,C,C"])
    pairs = GR.common_followers(edges)
    assert "array_max(m#" in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b): r.shared for r in pairs.collect()} == {("B", "C"): ["A", "D", "D"], ("C", "C"): ["D"]}


def test_suggestions_and_triangles(spark):
    edges, _ = edges_of(spark, ["A:B,C", "B:D", "C:D,E", "D:A"])
    simple = GR.simple_edges(edges)
    sug = [tuple(r) for r in GR.follow_suggestions(simple).orderBy("user", "rank").collect()]
    assert ("A", 1, "D", 2) in sug and ("A", 2, "E", 1) in sug
    assert all(u != s for u, _, s, _ in sug)
    tri, _ = edges_of(spark, ["A:B", "B:C", "C:A", "C:D"])
    got = {r.user: r.triangles for r in GR.triangle_counts(GR.simple_edges(tri)).collect()}
    assert got == {"A": 1, "B": 1, "C": 1, "D": 0}


def test_sessions_split_only_on_gaps_over_the_limit(spark):
    us = datetime.timedelta(microseconds=1)
    m = datetime.timedelta(minutes=1)
    times = [T0, T0 + 30 * m, T0 + 60 * m, T0 + 90 * m + us, T0 + 100 * m, T0 + 200 * m]
    log = spark.createDataFrame([(i, t, t, "h get") for i, t in enumerate(times)],
                                "entry_id long, received_at timestamp, logged_at timestamp, line string")
    got = sorted((r.session_start, r.session_end, r.requests)
                 for r in L.sessions(L.parse_access_log(log).accepted).collect())
    assert got == [(T0, T0 + 60 * m, 3), (T0 + 90 * m + us, T0 + 100 * m, 2),
                   (T0 + 200 * m, T0 + 200 * m, 1)]


def test_generic_row_operators(spark):
    from tallyloom.functions.layouts import format_report
    from tallyloom.operators import relational as R
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, None, 9), (2, "", 3)],
                               "id long, name string, age int")
    assert R.filter_rows(df, "age > 4", ["id"]).count() == 3
    assert R.drop_empty(df, "name").count() == 3
    assert R.distinct_rows(df).count() == 3
    assert sorted(map(tuple, R.dedupe_by_key(df, ["id"]).collect())) == [(1, None, 9), (2, "", 3)]
    u = R.union_sources({"x": df.select("id"), "y": df.select("id")})
    assert u.groupBy("source").count().count() == 2
    counts = _counts(spark, [("w", "f", 3)])
    assert format_report(counts, "word_file_n").first().value == "w\tf---3"


def test_global_rank_equals_a_single_task_row_number(spark):
    from pyspark.sql import Window
    from tallyloom.operators.common import global_rank
    df = spark.range(0, 5000, 1, 7).select(
        (F.col("id") % 97).alias("score"), F.format_string("f%05d", "id").alias("file"))
    order = [F.desc("score"), F.asc("file")]
    got = [tuple(r) for r in global_rank(df, order).select("rank", "file").collect()]
    expected = [tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "file")
                .orderBy("rank").collect()]
    assert got == expected


def test_dominant_key_is_paired_in_bounded_cells(spark):
    from tallyloom.operators.common import skew_join
    rows = [("hot", i) for i in range(900)] + [(f"k{i}", i) for i in range(50)] + [(None, 1)]
    left = spark.createDataFrame(rows, "k string, a long")
    right = left.select("k", F.col("a").alias("b"))
    split = skew_join(left, right, "k", F.col("a") < F.col("b"), block=30)
    assert sorted(map(tuple, split.collect())) == [("hot", a, b) for a in range(900) for b in range(a + 1, 900)]
    per_task = (skew_join(left, right, "k", block=30).groupBy(F.spark_partition_id().alias("task")).count()
                .agg(F.max("count")).first()[0])
    assert per_task < 900 * 900 / 2


def test_two_hop_paths_are_dealt_by_their_number(spark):
    lines = [f"a{i}:hub" for i in range(300)] + ["hub:" + ",".join(f"b{i}" for i in range(300))]
    edges, _ = edges_of(spark, lines)
    counts = GR.two_hop_counts(GR.simple_edges(edges), per_task=2000, block=30)
    assert counts.count() == counts.where("score = 1").count() == 300 * 300
    tasks = counts.groupBy(F.spark_partition_id().alias("task")).count()
    assert tasks.agg(F.max("count")).first()[0] < 2 * 2000


def test_salted_triangles_equal_plain(spark):
    lines = [f"n{i}:" + ",".join(f"n{j}" for j in range(i + 1, min(i + 6, 40))) for i in range(40)]
    edges, _ = edges_of(spark, lines)
    simple = GR.simple_edges(edges)
    plain = sorted(map(tuple, GR.triangle_counts(simple).collect()))
    salted = sorted(map(tuple, GR.triangle_counts(simple, block=2).collect()))
    assert plain == salted and sum(t for _, t in plain) > 0


def test_sizing_targets_partition_bytes():
    from tallyloom.session import sizing
    conf = sizing(100 << 40)
    assert conf["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    assert sizing(1 << 20)["spark.sql.shuffle.partitions"] == "200"
