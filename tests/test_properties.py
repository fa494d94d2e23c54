"""Properties over generated inputs (all generated text is made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators import corpus as C
from tallyloom.operators import graph as GR

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

words = st.sampled_from(["The", "the", "don't", "a+b", "2004", "café", "東京", "x,y", "", " ", "\t"])
lines = st.lists(st.lists(words, max_size=6).map(" ".join), min_size=1, max_size=12)
names = st.sampled_from(["A", "B", "C", "D", "b", "A B"])
adjacency = st.lists(st.tuples(names, st.lists(names, max_size=5)), min_size=1, max_size=8).map(
    lambda rows: [u + ":" + ",".join(m) for u, m in rows])


def corpus_of(spark, texts, parts):
    rows = [(i, f"c/{i % 3}/f{i % 2}.txt", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, path string, line_no int, line string").repartition(parts)


@SETTINGS
@given(texts=lines)
def test_word_counts_ignore_partitioning_and_sum_to_counter(spark, texts):
    one = C.word_file_counts(corpus_of(spark, texts, 1))
    many = C.word_file_counts(corpus_of(spark, texts, 5))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    words_total = C.corpus_counters(corpus_of(spark, texts, 3)).first().words
    assert (one.agg(F.sum("n")).first()[0] or 0) == words_total


@SETTINGS
@given(adj=adjacency)
def test_common_followees_equal_common_followers_of_reversed_edges(spark, adj):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(adj)], "line_id long, line string")
    edges = GR.follow_edges(GR.parse_follow_lines(df).accepted)
    reversed_edges = edges.select("line_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    a = sorted(map(repr, GR.common_followees(edges).collect()))
    b = sorted(map(repr, GR.common_followers(reversed_edges).collect()))
    assert a == b
