"""Learned models evaluated on held-out rows; report layouts on built rows."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import tables_dir
from tallyloom.plans import models, reports


def test_follow_back_model_ranks_held_out_pairs(spark):
    scored = models.follow_back_model(spark, tables_dir("sf0.01"))
    test = scored.where("split = 'test'")
    # Area under the ROC curve from ranks (Mann-Whitney), ties averaged.
    ranked = test.withColumn("r", F.rank().over(Window.orderBy("p_follow_back"))).withColumn(
        "r", F.avg("r").over(Window.partitionBy("p_follow_back")))
    s = ranked.agg(F.sum(F.when(F.col("follows_back") == 1, F.col("r"))).alias("rs"),
                   F.sum("follows_back").alias("pos"), F.count("*").alias("n")).first()
    neg = s.n - s.pos
    auc = (s.rs - s.pos * (s.pos + 1) / 2) / (s.pos * neg)
    assert auc > 0.7


def test_outcome_model_is_no_worse_than_a_constant(spark):
    scored = models.outcome_model(spark, tables_dir("sf0.01")).cache()
    rate = scored.where("split = 'train'").agg(F.avg("won")).first()[0]
    test = scored.where("split = 'test'")

    def logloss(p):
        return test.agg(F.avg(-(F.col("won") * F.log(p) + (1 - F.col("won")) * F.log(1 - p)))).first()[0]

    assert logloss(F.col("p_win")) <= logloss(F.lit(rate)) + 0.01
    assert scored.count() == scored.select("line_id").distinct().count()


def test_topic_clusters_cover_every_file(spark):
    clusters = models.file_topic_clusters(spark, tables_dir("sf0.01"), k=4)
    assert clusters.select("file").distinct().count() == clusters.count()
    assert clusters.agg(F.max("cluster")).first()[0] < 4


def test_report_layouts(spark):
    rows = reports.text_report_layouts(spark, tables_dir("sf0.001"))
    by = {r.report: r.line for r in rows.groupBy("report").agg(F.first("line").alias("line")).collect()}
    assert by["adjacency_lists"].startswith("用户:")
    assert "---" in by["word_file_counts"] and "\t" in by["word_file_counts"]
    assert "===========" in by["hero_rate_bands"]
    assert "++" in by["requests_per_ip"]


def test_returned_follow_is_taken_out_of_its_own_features(spark):
    from tallyloom.operators.models import follow_back_features
    follows = [("u", "v"), ("v", "u"), ("u", "x"), ("v", "x"), ("y", "u"), ("y", "v")]
    rows = {(r.src, r.dst): r for r in follow_back_features(
        spark.createDataFrame(follows, "src string, dst string")).collect()}
    r = rows["u", "v"]  # without v -> u: u follows v and x, y follows u, v follows x, u and y follow v
    assert (r.follows_back, r.u_out, r.u_in, r.v_out, r.v_in, r.shared) == (1, 2, 1, 1, 2, 1)
    assert rows["y", "u"].follows_back == 0 and rows["y", "u"].shared == 1


def test_shared_follows_of_every_edge_without_broadcasting_edges(spark):
    from tallyloom.operators.models import follow_back_features
    draw = random.Random(3)
    edges = {(f"u{draw.randrange(25)}", f"u{draw.randrange(25)}") for _ in range(180)}
    edges = {(a, b) for a, b in edges if a != b}
    found = follow_back_features(spark.createDataFrame(sorted(edges), "src string, dst string"))
    follows = {a: {y for x, y in edges if x == a} for a in {x for e in edges for x in e}}
    assert {(r.src, r.dst): r.shared for r in found.collect()} == {(a, b): len(follows[a] & follows[b]) for a, b in edges}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"BroadcastHashJoin \[src#\d+, dst#\d+\]", plan)


def test_clusters_separate_two_topics(spark):
    from tallyloom.operators.models import file_clusters
    topics = {"tea": "leaf cup brew steam", "sea": "wave salt shore tide"}
    rows = [(f"{t}{i}", w) for t, words in topics.items() for i in range(6) for w in words.split() * (i + 1)]
    rows += [("odd", "unique")]  # a file whose only word occurs nowhere else
    got = {r.file: r.cluster for r in file_clusters(spark.createDataFrame(rows, "file string, word string"), k=3).collect()}
    tea, sea = ({got[f"{t}{i}"] for i in range(6)} for t in topics)
    assert len(tea) == len(sea) == 1 and tea != sea and "odd" in got
