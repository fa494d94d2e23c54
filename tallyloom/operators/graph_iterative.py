"""Iterative follow-graph algorithms: rank, components, reachability, cores.

Each round is a join plus an aggregation over the edge table; the driver
only receives one small summary row per round (a convergence measure).
Every round ends with a reliable ``checkpoint()`` into the session's shared
checkpoint folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import component_roots
from tallyloom.session import checkpoint_root


def graph_nodes(simple: DataFrame) -> DataFrame:
    return (simple.select(F.col("src").alias("user"))
            .union(simple.select(F.col("dst").alias("user"))).distinct())


def follow_rank(simple: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
                partitions: int | None = None, bucketed: bool = False) -> DataFrame:
    """(user, rank): stationary distribution of the random surfer.

    With probability ``damping`` the surfer follows a uniformly chosen
    outgoing edge, otherwise (and always from a user without outgoing edges)
    it jumps to a uniformly chosen user. Power iteration stops when no rank
    changes by more than ``tolerance`` relative to its value (the remaining
    error is then well inside 0.1%).

    The weighted edges are hash-partitioned by source once and cached. Each
    round brings the ranks (one row per user) to them, so only the ranks and
    the contribution sums move, never the edge table.
    """
    spark = simple.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = graph_nodes(simple).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_deg = simple.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (simple.join(out_deg, "src")
                .select(F.col("src").alias("user"), "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    weighted = (weighted if bucketed else weighted.repartition(parts, "user")).persist()
    has_out = out_deg.select(F.col("src").alias("user"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "user", "left")
             .select("user", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))
             .checkpoint())
    base = (1.0 - damping) / n
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = (weighted.join(ranks.select("user", "rank"), "user")
                   .groupBy(F.col("dst").alias("user"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        fresh = ranks.select("user", "has_out", F.col("rank").alias("old")).join(
            contrib, "user", "left").select(
            "user", "has_out", "old",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                              + F.lit(dangling / n))).alias("rank"))
        fresh = fresh.checkpoint()  # a plan that used all earlier ranks would double every round
        summary = fresh.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks = fresh.drop("old")
        dangling = summary["dangling"] or 0.0
        if summary["change"] is not None and summary["change"] < tolerance:
            break
    weighted.unpersist()
    return ranks.select("user", "rank")


def connected_components(simple: DataFrame) -> DataFrame:
    """(user, component, size): component is the smallest name in it."""
    roots = component_roots(simple.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = (graph_nodes(simple).join(roots.withColumnRenamed("node", "user"), "user", "left")
              .select("user", F.coalesce("root", "user").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user", "component", "size")


def hops_from(simple: DataFrame, source: str, bucketed: bool = False) -> DataFrame:
    """(user, hops): users reachable from ``source`` along follow edges.

    Breadth-first: each round joins the frontier with the edges and keeps
    users not reached before. An unknown source gives (source, 0). Edges
    that are stored ``bucketed`` by ``src`` are read where they lie.
    """
    spark = simple.sparkSession
    checkpoint_root(spark)
    # The edges are read and parsed once; every round reads this copy.
    edges = simple.select(F.col("src").alias("user"), "dst")
    edges = edges if bucketed else edges.checkpoint(eager=True)
    reached = spark.createDataFrame([(source, 0)], "user string, hops int")
    frontier = reached.select("user")
    for round_no in count(1):
        nxt = (frontier.join(edges, "user")
               .select(F.col("dst").alias("user")).distinct()
               .join(reached.select("user"), "user", "left_anti"))
        nxt = nxt.checkpoint()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(round_no)))
        reached = reached.checkpoint()
        frontier = nxt
    return reached


def reciprocal_core(simple: DataFrame, k: int = 3) -> DataFrame:
    """(user, partners): the k-core of the mutual-follow graph.

    Users with fewer than ``k`` partners are removed together each round
    until none is left to remove; the remaining set is the unique largest
    set where everyone has at least ``k`` partners inside it.
    """
    checkpoint_root(simple.sparkSession)
    pairs = simple.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
                           ).agg(F.count(F.lit(1)).alias("c"))
    links = pairs.where(F.col("c") == 2).select("a", "b").checkpoint(eager=True)

    def degrees(ls: DataFrame) -> DataFrame:
        ends = ls.select(F.col("a").alias("user")).unionAll(ls.select(F.col("b").alias("user")))
        return ends.groupBy("user").agg(F.count(F.lit(1)).alias("partners"))

    while True:
        weak = degrees(links).where(F.col("partners") < k).select("user")
        weak = weak.checkpoint()
        if weak.limit(1).count() == 0:
            break
        links = (links.join(weak.select(F.col("user").alias("a")), "a", "left_anti")
                 .join(weak.select(F.col("user").alias("b")), "b", "left_anti"))
        links = links.checkpoint()
    return degrees(links)


def widest_reach(simple: DataFrame, accounts: int = 10) -> DataFrame:
    """(rank, user, added, reached): accounts that together reach the most followers.

    Every round chooses the account with the most followers who follow none
    of those chosen before (ties: the smallest name) and takes the edges of
    the followers it reaches out of the table, which shrinks from round to
    round. Fewer accounts are returned when nobody is left to reach.
    """
    spark = simple.sparkSession
    checkpoint_root(spark)
    left, chosen, reached = simple.checkpoint(), [], 0
    while len(chosen) < accounts:
        best = (left.groupBy("dst").agg(F.count(F.lit(1)).alias("added"))
                .orderBy(F.desc("added"), "dst").first())
        if best is None:
            break
        reached += best.added
        chosen.append((len(chosen) + 1, best.dst, best.added, reached))
        followers = left.where(F.col("dst") == best.dst).select("src")
        left = left.join(followers, "src", "left_anti").checkpoint()
    return spark.createDataFrame(chosen, "rank int, user string, added bigint, reached bigint")
