"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root


def _to_smallest(edges: DataFrame, with_hub: bool) -> DataFrame:
    """Point every ``far`` end of a hub's edges at the hub's smallest neighbour.

    The minimum is aggregated before the shuffle and joined back, so a hub
    with any number of neighbours never has to fit in one task.
    """
    lows = edges.groupBy("hub").agg(F.min("far").alias("low")).withColumn(
        "low", F.least("hub", "low"))
    moved = edges.join(lows, "hub")
    if with_hub:
        ends = moved.select(F.col("far").alias("node"), "low").unionAll(
            lows.select(F.col("hub").alias("node"), "low"))
    else:
        ends = moved.where(F.col("far") > F.col("hub")).select(F.col("far").alias("node"), "low")
    return ends.where(F.col("node") != F.col("low")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over ``links`` (a, b).

    Only nodes with a root other than themselves are returned. Each round
    first lets every node hand its larger neighbours to its smallest one,
    then lets it hand over the smaller ones; the links become stars around
    the smallest nodes in a logarithmic number of rounds without ever growing
    in number. Rounds end when nothing changes. Links with a null end or two
    equal ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    stars = stars.checkpoint()
    seen = None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return stars.select("node", F.col("low").alias("root"))
        seen = mark
        both = stars.select(F.col("node").alias("hub"), F.col("low").alias("far")).unionAll(
            stars.select(F.col("low").alias("hub"), F.col("node").alias("far")))
        wide = _to_smallest(both, with_hub=False)
        stars = _to_smallest(wide.select(F.col("node").alias("hub"), F.col("low").alias("far")),
                             with_hub=True).checkpoint()
