"""Pairs of users whose followee sets are similar, found completely.

Two sets of Jaccard similarity t or more share at least a share t of the
larger one. With every set ordered from its rarest item to its most frequent,
such a pair therefore meets in the first ``size - ceil(t * size) + 1`` items of
both. Only those prefixes are joined; they hold the rare items, so few pairs
meet by chance. Every candidate is then verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.common import skew_join


def rare_prefixes(kept: DataFrame, threshold: float) -> DataFrame:
    """(item, user, size): the rarest items of every set in (user, item, size)."""
    frequency = kept.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    place = F.row_number().over(Window.partitionBy("user").orderBy("uses", "item"))
    # The small margin keeps rounding from shortening a prefix.
    needed = F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-9))
    return (kept.join(frequency, "item").withColumn("place", place)
            .where(F.col("place") <= F.col("size") - needed + 1).select("item", "user", "size"))


def similar_sets(sets: DataFrame, threshold: float = 0.5, min_size: int = 5, **skew) -> DataFrame:
    """(a, b, similarity), a < b, for all users whose sets' Jaccard similarity
    is at least ``threshold``, sets of at least ``min_size`` items only."""
    sizes = sets.groupBy("user").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    kept = sets.join(sizes, "user")
    prefixes = rare_prefixes(kept, threshold)
    left = prefixes.select("item", F.col("user").alias("a"), F.col("size").alias("sa"))
    right = prefixes.select("item", F.col("user").alias("b"), F.col("size").alias("sb"))
    alike = F.least("sa", "sb") >= F.greatest("sa", "sb") * F.lit(threshold) - F.lit(1e-9)
    candidates = skew_join(left, right, "item", (F.col("a") < F.col("b")) & alike, **skew).select(
        "a", "b", "sa", "sb").distinct()
    a_items = kept.select(F.col("user").alias("a"), "item")
    b_items = kept.select(F.col("user").alias("b"), "item")
    common = (candidates.join(a_items, "a").join(b_items, ["b", "item"])
              .groupBy("a", "b", "sa", "sb").agg(F.count(F.lit(1)).alias("inter")))
    scored = common.select(
        "a", "b", (F.col("inter") / (F.col("sa") + F.col("sb") - F.col("inter"))).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)
