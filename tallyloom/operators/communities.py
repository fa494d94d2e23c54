"""Communities of an undirected graph: groups linked far more inside than outside.

The quality of a division is its modularity: the share of links inside the
communities, less the share expected if the links fell at random. Nodes move
to the neighbouring community that raises it most; once moving no longer
helps, each community becomes a single node and moving starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import component_roots
from tallyloom.session import stored

#: Passes that raise the quality by less than this count as standing still.
LEAST_GAIN = 0.01


def _pass(ends: DataFrame, places: DataFrame, total: float, turn: int) -> DataFrame:
    """(node, degree, home, inside, next): where every node would rather be.

    All nodes choose at once, by the division as it was. So that neighbours
    do not swap places for ever, a quarter of them, another one each turn,
    stays, and of two single nodes only the larger joins the other. Weights are summed per node and community before anything is
    compared, so a node with very many links is at most one row per community.
    """
    there = places.select(F.col("node").alias("far"), "home")
    weights = ends.join(there, "far").select("node", "home", "weight", (F.col("node") == F.col("far")).alias("loop"))
    stay = places.select("node", "home", F.lit(0.0).alias("weight"), F.lit(False).alias("loop"))
    near = weights.unionAll(stay).groupBy("node", F.col("home").alias("option")).agg(
        F.sum("weight").alias("all"), F.sum(F.when(~F.col("loop"), F.col("weight")).otherwise(0.0)).alias("links"))
    sizes = places.groupBy(F.col("home").alias("option")).agg(
        F.sum("degree").alias("size"), (F.count(F.lit(1)) == 1).alias("single"))
    own = F.col("option") == F.col("home")
    others = F.col("size") - F.when(own, F.col("degree")).otherwise(0.0)
    scored = near.join(sizes, "option").join(places, "node").withColumn(
        "gain", F.round(F.col("links") - F.col("degree") * others / F.lit(total), 9))
    swap = F.col("single") & F.col("best.single") & (F.col("best.option") > F.col("home"))
    moves = (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4)) > 0) & ~swap
    return scored.groupBy("node", "degree", "home").agg(
        F.sum(F.when(own, F.col("all"))).alias("inside"),
        F.max(F.when(own, F.col("single"))).alias("single"),
        F.max(F.struct("gain", own.alias("own"), "option", "single")).alias("best")).select(
        "node", "degree", "home", "inside", F.when(moves, F.col("best.option")).otherwise(F.col("home")).alias("next"))


def _settle(ends: DataFrame, total: float) -> tuple[DataFrame, float]:
    """The best division (node, home) that moving single nodes finds, and its quality."""
    places = stored(ends.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("home", F.col("node")))
    best, quality, idle, turn = places, -1.0, 0, 0
    while idle < 2:
        moved = stored(_pass(ends, places, total, turn))
        now = moved.groupBy("home").agg(F.sum("inside").alias("i"), F.sum("degree").alias("d")).agg(
            F.sum(F.col("i") / total - F.pow(F.col("d") / total, 2))).first()[0]
        idle = 0 if now > quality + LEAST_GAIN else idle + 1
        if now > quality:
            best, quality = places, now
        places, turn = moved.select("node", "degree", F.col("next").alias("home")), turn + 1
    return best.select("node", "home"), quality


def communities(links: DataFrame) -> DataFrame:
    """(node, community, size) for every node of ``links`` (a, b).

    Links count once whatever their direction; those with a null end or two
    equal ends are ignored. A community is named after its smallest node and
    is connected by its own links: parts that are not are taken apart, which
    always raises the quality.
    """
    pairs = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    total = 2.0 * pairs.count()
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("far"), F.lit(1.0).alias("weight"))
    ends = stored(ends.unionAll(ends.select(F.col("far").alias("node"), F.col("node").alias("far"), "weight")))
    homes, quality = None, -1.0
    while total:
        step, now = _settle(ends, total)
        if homes is not None and now <= quality + LEAST_GAIN:
            break
        quality = now
        homes = step if homes is None else homes.withColumnRenamed("home", "inner").join(
            step.withColumnRenamed("node", "inner"), "inner").select("node", "home")
        homes = stored(homes)
        ends = stored(ends.join(step, "node").select(F.col("home").alias("node"), "far", "weight")
                      .join(step.select(F.col("node").alias("far"), F.col("home").alias("far_home")), "far")
                      .groupBy("node", F.col("far_home").alias("far")).agg(F.sum("weight").alias("weight")))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    inside = pairs
    if homes is not None:
        inside = (pairs.join(homes.select(F.col("node").alias("a"), F.col("home").alias("home_a")), "a")
                  .join(homes.select(F.col("node").alias("b"), F.col("home").alias("home_b")), "b")
                  .where("home_a = home_b").select("a", "b"))
    named = nodes.join(component_roots(inside), "node", "left").select(
        "node", F.coalesce("root", "node").alias("community"))
    sizes = named.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "community").select("node", "community", "size")
