"""Shared building blocks: parse results, ranking, skew-safe pairing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root


class Parsed(NamedTuple):
    """Typed rows that passed validation, and the rejected raw rows.

    Both are lazy views of one input; a job writes ``rejected`` to its
    quarantine folder and carries on with ``accepted``.
    """

    accepted: DataFrame
    rejected: DataFrame


def repeat_by_count(pairs: Column, item: str, count: str) -> Column:
    """Expand array<struct<item, count>> into the items, each repeated."""
    return F.flatten(F.transform(
        pairs, lambda p: F.array_repeat(p[item], p[count].cast("int"))))


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    The limit runs first (a distributed top-k, ``TakeOrderedAndProject``),
    so the ranking window sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column],
                  rank: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group ships at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank:
        return ranked.withColumnRenamed("_rn", rank)
    return ranked.drop("_rn")


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number all rows 1..N by ``order`` (a total order) without one task.

    The rows are range-partitioned, sorted and tagged with their partition
    and position, then checkpointed so every later read sees the same
    numbering. A table of one row per partition turns positions into global
    ranks through a broadcast join.
    """
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.select("*", F.shiftright("_id", 33).alias("_part"),
                             F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos")
                             ).drop("_id")
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).drop("_n")
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        rank, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
    return out.drop("_part", "_pos", "_offset").orderBy(rank)


def tasks_for(spark: SparkSession, rows: int, per_task: int) -> int:
    """How many tasks to deal ``rows`` to, so that each gets about ``per_task``; those of a shuffle at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // per_task))


#: Rows of one key that a task takes from either side of a pair-producing join.
PAIR_BLOCK = 4096


def skew_join(left: DataFrame, right: DataFrame, key: str, condition: Column | None = None,
              block: int = PAIR_BLOCK, tasks: int | None = None) -> DataFrame:
    """Inner equi-join on ``key`` that bounds the pairs of every task.

    A key's rows are dealt into blocks of about ``block`` rows on each side,
    and every block of one side meets every block of the other in a cell of
    its own. The work of a key thus spreads over as many cells as its pairs
    need, however many rows it has; a key of at most one block per side joins
    as usual. Apart from ``key`` the two sides must have distinct column
    names; ``condition`` is an extra predicate over them. The output has
    ``key`` once. The cells are dealt to ``tasks``, by default as many as a
    shuffle has.
    """
    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias(name))

    grid = sizes(left, "_rows").join(sizes(right, "_columns"), key).where("_rows > 1 or _columns > 1")
    count = lambda n: F.coalesce(F.col(n), F.lit(1))
    own = lambda df, n: F.pmod(F.xxhash64(*[c for c in df.columns if c != key]), count(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), count(n) - 1))
    lcells = left.join(grid, key, "left").withColumn("_row", own(left, "_rows")).withColumn(
        "_column", every("_columns")).drop("_rows", "_columns")
    rcells = right.join(grid, key, "left").withColumn("_rcolumn", own(right, "_columns")).withColumn(
        "_rrow", every("_rows")).drop("_rows", "_columns").withColumnRenamed(key, "_rkey")
    on = ((F.col(key) == F.col("_rkey")) & (F.col("_row") == F.col("_rrow"))
          & (F.col("_column") == F.col("_rcolumn")))
    if condition is not None:
        on = on & condition
    # A fixed number of partitions: merging those that are small in bytes would
    # bring the pairs of many cells back into one task.
    tasks = tasks or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lcells = lcells.repartition(tasks, key, "_row", "_column")
    rcells = rcells.repartition(tasks, "_rkey", "_rrow", "_rcolumn")
    return lcells.join(rcells, on, "inner").drop("_rkey", "_row", "_column", "_rrow", "_rcolumn")


def with_running_total(rows: DataFrame, group: list[str], order: list[str], amount: Column, before: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows of the group that come earlier by ``order``.

    The rows are sorted over all tasks and checkpointed there. Each task adds
    up its own stretch of a group, and a table of one row per group and task
    tells what comes before it, so a group may be far larger than a task.
    """
    checkpoint_root(rows.sparkSession)
    lying = rows.withColumn("_amount", amount.cast("long")).orderBy(*group, *order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_at", 33))
    stretch = [*group, "_part"]
    inside = Window.partitionBy(*stretch).orderBy("_at")
    parts = lying.groupBy(*stretch).agg(F.sum("_amount").alias("_all"))
    parts = parts.withColumn("_earlier", F.sum("_all").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_all"))
    total = F.col("_earlier") + F.sum("_amount").over(inside) - F.col("_amount")
    return lying.join(parts.drop("_all"), stretch).withColumn(before, total).drop("_amount", "_at", "_part", "_earlier")
