"""Generated inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_ints(spark: SparkSession, rows: int = 1_000_000, bound: int = 10_000,
                seed: int = 17, partitions: int | None = None) -> DataFrame:
    """(n): ``rows`` integers drawn uniformly from [0, bound).

    Each row's value is a hash of its index and the seed, so the table is
    the same for a seed whatever the partitioning, and every task generates
    its own slice.
    """
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    return ids.select(F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(bound)).cast("int").alias("n"))
