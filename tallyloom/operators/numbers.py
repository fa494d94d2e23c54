"""Operators over number lines: text sorts, numeric sorts, ranges, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_integer
from tallyloom.operators.common import Parsed

BUCKET_BOUNDS = (2000, 4000, 6000, 8000)


def parse_numbers(lines: DataFrame) -> Parsed:
    """(line_id, n) for lines holding a base-10 integer, rejects apart."""
    typed = lines.select("line_id", "line", parse_integer("line").alias("n"))
    good = F.col("n").isNotNull()
    return Parsed(typed.where(good).drop("line"),
                  typed.where(~good).select("line_id", "line"))


def distinct_text_keys(lines: DataFrame) -> DataFrame:
    """(n): each distinct line text once, as text, in binary order."""
    return lines.select(F.col("line").alias("n")).distinct().orderBy("n")


def smallest_distinct(numbers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest distinct values, ascending."""
    return numbers.select("n").distinct().orderBy("n").limit(k)


def bucket_of(n: str = "n", bounds: tuple[int, ...] = BUCKET_BOUNDS) -> F.Column:
    """Index of the half-open range [bound_i-1, bound_i) holding ``n``."""
    expr = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        expr = F.when(F.col(n) < b, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def range_buckets(numbers: DataFrame, bounds: tuple[int, ...] = BUCKET_BOUNDS) -> DataFrame:
    return numbers.select("line_id", "n", bucket_of("n", bounds).alias("bucket"))


def bucket_counts(numbers: DataFrame, bounds: tuple[int, ...] = BUCKET_BOUNDS) -> DataFrame:
    """(bucket, n, distinct_values). Distinct values are found per (bucket, value)
    first, so a crowded bucket is reduced map-side before its final count."""
    per_value = numbers.groupBy(bucket_of("n", bounds).alias("bucket"), "n").agg(
        F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("bucket").agg(F.sum("c").cast("bigint").alias("n"),
                                           F.count(F.lit(1)).alias("distinct_values"))


QUANTILE_PROBS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def quantiles(numbers: DataFrame, probs: tuple[float, ...] = QUANTILE_PROBS,
              accuracy: int = 10_000) -> DataFrame:
    """(p, value): approximate quantiles, rank error at most 1/accuracy of N."""
    q = numbers.agg(F.percentile_approx("n", list(probs), accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value")
    )).alias("z")).select(F.col("z.p").alias("p"), F.col("z.value").cast("bigint").alias("value"))
