"""Distinct clients of any period of days, from one mergeable summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import utc_day

#: 2^14 registers: at most 16 KB a day and a standard error of 0.8 %; counts of a few hundred are exact.
PRECISION = 14


def daily_summaries(requests: DataFrame) -> DataFrame:
    """(day, clients): a sketch of the distinct IPs of each UTC day.

    Tasks send one sketch for each day, so a busy day costs no more than a
    quiet one. Requests that are counted twice do not change a sketch.
    """
    return requests.groupBy(utc_day("logged_at").alias("day")).agg(
        F.hll_sketch_agg("ip", F.lit(PRECISION)).alias("clients"))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary for each day from any number of them."""
    return summaries.groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))


def clients_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, ips) of each of the ``periods`` (first_day, last_day).

    Periods without a request have 0 clients.
    """
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.hll_union_agg("clients").alias("clients"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).alias("ips"))


def clients_in_every_period(summaries: DataFrame) -> DataFrame:
    """(first_day, last_day, ips) for every two days with requests.

    From each first day on, one sketch grows day by day and is read after each.
    """
    first = summaries.agg(F.min("day")).first()[0]
    spans = summaries.withColumn("first_day", F.explode(F.sequence(F.lit(first).cast("date"), "day"))).join(
        summaries.select(F.col("day").alias("first_day")), "first_day", "left_semi")
    upto = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_day", F.col("day").alias("last_day"),
                        F.hll_sketch_estimate(F.hll_union_agg("clients").over(upto)).alias("ips"))
