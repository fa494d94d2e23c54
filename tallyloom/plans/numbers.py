"""Queries over ``number_lines`` (line_id, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import numbers as N
from tallyloom.plans.sql_common import WS_CHARS
from tallyloom.sources.tables import read_table


def _numbers(spark: SparkSession, tables: str) -> DataFrame:
    return N.parse_numbers(read_table(spark, tables, "number_lines")).accepted


NUMBERS_SQL = f"""
SELECT line_id, CAST(t AS BIGINT) AS n FROM (
  SELECT line_id, trim(line, {WS_CHARS}) AS t FROM number_lines)
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL"""

BUCKET_SQL = ("CASE WHEN n < 2000 THEN 0 WHEN n < 4000 THEN 1 WHEN n < 6000 THEN 2 "
              "WHEN n < 8000 THEN 3 ELSE 4 END::INTEGER")


def total_sort_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct line texts in binary text order."""
    return N.distinct_text_keys(read_table(spark, tables, "number_lines"))


TOTAL_SORT_NUMBERS_SQL = "SELECT DISTINCT line AS n FROM number_lines ORDER BY n"


def numeric_sort_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """All accepted values ascending, duplicates kept."""
    return _numbers(spark, tables).orderBy("n", "line_id").select("n")


NUMERIC_SORT_NUMBERS_SQL = f"SELECT n FROM ({NUMBERS_SQL}) ORDER BY n"


def smallest_ten_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten smallest distinct values."""
    return N.smallest_distinct(_numbers(spark, tables), 10)


SMALLEST_TEN_NUMBERS_SQL = f"SELECT DISTINCT n FROM ({NUMBERS_SQL}) ORDER BY n LIMIT 10"


def number_range_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted value with its fixed range bucket."""
    return N.range_buckets(_numbers(spark, tables))


NUMBER_RANGE_BUCKETS_SQL = f"SELECT line_id, n, {BUCKET_SQL} AS bucket FROM ({NUMBERS_SQL})"


def number_bucket_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and distinct values per fixed range bucket."""
    return N.bucket_counts(_numbers(spark, tables))


NUMBER_BUCKET_COUNTS_SQL = (f"SELECT {BUCKET_SQL} AS bucket, count(*) AS n, "
                            f"count(DISTINCT n) AS distinct_values FROM ({NUMBERS_SQL}) GROUP BY 1")


def approx_number_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quantiles of the accepted values."""
    return N.quantiles(_numbers(spark, tables))
