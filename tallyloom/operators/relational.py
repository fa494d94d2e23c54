"""Generic row operators used across subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.staff import smallest_row_per_key, tagged_union


def filter_rows(df: DataFrame, where: str, columns: list[str] | None = None) -> DataFrame:
    """Rows matching an SQL condition, with chosen columns.

    Over Parquet or JDBC sources the condition and the column list are
    pushed into the scan.
    """
    out = df.where(where)
    return out.select(*columns) if columns else out


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is exactly the empty string (blanks and NULLs stay)."""
    return df.where(~F.col(column).eqNullSafe(F.lit("")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One whole row per key: the smallest by ``order`` (default: the other columns)."""
    order = order or [c for c in df.columns if c not in keys]
    return smallest_row_per_key(df, keys, order).select(*df.columns)


def union_sources(sources: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of several inputs with a column naming each row's source."""
    return tagged_union(sources, tag)
