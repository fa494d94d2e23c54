"""Calendar columns."""

from __future__ import annotations

from pyspark.sql import functions as F


def utc_day(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
                                 .cast("int"))
