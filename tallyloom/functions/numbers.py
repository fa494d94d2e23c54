"""Strict number parsing and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import col_, trim_ws

# A base-10 integer with an optional sign: the only accepted number text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_integer(text: str | Column, type_: str = "bigint") -> Column:
    """Read text with surrounding ASCII whitespace removed as an integer.

    NULL when the text is not a base-10 integer with an optional sign, or does
    not fit ``type_``. '+7' is 7 and '0042' is 42.
    """
    t = trim_ws(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_))


def parse_double(text: str | Column) -> Column:
    """Read trimmed text as a double; NULL when unreadable."""
    return trim_ws(text).try_cast("double")


def round_up_cents(x: str | Column) -> Column:
    """Round away from zero to two decimals by the double's exact value.

    The result is the smallest multiple of 0.01 not below |x| (sign kept),
    as the double nearest that decimal: 0.5173 -> 0.52, 0.52 -> 0.53 (the
    double 0.52 lies just above 0.52), 0.5 -> 0.5, 2.7E-4 -> 0.01.

    |x| * 100 is rounded once in floating point; Dekker's exact product
    (Veltkamp split of |x|; 100 needs no split) recovers the rounding error
    ``err``. When the rounded product p is not an integer, the exact product
    lies in the same unit interval, so ceil(p) is right; when p is an integer,
    the exact product exceeds it exactly when err > 0.
    """
    v = col_(x).cast("double")
    a = F.abs(v)
    p = a * F.lit(100.0)
    c = a * F.lit(134217729.0)          # 2**27 + 1
    hi = c - (c - a)
    err = (hi * F.lit(100.0) - p) + (a - hi) * F.lit(100.0)
    up = F.ceil(p).cast("double") + F.when(
        (p == F.floor(p)) & (err > 0), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
        F.signum(v) * up / F.lit(100.0))
