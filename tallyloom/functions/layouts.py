"""Text line layouts of the classic job outputs.

Each function turns a result DataFrame into one ``value`` text column.
``(x)*`` in a description repeats x including its trailing separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels of the labelled adjacency layout: "user:" and "fans:" in Chinese.
USER_LABEL = "用户:"
FANS_LABEL = "粉丝:"
# Separator between a name and its rate in the banded rate layout.
BAND_SEPARATOR = "==========="


def _s(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _repeat(arr: str, fmt) -> Column:
    """Concatenate ``fmt(element)`` over an array column."""
    return F.array_join(F.transform(F.col(arr), fmt), "")


def word_file_n(df: DataFrame) -> DataFrame:
    """``word<TAB>file---n``"""
    return df.select(F.concat(_s("word"), F.lit("\t"), _s("file"), F.lit("---"), _s("n")).alias("value"))


def key_tab_value(df: DataFrame, key: str, value: str, null: str = "null") -> DataFrame:
    """``key<TAB>value``"""
    return df.select(F.concat(_s(key), F.lit("\t"),
                              F.coalesce(_s(value), F.lit(null))).alias("value"))


def postings_line(df: DataFrame) -> DataFrame:
    """``word<TAB>(file-->n<TAB>)*``"""
    return df.select(F.concat(_s("word"), F.lit("\t"), _repeat(
        "postings", lambda p: F.concat(p["file"], F.lit("-->"), p["n"].cast("string"),
                                       F.lit("\t")))).alias("value"))


def index_line(df: DataFrame) -> DataFrame:
    """``token<TAB>(file<4 blanks>)*``"""
    return df.select(F.concat(_s("token"), F.lit("\t"), _repeat(
        "files", lambda f: F.concat(f, F.lit("    ")))).alias("value"))


def labelled_adjacency(df: DataFrame) -> DataFrame:
    """``用户:user<TAB>(粉丝:list<TAB>)*``"""
    return df.select(F.concat(F.lit(USER_LABEL), _s("user"), F.lit("\t"), _repeat(
        "lists", lambda x: F.concat(F.lit(FANS_LABEL), x, F.lit("\t")))).alias("value"))


def user_lists_line(df: DataFrame) -> DataFrame:
    """``user<TAB>list<TAB>list...``"""
    return df.select(F.concat_ws("\t", _s("user"), F.array_join("lists", "\t")).alias("value"))


def follower_line(df: DataFrame, trailing: bool = False) -> DataFrame:
    """``user<TAB>f1,f2`` (``(follower,)*`` with ``trailing``)."""
    joined = (_repeat("followers", lambda f: F.concat(f, F.lit(","))) if trailing
              else F.array_join("followers", ","))
    return df.select(F.concat(_s("user"), F.lit("\t"), joined).alias("value"))


def pair_line(df: DataFrame) -> DataFrame:
    """``a-b``"""
    return df.select(F.concat(_s("a"), F.lit("-"), _s("b")).alias("value"))


def shared_line(df: DataFrame) -> DataFrame:
    """``a-b:<TAB>x,y``"""
    return df.select(F.concat(_s("a"), F.lit("-"), _s("b"), F.lit(":\t"),
                              F.array_join("shared", ",")).alias("value"))


def ip_action_line(df: DataFrame) -> DataFrame:
    """``ip++action<TAB>n``"""
    return df.select(F.concat(_s("ip"), F.lit("++"), _s("action"), F.lit("\t"), _s("n")).alias("value"))


def band_line(df: DataFrame) -> DataFrame:
    """``name===========rate``"""
    return df.select("band", F.concat(_s("name"), F.lit(BAND_SEPARATOR), _s("rate")).alias("value"))


def prefix_line(df: DataFrame) -> DataFrame:
    """``prefix<TAB>(name<blank>)*``"""
    return df.select(F.concat(_s("prefix"), F.lit("\t"), _repeat(
        "names", lambda x: F.concat(x, F.lit(" ")))).alias("value"))


def fields_line(df: DataFrame, columns: list[str], sep: str = " ", null: str = "null") -> DataFrame:
    """Columns joined by ``sep``, NULL printed as ``null``."""
    return df.select(F.concat_ws(sep, *[F.coalesce(_s(c), F.lit(null)) for c in columns]).alias("value"))


LAYOUTS = {
    "word_file_n": word_file_n,
    "postings": postings_line,
    "index": index_line,
    "labelled_adjacency": labelled_adjacency,
    "user_lists": user_lists_line,
    "followers": follower_line,
    "pair": pair_line,
    "shared": shared_line,
    "ip_action": ip_action_line,
    "band": band_line,
    "prefix": prefix_line,
}


def format_report(df: DataFrame, layout: str) -> DataFrame:
    """Render ``df`` in a named layout (see ``LAYOUTS``) as one ``value`` column."""
    return LAYOUTS[layout](df)
