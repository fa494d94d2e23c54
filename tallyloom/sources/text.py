"""Plain text inputs: lines, corpora of small files and key/value lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import after_first, before_first


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files under ``paths``: (line)."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, line) for every line of every file under ``paths``.

    The path is taken from the scan's file metadata. Spark reports it
    URL-encoded, so '+' is protected before decoding to keep names with
    blanks and '+' exact.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("encoded"), F.col("value").alias("line"))
    decoded = F.url_decode(F.regexp_replace("encoded", r"\+", "%2B"))
    return raw.select(F.regexp_replace(decoded, "^file:", "").alias("path"), "line")


def split_key_value(lines: DataFrame, line: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``key`` (text before the first ``sep``) and ``value`` (the rest).

    A line without ``sep`` gives the whole line as key and an empty value.
    """
    return lines.withColumn("key", before_first(line, sep)).withColumn(
        "value", after_first(line, sep))


def read_word_counts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(word, file, n) from saved ``word<TAB>file---n`` lines; others are left out."""
    pattern = r"^([^\t]*)\t(.*)---([0-9]+)$"
    part = lambda i: F.regexp_extract("line", pattern, i)
    return read_lines(spark, paths).where(F.col("line").rlike(pattern)).select(
        part(1).alias("word"), part(2).alias("file"), part(3).cast("bigint").alias("n"))
