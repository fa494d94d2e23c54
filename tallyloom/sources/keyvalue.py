"""Binary key/value files of text pairs.

The default container is Parquet with two string columns: it is written and
read entirely in the JVM, splits well and compresses. Hadoop SequenceFiles of
``Text``/``Text`` pairs are supported for interchange; they pass through
Python workers, because Spark has no DataFrame source for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.sinks import replace_folder

TEXT = "org.apache.hadoop.io.Text"


def write_pairs(df: DataFrame, path: str, key: str, value: str,
                fmt: str = "parquet") -> None:
    """Write (key, value) text pairs, replacing the output folder.

    Hadoop refuses to write SequenceFiles over others, so with ``sequence``
    the earlier folder is kept beside the new one, as ``<path>.previous-<id>``.
    """
    pairs = df.select(df[key].cast("string").alias("key"),
                      df[value].cast("string").alias("value"))
    if fmt == "parquet":
        pairs.write.mode("overwrite").parquet(path)
    elif fmt == "sequence":
        replace_folder(df.sparkSession, path, pairs.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile)
    else:
        raise ValueError(f"unknown key/value format {fmt!r}")


def read_pairs(spark: SparkSession, path: str, key: str = "key",
               value: str = "value", fmt: str = "parquet") -> DataFrame:
    """Read every part of a key/value file written by ``write_pairs``."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(df["key"].alias(key), df["value"].alias(value))
    if fmt == "sequence":
        rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
        return spark.createDataFrame(rdd, f"{key} string, {value} string")
    raise ValueError(f"unknown key/value format {fmt!r}")
