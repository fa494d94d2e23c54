"""Parquet tables kept as ``<folder>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(tables, name))


def read_table_stream(spark: SparkSession, tables: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source of its parquet files.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is watched through its parent folder with a name filter,
    because a file stream source needs a folder.
    """
    schema = read_table(spark, tables, name).schema
    path = table_path(tables, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
