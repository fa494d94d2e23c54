"""Database tables over JDBC.

Reads push the column list and the condition into the database and can
split the scan over a numeric column; writes append in parallel from every
task. Credentials and the driver class come from ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_db_table(spark: SparkSession, url: str, table: str,
                  columns: list[str] | None = None, where: str | None = None,
                  properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Scan chosen columns of a table under a condition."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def append_db_table(df: DataFrame, url: str, table: str,
                    properties: dict[str, str] | None = None) -> None:
    """Insert rows into an existing table; no truncate and no upsert."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
