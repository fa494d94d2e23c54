"""Record files with a declared schema (Avro containers, or Parquet)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_TEXT_INPUT = "org.apache.avro.mapred.AvroAsTextInputFormat"


def read_records(spark: SparkSession, path: str, schema: str,
                 fmt: str = "avro") -> DataFrame:
    """Read a record file and type it with ``schema`` (a DDL string).

    For Avro the built-in ``avro`` source is used when it is installed.
    Without it the container is read through Avro's Hadoop input format, which
    renders each record as one JSON text; ``from_json`` then types it.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "avro":
        raise ValueError(f"unknown record format {fmt!r}")
    try:
        return spark.read.format("avro").schema(schema).load(path)
    except AnalysisException:
        pass
    rdd = spark.sparkContext.hadoopFile(
        path, AVRO_TEXT_INPUT, "org.apache.hadoop.io.Text",
        "org.apache.hadoop.io.Text").map(lambda kv: (kv[0],))
    jsons = spark.createDataFrame(rdd, "json string")
    return jsons.select(F.from_json("json", schema).alias("r")).select("r.*")
