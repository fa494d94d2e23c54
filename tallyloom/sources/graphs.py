"""A follow graph stored for many jobs: each edge once, bucketed by who follows.

The buckets are files of a Parquet folder. Opened as a table that knows them,
the edges are joined and grouped by follower where they lie.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.sinks import replace_folder


def write_graph(edges: DataFrame, path: str, buckets: int | None = None) -> str | None:
    """Store (src, dst) edges in the place of the graph at ``path``.

    Returns the name under which the replaced graph is kept. ``buckets`` is
    the number of tasks that will read the graph, by default that of a shuffle.
    """
    spark = edges.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(folder: str) -> None:
        name = f"graph_{uuid.uuid4().hex}"
        (edges.select("src", "dst").repartition(buckets, "src").write.bucketBy(buckets, "src").sortBy("src", "dst")
         .option("path", f"{folder}/buckets={buckets}").saveAsTable(name))
        spark.sql(f"DROP TABLE {name}")  # forgets the name; the files belong to the folder

    return replace_folder(spark, path, write)


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    """The stored (src, dst) edges, as a table bucketed by ``src``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    stored = [f.getPath() for f in found if f.getPath().getName().startswith("buckets=")][0]
    name, place = f"graph_{uuid.uuid4().hex}", stored.toString().replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} (src STRING, dst STRING) USING parquet CLUSTERED BY (src) SORTED BY (src, dst) "
              f"INTO {stored.getName().split('=')[1]} BUCKETS LOCATION '{place}'")
    return spark.table(name)
