"""Spark session defaults and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running counts, seen record ids) can outgrow memory;
    # RocksDB keeps it on local disk and snapshots it to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing(input_bytes: int, partition_bytes: int = 256 << 20,
           min_partitions: int = 200) -> dict[str, str]:
    """Partition settings for an input of about ``input_bytes``.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's data fits in executor memory with room for sort and aggregation
    buffers; AQE then coalesces partitions that turn out small and splits
    skewed ones. For 100 TB at 256 MB this gives about 400,000 partitions.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(app: str = "tallyloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    On a cluster leave ``master`` unset and pass ``input_bytes`` (see
    ``sizing``) or ``shuffle_partitions`` so one partition holds roughly
    256 MB; AQE coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if input_bytes:
        settings.update(sizing(input_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming jobs keep their progress
    there. On a cluster it must be storage every executor can reach (HDFS,
    S3, ...) and is required; a local-mode session without one gets a new
    temporary folder.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        # Single-machine run: every task sees the local file system.
        local = tempfile.mkdtemp(prefix="tallyloom-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an HDFS or object-store path) before running this job")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written under the checkpoint root and read back, for loops that join their own results.

    Spark estimates a join's size as the product of both sides and keeps that
    estimate through ``checkpoint()``. In such a loop its digits double every
    round until the number alone fills the driver's memory; files have their
    true size.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
