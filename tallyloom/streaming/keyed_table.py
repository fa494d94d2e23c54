"""A keyed result table kept current by streaming micro-batches.

Each micro-batch writes its changed rows into its own folder ``batch=<id>``.
A folder counts once Spark has put its ``_SUCCESS`` mark there: readers see
whole batches only, and a micro-batch replayed after a failure leaves a
finished folder as it is, so it cannot apply twice.

A batch's rows either replace earlier values of their keys (``newest``) or
are added to them (``added``); the table is read with the same rule.

Every ``snapshot_every`` batches the sink also writes the whole current
table to ``<path>_snapshots/batch=<id>``. Readers start from the latest
snapshot and read only the change folders after it, so reading stays bounded
however long the job runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the completely written batches under ``path``, ascending."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def _write_once(rows: DataFrame, path: str, batch_id: int) -> None:
    if batch_id not in finished_batches(rows.sparkSession, path):
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def _values(history: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in history.columns if c not in keys and c != "batch"]


def newest(history: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    values = _values(history, keys)
    rows = history.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return rows.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def added(history: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of every value over all batches for each key."""
    return history.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _values(history, keys)])


def latest_snapshot(spark: SparkSession, path: str, before_batch: int | None = None) -> int | None:
    """The newest finished snapshot (of those before ``before_batch``)."""
    snaps = finished_batches(spark, f"{path.rstrip('/')}_snapshots")
    return max((b for b in snaps if before_batch is None or b < before_batch), default=None)


def current(spark: SparkSession, path: str, keys: list[str], before_batch: int | None = None,
            combine: Callable[[DataFrame, list[str]], DataFrame] = newest) -> DataFrame:
    """One row per key (optionally as of before ``before_batch``)."""
    path = path.rstrip("/")
    snap = latest_snapshot(spark, path, before_batch)
    later = [b for b in finished_batches(spark, path)
             if (snap is None or b > snap) and (before_batch is None or b < before_batch)]
    parts = []
    if snap is not None:
        parts.append(spark.read.option("basePath", f"{path}_snapshots")
                     .parquet(f"{path}_snapshots/batch={snap}"))
    if later or snap is None:
        parts.append(spark.read.option("basePath", path).parquet(*[f"{path}/batch={b}" for b in later]))
    history = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return combine(history, keys)


def upsert_sink(path: str, keys: list[str], transform=None, snapshot_every: int = 100,
                combine: Callable[[DataFrame, list[str]], DataFrame] = newest):
    """A ``foreachBatch`` function writing each batch's changed rows, plus a
    full snapshot every ``snapshot_every`` batches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_once(transform(batch) if transform else batch, path, batch_id)
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            full = current(batch.sparkSession, path, keys, batch_id + 1, combine)
            _write_once(full, f"{path.rstrip('/')}_snapshots", batch_id)
    return sink
