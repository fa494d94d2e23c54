"""Text sinks in the classic key<TAB>value line layouts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def render(*parts: Column | str, sep: str = "\t", null: str = "null") -> Column:
    """Join columns into one text line; NULL fields print as ``null``.

    ``concat_ws`` would silently skip NULLs and shift later fields, so every
    field is filled first.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"),
                       F.lit(null)) for p in parts]
    return F.concat_ws(sep, *cols)


def write_lines(lines: DataFrame, path: str, column: str = "value",
                compression: str | None = None) -> None:
    """Write one text column, replacing the output folder."""
    writer = lines.select(F.col(column).alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_text(df: DataFrame, path: str, *columns: str, sep: str = "\t") -> None:
    """Write ``columns`` as separated text lines, replacing the output folder."""
    write_lines(df.select(render(*(columns or df.columns), sep=sep).alias("value")), path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Put what ``write`` writes to the folder it is given in the place of ``path``.

    The new folder is written completely before the old one is touched, so
    ``write`` may read from ``path`` and a failed write leaves it as it was.
    The old folder is kept under the returned name.
    """
    target, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    write(f"{target}.new-{mark}")
    place = spark._jvm.org.apache.hadoop.fs.Path
    old, new, kept = place(target), place(f"{target}.new-{mark}"), place(f"{target}.previous-{mark}")
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    replaced = files.exists(old)
    if replaced and not files.rename(old, kept):
        raise OSError(f"cannot move {target} aside; the new folder is at {new}")
    if not files.rename(new, old):
        if replaced:
            files.rename(kept, old)
        raise OSError(f"cannot move the new folder to {target}; it is at {new}")
    return kept.toString() if replaced else None


def replace_table(df: DataFrame, path: str) -> str | None:
    """Put ``df``, which may read from ``path``, in the place of the Parquet table there."""
    return replace_folder(df.sparkSession, path, df.write.parquet)


def replace_partitions(df: DataFrame, path: str, by: str) -> str:
    """Put ``df`` in the place of those partitions of the table at ``path`` that it has rows for.

    The table is a folder per value of ``by``. All new folders are written
    before the first old one is moved, so ``df`` may read from ``path``. If a
    move fails, those before it are taken back; if the run itself is lost
    between two moves, ``undo_unfinished`` takes them back later. The replaced
    folders are kept under the returned name.
    """
    spark, target, mark = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex[:12]
    staged, kept = f"{target}.new-{mark}", f"{target}.previous-{mark}"
    df.write.partitionBy(by).parquet(staged)
    place = spark._jvm.org.apache.hadoop.fs.Path
    files = place(target).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(place(staged)) if f.isDirectory()]
    files.mkdirs(place(target))
    for name in names:  # the plan: these folders move, and their mark goes when all have
        files.mkdirs(place(f"{kept}/_moving/{name}"))
    try:
        for name in names:
            if files.exists(place(f"{target}/{name}")):
                _move(files, place(f"{target}/{name}"), place(f"{kept}/{name}"))
            _move(files, place(f"{staged}/{name}"), place(f"{target}/{name}"))
    except Exception:
        undo_unfinished(spark, path)
        raise
    if names:
        _move(files, place(f"{kept}/_moving"), place(f"{kept}/_moved"))
    return kept


def _move(files, source, to) -> None:
    if not files.rename(source, to):
        raise OSError(f"cannot move {source} to {to}")


def undo_unfinished(spark: SparkSession, path: str) -> int:
    """Take back the moves of ``replace_partitions`` runs that ended between two of them.

    Returns how many runs were undone. Call it before reading or replacing
    partitions of ``path``, while no other run is replacing any.
    """
    target, place = path.rstrip("/"), spark._jvm.org.apache.hadoop.fs.Path
    files = place(target).getFileSystem(spark._jsc.hadoopConfiguration())
    plans = files.globStatus(place(f"{target}.previous-*/_moving")) or []
    for plan in plans:
        kept = plan.getPath().getParent().toString()
        staged = ".new-".join(kept.rsplit(".previous-", 1))
        for name in [f.getPath().getName() for f in files.listStatus(plan.getPath())]:
            new, now, old = (place(f"{folder}/{name}") for folder in (staged, target, kept))
            if not files.exists(new) and files.exists(now):
                _move(files, now, new)
            if files.exists(old):
                _move(files, old, now)
        _move(files, plan.getPath(), place(f"{kept}/_undone"))
    return len(plans)
