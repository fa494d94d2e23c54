"""Assigns the text files of a corpus to outputs of about equal bytes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.common import with_running_total
from tallyloom.operators.corpus import non_empty_lines
from tallyloom.session import checkpoint_root


class Packed(NamedTuple):
    """``lines`` (path, line, output), and ``contents`` (output, path, lines,
    bytes): what each output holds of each file."""

    lines: DataFrame
    contents: DataFrame


def pack_lines(corpus: DataFrame, target_bytes: int) -> Packed:
    """The output of every non-empty line; outputs are numbered from 0 without gaps.

    A line weighs its UTF-8 bytes and one for its end.

    A file of at most ``target_bytes`` stays in one output, a larger one is
    dealt line by line. No output exceeds ``target_bytes``, unless it holds a
    single line that does, and at most one has less than half of it.

    What weighs more than half of the target gets an output of its own, and
    two of more than a quarter share one. All others are laid end to end and
    cut every three quarters of the target: each output then has at least
    half of it, and what sticks out of it is a quarter at most. The last
    output of either kind may stay small; if both do, they become one.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    checkpoint_root(corpus.sparkSession)
    lines = non_empty_lines(corpus).select("path", "line_id", "line",
                                           (F.octet_length("line").cast("long") + 1).alias("bytes"))
    files = lines.groupBy("path").agg(F.sum("bytes").alias("all"), F.count(F.lit(1)).alias("lines"))
    small, large = files.where(F.col("all") <= target_bytes), files.where(F.col("all") > target_bytes).select("path")
    nothing = F.lit(None).cast("long")
    dealt = lines.join(large, "path", "left_semi").select("path", "line_id", "bytes", F.lit(1).cast("long").alias("lines"))
    items = small.select("path", nothing.alias("line_id"), F.col("all").alias("bytes"), "lines").unionByName(dealt)
    kind = (F.when(2 * F.col("bytes") > target_bytes, "single").when(4 * F.col("bytes") > target_bytes, "pair")
            .otherwise("row"))
    items = items.withColumn("kind", kind)
    placed = with_running_total(items, ["kind"], ["path", "line_id"],
                                F.when(F.col("kind") == "row", F.col("bytes")).otherwise(1), "before").checkpoint()

    cut = F.floor(4 * F.col("before") / F.lit(3 * target_bytes))
    slot = F.when(F.col("kind") == "single", F.col("before")).when(
        F.col("kind") == "pair", F.floor(F.col("before") / 2)).otherwise(cut)
    placed = placed.withColumn("slot", slot)
    last = {r.kind: r for r in placed.groupBy("kind").agg(
        (F.max("slot") + 1).alias("slots"), F.max("before").alias("before"), F.max_by(F.col("bytes"), "before").alias("bytes")
    ).collect()}
    slots = {k: last[k].slots if k in last else 0 for k in ("single", "pair", "row")}
    first = {"single": 0, "pair": slots["single"], "row": slots["single"] + slots["pair"]}
    if slots["pair"] and slots["row"] and last["pair"].before % 2 == 0:  # the last of the pairs is alone
        tail = placed.where((F.col("kind") == "row") & (F.col("slot") == slots["row"] - 1)).agg(F.sum("bytes")).first()[0]
        if 2 * tail <= target_bytes:
            # The small last row goes to it: rows are numbered before the pairs then.
            first = {"single": 0, "row": slots["single"], "pair": slots["single"] + slots["row"] - 1}
            swap = (F.col("kind") == "pair") & (F.col("slot") == slots["pair"] - 1)
            placed = placed.withColumn("slot", F.when(swap, 0).when(F.col("kind") == "pair", F.col("slot") + 1)
                                       .otherwise(F.col("slot")))
    start = F.when(F.col("kind") == "single", first["single"]).when(F.col("kind") == "pair", first["pair"]).otherwise(
        first["row"])
    outputs = placed.withColumn("output", (start + F.col("slot")).cast("int"))
    whole = lines.join(outputs.where("line_id is null").select("path", "output"), "path")
    parts = lines.join(outputs.where("line_id is not null").select("line_id", "output"), "line_id")
    columns = ["path", "line", "output"]
    return Packed(whole.select(columns).unionByName(parts.select(columns)), outputs.groupBy("output", "path").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")))
