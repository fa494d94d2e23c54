"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. A bucket that exceeds the
byte limit is split on its next bit, others stay as they are, so shards differ
in how many bits name them. The directory maps every value of the longest
prefix in use to its bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

#: Bits added to the directory for buckets that it leaves too large.
STEP = 6


def _prefix(bits: int, hashed: str = "hash") -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def _buckets(rows: DataFrame, depth: int, bits: int, limit: int) -> DataFrame:
    """(cell, depth, bytes, open): the bucket of each ``bits``-bit prefix in use.

    ``rows`` lie in buckets of ``depth`` bits that must be split. Sums of the
    finest cells give the sums of all their shorter prefixes; a cell belongs
    to its shortest prefix that fits. ``open`` marks those that still do not
    fit; a bucket whose rows all have one hash cannot be split and is closed.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    up = F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(bits)))).withColumn("up", up)
    nodes = (levels.groupBy("depth", "up").agg(F.sum("bytes").alias("size"), F.min("low").alias("low"),
                                               F.max("high").alias("high"))
             .withColumn("open", (F.col("size") > limit) & (F.col("low") != F.col("high"))).drop("low", "high"))
    best = levels.select("cell", "depth", "up").join(nodes, ["depth", "up"]).groupBy("cell").agg(
        F.min(F.when(~F.col("open"), F.struct("depth", "size"))).alias("closed"),
        F.max(F.struct("depth", "size")).alias("deepest"))
    return best.select("cell", F.coalesce("closed", "deepest")["depth"].alias("depth"),
                       F.coalesce("closed", "deepest")["size"].alias("shard_bytes"),
                       F.col("closed").isNull().alias("open"))


def shard_documents(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text",
                    size: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` (the bits that name it) and ``shard_bytes``.

    Each shard holds at most ``limit`` bytes of ``size`` (by default the
    text's UTF-8 bytes; null counts as 0). Only rows equal in id and text,
    which have the same hash, or a single larger document, can exceed it;
    such a shard holds nothing else. The only shard of a small table has the
    name "". Nulls hash like values. Other columns pass through; columns
    named like the two new ones are replaced. An empty table stays empty.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1 byte")
    checkpoint_root(docs.sparkSession)
    size = F.octet_length(text_col) if size is None else size
    key = F.xxhash64(id_col, text_col)
    rows = docs.select(key.alias("hash"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes")).checkpoint()
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, bits = 0, min(62, max(0, math.ceil(math.log2(max(1, total / limit)))) + 3)
    directories = []
    while True:
        buckets = _buckets(rows, depth, bits, limit).checkpoint()
        directories.append((bits, buckets))
        left = buckets.where("open")
        if bits == 64 or left.isEmpty():
            break
        rows = rows.withColumn("cell", _prefix(bits)).join(left.select("cell"), "cell").drop("cell")
        depth, bits = bits, min(64, bits + STEP)
    out = docs.drop("shard", "shard_bytes").withColumn("_hash", key)
    for n, (bits, buckets) in enumerate(directories):
        bucket = buckets.where("not open").select(
            F.col("cell").alias("_cell"), F.struct("depth", "shard_bytes").alias(f"_bucket{n}"))
        out = out.withColumn("_cell", _prefix(bits, "_hash")).join(bucket, "_cell", "left").drop("_cell")
    found = [f"_bucket{n}" for n in range(len(directories))]
    name = "if(_at.depth = 0, '', lpad(bin(shiftrightunsigned(_hash, 64 - _at.depth)), _at.depth, '0'))"
    return (out.withColumn("_at", F.coalesce(*found))
            .withColumns({"shard": F.expr(name), "shard_bytes": F.col("_at.shard_bytes")})
            .drop("_hash", "_at", *found))
