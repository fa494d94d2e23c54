"""Prefix trie of conversations, with subtree totals by centroid decomposition.

Every distinct sequence of first turns is a node. A node is named by the
smallest conversation that starts with it and by its depth, so the turns of
that conversation are the way from the top to the node.

Totals over subtrees are summed without walking the trie level by level. The
trie is split at its centroid, the deepest node that holds more than half of
its weight; the total below the centroid is added to the nodes on the way from
it to the top, and all parts are split again until they are small. However
deep or wide the trie is, the number of rounds grows with the logarithm of
its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

#: Largest part of a trie that one task sums up, and most parts split in a round (they are broadcast).
PART_NODES, MOST_SPLIT = 4096, 500_000
#: Groups that the rows of one node are first reduced in, so that no node needs one task.
SPREAD = 256
#: Conversation ids, or steps on a way, in one row's list.
RUN = 4096


class Trie(NamedTuple):
    """``nodes`` (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens), and for every conversation the node that it ends at, as
    ``ends`` (member, conv_id, depth)."""

    nodes: DataFrame
    ends: DataFrame


def placed(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``, from 1, in their ``group`` by ``order``, and ``places``, the size of the group.

    Rows are sorted over all tasks, so a group may be larger than a task. The
    columns ``_part`` and ``_at`` tell where a row lies.
    """
    checkpoint_root(rows.sparkSession)
    lying = rows.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    lying = lying.withColumn("_part", F.shiftright("_at", 33))
    parts = lying.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole, before = Window.partitionBy(group), Window.partitionBy(group).orderBy("_part")
    parts = parts.select(group, "_part", F.sum("_n").over(whole).alias("places"),
                         (F.sum("_n").over(before) - F.col("_n") - F.col("_first") + 1).alias("_shift"))
    return lying.join(parts, [group, "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_shift")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, length, chars, x, y): every turn with a 128-bit mark of all turns up to it.

    The mark combines the turns' hashes, each mixed with its place, by
    exclusive or, so parts of a long conversation are reduced on their own.
    """
    said = turns.select(
        "conv_id", "turn", F.length("text").cast("long").alias("chars"), F.xxhash64("role", "text").alias("x"),
        F.xxhash64(F.lit(1), "text", "role").alias("y"))
    steps = placed(said, "conv_id", F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")).withColumns(
        {"x": F.xxhash64("place", "x", "y"), "y": F.xxhash64("y", "x", "place")})
    upto = Window.partitionBy("conv_id", "_part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy("conv_id", "_part").agg(F.bit_xor("x").alias("_x"), F.bit_xor("y").alias("_y")).select(
        "conv_id", "_part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_x", "_y")])
    inner = steps.withColumns({"x": F.bit_xor("x").over(upto), "y": F.bit_xor("y").over(upto)})
    return inner.join(parts, ["conv_id", "_part"]).select(
        "conv_id", F.col("place").alias("depth"), F.col("places").alias("length"), "chars",
        F.col("x").bitwiseXOR(F.col("_x")).alias("x"), F.col("y").bitwiseXOR(F.col("_y")).alias("y"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                part_nodes: int = PART_NODES) -> Trie:
    """The trie of all conversations, from the root without a turn (depth 0).

    Turns are ordered by ``turn_col``, null first, equal numbers in a fixed
    order by role and text; a turn given twice counts twice. A null role or
    text is an empty one. ``members`` (``conv_col``) may name conversations
    that have no turns. Rows without a conversation id are left out, other
    columns are ignored, and without any conversation there is no node.

    ``n_convs`` counts the conversations that start with the node's turns,
    ``n_leaves`` the childless nodes of its subtree, itself included, and
    ``saved_tokens`` is what storing each turn of the subtree once saves: for
    every node the characters of its last text for each conversation but one.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         *[F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    prefixes = _prefixes(turns.where("conv_id is not null"))
    none = F.lit(0).cast("long")
    lengths = prefixes.where("depth = 1").select("conv_id", "length")
    if members is not None:
        lengths = lengths.unionAll(members.select(F.col(conv_col), none).where(F.col(conv_col).isNotNull()))
    tops = lengths.groupBy("conv_id").agg(F.max("length").alias("length")).select(
        "conv_id", none.alias("depth"), "length", *[none.alias(c) for c in ("chars", "x", "y")])
    rows = prefixes.unionByName(tops).withColumn("_group", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD))).checkpoint()

    mark = ["depth", "x", "y"]
    groups = rows.groupBy(*mark, "_group").agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = groups.groupBy(*mark).agg(F.min("node").alias("node"), F.sum("n_convs").alias("n_convs"),
                                      F.min("chars").alias("chars"), F.sum("weight").alias("weight"))
    names = groups.select(*mark, "_group").join(nodes.select(*mark, "node"), mark)
    ways = rows.join(names, [*mark, "_group"]).select("conv_id", "depth", "length", "node").checkpoint()
    parents = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    ways = ways.join(parents, ["conv_id", "depth"], "left").checkpoint()

    nodes = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs", "chars", "weight").join(
        ways.select("conv_id", "depth", "parent"), ["conv_id", "depth"])
    children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn(
        "n_children", F.coalesce("n_children", none)).checkpoint()
    own = nodes.select("conv_id", "depth", "parent", "weight", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(own, ways, ["n_leaves", "saved_tokens"], part_nodes)
    return Trie(nodes.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens"), ways.where("depth = length").select(F.col("conv_id").alias("member"),
                                                             F.col("node").alias("conv_id"), "depth"))


def subtree_totals(nodes: DataFrame, ways: DataFrame, values: list[str], part_nodes: int = PART_NODES) -> DataFrame:
    """(conv_id, depth, *values): the sums of ``values`` over each node's subtree.

    ``nodes`` (conv_id, depth, parent, weight, *values) have the weight of
    their whole subtree; ``ways`` (conv_id, depth, node, parent) name the
    nodes that each conversation passes. Every pair of a node and one below
    it is counted in the round that parts them.
    """
    top, node = ["top", "top_depth"], ["conv_id", "depth"]
    sums = [F.sum(v).alias(v) for v in values]
    part_nodes = max(part_nodes, nodes.count() // MOST_SPLIT)
    root = nodes.where("depth = 0").first()
    left = nodes.withColumns({"top": F.lit(root and root.conv_id).cast("long"), "top_depth": F.lit(0).cast("long")})
    counted, whole = [], []
    while True:
        large = left.groupBy(*top).agg(F.count(F.lit(1)).alias("_n"), F.max("weight").alias("_all")).where(
            F.col("_n") > part_nodes).drop("_n").checkpoint()  # at most MOST_SPLIT
        whole.append(left.join(F.broadcast(large), top, "left_anti"))
        if large.isEmpty():
            break
        left = left.join(F.broadcast(large), top)
        centres = left.where("2 * weight > _all").groupBy(*top).agg(
            F.max_by(F.struct(*node, "weight"), "depth").alias("centre"))
        branch = ways.select("conv_id", (F.col("depth") - 1).alias("_stem_depth"), F.col("node").alias("_branch"),
                             F.col("parent").alias("_stem"))
        split = left.drop("_all").join(F.broadcast(centres), top).withColumn("_stem_depth", F.col("centre.depth")).join(
            branch, ["conv_id", "_stem_depth"], "left")
        below = (F.col("depth") > F.col("centre.depth")) & (F.col("_stem") == F.col("centre.conv_id"))
        is_centre = (F.col("depth") == F.col("centre.depth")) & (F.col("conv_id") == F.col("centre.conv_id"))
        split = split.withColumns({"_below": F.coalesce(below, F.lit(False)), "_centre": is_centre}).checkpoint()
        cut = split.where("_below or _centre").groupBy(*top, "centre").agg(*sums).checkpoint()
        counted.append(cut.select("centre.conv_id", "centre.depth", *values))
        # The way up, in lists of bounded length.
        runs = cut.where("centre.depth > top_depth").withColumn(
            "_from", F.explode(F.expr(f"sequence(top_depth, centre.depth - 1, {RUN}L)")))
        steps = runs.withColumn("_at", F.explode(F.expr(f"sequence(_from, least(_from + {RUN - 1}L, centre.depth - 1))")))
        above = steps.select(F.col("centre.conv_id").alias("conv_id"), F.col("_at").alias("depth"),
                             F.col("centre.weight").alias("_less"), *values).join(
            ways.select(*node, "node"), node).select(F.col("node").alias("conv_id"), "depth", "_less", *values).checkpoint()
        counted.append(above.select(*node, *values))
        left = split.where("not _centre").withColumns(
            {"top": F.when(F.col("_below"), F.col("_branch")).otherwise(F.col("top")),
             "top_depth": F.when(F.col("_below"), F.col("_stem_depth") + 1).otherwise(F.col("top_depth"))}
        ).select(*nodes.columns, *top).join(above.select(*node, "_less"), node, "left").withColumn(
            "weight", F.col("weight") - F.coalesce("_less", F.lit(0))).drop("_less").checkpoint()
    for parts in whole:
        together = parts.select(*top, *node, "parent", *values).repartition(*top).sortWithinPartitions(*top)
        schema = "conv_id long, depth long, " + ", ".join(f"{v} long" for v in values)
        counted.append(together.mapInPandas(lambda b: _small_totals(b, values), schema))
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)
    return found.groupBy(*node).agg(*sums)


def _small_totals(batches: Iterator[pd.DataFrame], values: list[str]) -> Iterator[pd.DataFrame]:
    """Subtree totals of whole parts; those of one part follow each other."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = ((held["top"] == held["top"].iloc[-1]) & (held["top_depth"] == held["top_depth"].iloc[-1])).to_numpy()
        if not last.all():
            yield _totals(held[~last], values)
            held = held[last]
    if held is not None and len(held):
        yield _totals(held, values)


def _totals(nodes: pd.DataFrame, values: list[str]) -> pd.DataFrame:
    nodes = nodes.sort_values("depth", ascending=False, kind="stable", ignore_index=True)
    depth, sums = nodes["depth"].to_numpy(), nodes[values].to_numpy(np.int64)
    place = pd.Series(np.arange(len(nodes)), pd.MultiIndex.from_arrays([nodes["conv_id"], depth]))
    up = place.reindex(pd.MultiIndex.from_arrays([nodes["parent"].fillna(-1).astype(np.int64), depth - 1]))
    up = up.fillna(-1).to_numpy(np.int64)
    # A part's top has its parent in another part.
    up[((nodes["conv_id"] == nodes["top"]) & (nodes["depth"] == nodes["top_depth"])).to_numpy()] = -1
    for level in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(depth)) + 1):
        inner = level[up[level] >= 0]
        np.add.at(sums, up[inner], sums[inner])
    return pd.concat([nodes[["conv_id", "depth"]], pd.DataFrame(sums, columns=values)], axis=1)


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, digest): SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in runs of neighbouring numbers; a node's runs then pass
    through its digest one after another, so no list of all its ids exists.
    """
    runs = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / F.lit(RUN)).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("ids"))
    runs = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(batch["conv_id"], batch["depth"], batch["ids"]):
                if at != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = at, sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "digest"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "digest"])

    return runs.mapInPandas(digest, "conv_id long, depth long, digest string")
