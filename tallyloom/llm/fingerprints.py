"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints that differ in few bits still agree in some of their
eight bytes, so an index from (byte positions, byte values) to fingerprints
brings every near pair together; tallying the bytes a pair shares discards
most chance meetings before the exact bit distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import component_roots
from tallyloom.session import checkpoint_root

#: Row b lists the eight bits of byte value b, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Fingerprints of one index entry that one task compares with each other.
BLOCK = 2048
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint of a whole text; 0 if it has no words."""
    tokens = text.encode().lower().split() if text else []  # bytes: only A-Z change
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    octets = hashes.view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(F.col(text))


def index_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that every near pair agrees on one whole set.

    ``max_distance`` differing bits touch at most as many bytes, so a near
    pair shares at least ``8 - max_distance`` positions. Sets one smaller
    than that are chosen greedily until each possible sharing contains one.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6 bits")
    shared = 8 - max_distance
    open_ = {frozenset(c) for c in combinations(range(8), shared)}
    chosen = []
    while open_:
        best = max(combinations(range(8), shared - 1), key=lambda c: sum(o.issuperset(c) for o in open_))
        chosen.append(best)
        open_ = {o for o in open_ if not o.issuperset(best)}
    return chosen


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of ``keys`` is cut in two."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            last = np.logical_and.reduce([held[k].to_numpy() == held[k].iloc[-1] for k in keys])
            cut = int(last.argmax())
            if cut:
                yield held.iloc[:cut].reset_index(drop=True)
                held = held.iloc[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the smallest label of their group, in place."""
    while a.size:
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, up := label[label]):
            label[:] = up


def near_points(part: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links (a, b) that connect the near fingerprints of each index cell.

    Every pair of a cell is compared, but only one link for each member is
    returned (to the smallest member reached), so a cell full of near copies
    gives as many links as it has members.
    """
    cells = part[["key", "low", "high"]].to_numpy()
    cell = np.concatenate(([0], np.cumsum((cells[1:] != cells[:-1]).any(axis=1))))
    prints, nodes = part["print"].to_numpy().view(np.uint64), part["node"].to_numpy()
    label, left, step = np.arange(len(part)), np.arange(len(part)), 0
    found, held = [], 0
    while left.size:
        step += 1
        left = left[left + step < len(part)]
        left = left[cell[left] == cell[left + step]]
        differ = prints[left] ^ prints[left + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        likely = tally >= 8 - max_distance
        near = left[likely][np.bitwise_count(differ[likely]) <= max_distance]
        found.append((near, near + step))
        held += near.size
        if held > 1 << 20 or not left.size:
            merge_labels(label, *(np.concatenate(x) for x in zip(*found)))
            found, held = [], 0
    linked = label != np.arange(len(part))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})


def near_links(points: DataFrame, max_distance: int, block: int = BLOCK) -> DataFrame:
    """(a, b): links between ``points`` (node, print) that connect all near ones.

    An index entry with more than ``block`` members is dealt into blocks, and
    each pair of blocks is compared in a cell of its own, so no task holds
    more than about two blocks however common an entry is.
    """
    octet = lambda i: F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255))
    keys = [sum((octet(p) * F.lit(1 << 8 * k) for k, p in enumerate(at)), F.lit(n << 56))
            for n, at in enumerate(index_positions(max_distance))]
    posted = points.select("node", "print", F.explode(F.array(*keys)).alias("key"))
    sizes = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own, blocks = F.pmod(F.xxhash64("node"), F.col("blocks")), F.ceil(F.col("n") / F.lit(block))
    cells = (posted.join(sizes, "key").withColumn("blocks", blocks)
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "node", "print"))
    order = ["key", "low", "high"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, order):
            yield near_points(part, max_distance)

    return (cells.repartition(*order).sortWithinPartitions(*order, "node")
            .mapInPandas(links, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int, max_distance: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, print, component): each document's fingerprint and duplicate group.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component`` is the smallest id reachable over links. Texts with
    fewer than ``words`` words count as one shingle; texts without words, null
    ones included, have fingerprint 0. Equal fingerprints are compared once,
    whatever their number. A row with a null id gets the group of its
    fingerprint, or null if no row with an id has that fingerprint. Repeated
    rows stay. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    printed = docs.select(F.col(id_col).alias("id"),
                          fingerprint_column(text_col, words).alias("print")).checkpoint()
    points = printed.groupBy("print").agg(F.min("id").alias("node")).checkpoint()
    roots = component_roots(near_links(points.where("node is not null"), max_distance))
    groups = points.join(roots, "node", "left").select(
        "print", F.coalesce("root", "node").alias("component"))
    return printed.join(groups, "print").select("id", "print", "component")
