"""Exact nearest vectors by inner product, in order of impact.

Vectors are compared in blocks of queries and candidates. Within a block, the
candidates' components are postings in segments by magnitude. The segments
with most impact are added to the scores first; after each, what the rest can
still add is bounded. Once few candidates can be among a query's best, only
those are scored exactly. Without such a proof all segments are processed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors in a block, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
#: Share of pairs that may be left to exact scoring.
FEW = 0.05


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, parts): vectors as whole numbers, without null or non-finite ones."""
    value = lambda x: x.cast("double")
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(value(x) * scale)).alias("parts"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for line, row in zip(out, rows):
        line[:len(row)] = row
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, found: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of the ``k`` best ``found`` vectors for each query."""
    top = max(int(np.abs(found).max(initial=0)), int(np.abs(queries).max(initial=0)), 1)
    # Whole numbers below 2**53 are exact as doubles, which multiply faster.
    exact = np.float64 if top * top * max(1, found.shape[1]) < 1 << 53 else np.int64
    queries, found = queries.astype(exact), found.astype(exact)
    own = query_ids[:, None] == ids[None, :]
    scores = np.zeros((len(queries), len(found)))
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)[:, None]
    rounding = 1e-9 * lengths * np.linalg.norm(found.astype(np.float64), axis=1)
    left, level = found.copy(), 1 << (top.bit_length() - 1)
    possible = np.ones_like(own)
    while left.any():
        segment = np.where(np.abs(left) >= level, left, 0)
        left -= segment
        level //= 2
        if not segment.any():
            continue
        scores += (queries @ segment.T).astype(np.float64)
        rest = np.linalg.norm(left.astype(np.float64), axis=1)
        bound = lengths * rest + rounding
        least = np.where(own, -np.inf, scores - bound)
        n = min(k, least.shape[1])
        sure = -np.partition(-least, n - 1, axis=1)[:, n - 1:n]
        possible = scores + bound >= sure
        if possible.mean() <= FEW:
            break
    out = []
    for q in range(len(queries)):
        at = np.flatnonzero(possible[q] & ~own[q])
        values = (found[at] @ queries[q]).astype(np.int64)
        for n in np.lexsort((ids[at], -values))[:k]:
            out.append((int(query_ids[q]), int(ids[at[n]]), int(values[n])))
    return out


def nearest(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best ``vectors``.

    Components x count as floor(``scale`` x). The score is the whole-number
    inner product; ties go to the smaller id. A row with the query's own id
    is no candidate. Fewer candidates than ``k`` are all returned. Vectors
    that are null or hold null or non-finite components take no part, nor do
    rows without an id; shorter vectors count as filled up with zeros, and
    repeated rows count once. Other columns are ignored.

    Queries meet every block of candidates, in blocks of their own. A task
    holds one pair of blocks and returns ``k`` rows per query.
    """
    asked = quantised(queries, id_col, vector_col, scale).distinct()
    given = quantised(vectors, id_col, vector_col, scale).distinct()
    many = lambda rows, size: max(1, -(-rows.count() // size))
    rows, columns = many(asked, QUERY_BLOCK), many(given, CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = asked.withColumn("row", block(rows)).withColumn("column", every(columns))
    given = given.withColumn("column", block(columns)).withColumn("row", every(rows))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "id", "score")])

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        best = []
        if len(some) and len(others):
            width = max(map(len, [*some["parts"], *others["parts"]]))
            best = best_in_block(_matrix(some["parts"], width), some["id"].to_numpy(),
                                 _matrix(others["parts"], width), others["id"].to_numpy(), k)
        return pd.DataFrame(best, columns=schema.names, dtype="int64")

    met = asked.groupBy("row", "column").cogroup(given.groupBy("row", "column")).applyInPandas(compare, schema)
    order = F.struct((-F.col("score")).alias("loss"), "id")
    best = met.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.loss")).alias("score"))
