"""Text quality by the votes of similar labelled documents.

A bounded sample of labelled texts is placed in a latent-semantic space: byte
trigram counts and immediate word repetitions, weighted, reduced by a singular
value decomposition. The
labelled vectors and the projection are small and of fixed size, so they are
broadcast; every document is then placed in the same space and compared with
every labelled vector in blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed byte trigrams and one count of repeated words; latent dimensions;
#: labelled documents kept at most.
TRIGRAMS, DIMENSIONS, SAMPLE = 4096, 64, 4096
FEATURES = TRIGRAMS + 1
NEIGHBOURS = 15
#: Votes of the base rate beside the neighbours', which decide for texts like no other.
BASE_VOTES = 0.05
#: Documents compared with all labelled vectors at once.
BLOCK = 1024


class Voters(NamedTuple):
    """Labelled documents in latent space; ``labels`` are 0 or 1."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def text_counts(text: str | None) -> np.ndarray:
    """Hashed byte-trigram counts of the whole text, then the bytes of words
    that repeat both words before them, which clean prose hardly does."""
    text = (text or "").encode()
    words, raw = text.split(), np.frombuffer(text, np.uint8)
    counts = np.zeros(FEATURES, np.float32)
    counts[TRIGRAMS] = sum(len(c) + 1 for a, b, c in zip(words, words[1:], words[2:]) if a == b == c)
    for at in range(0, max(0, len(raw) - 2), 1 << 20):
        part = raw[at:at + (1 << 20) + 2].astype(np.uint32)
        hashed = (part[:-2] * 0x9E3779B1 ^ part[1:-1] * 0x85EBCA6B ^ part[2:] * 0xC2B2AE35) >> 20
        counts[:TRIGRAMS] += np.bincount(hashed, minlength=TRIGRAMS)
    return counts


def text_shares(text: str | None) -> np.ndarray:
    """Square-rooted shares of the counts, so that long and short texts compare."""
    counts = text_counts(text)
    return np.sqrt(counts / max(counts.sum(), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(shares: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent space and voters from the text shares of labelled documents."""
    weights = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + 1
    shares = shares * weights
    projection = np.random.default_rng(0).normal(size=(FEATURES, DIMENSIONS)).astype(np.float32)
    for _ in range(8):  # subspace iteration towards the leading singular vectors
        projection = np.linalg.qr(shares.T @ (shares @ projection))[0]
    return Voters(weights, projection, _unit(shares @ projection), labels.astype(np.float32))


def vote(shares: np.ndarray, voters: Voters) -> np.ndarray:
    """Share of label 1 among the nearest voters, weighted by similarity.

    Each label's votes are divided by its frequency among all voters, so a
    rare label is not outvoted by mere number.
    """
    placed = _unit((shares * voters.weights) @ voters.projection)
    cosine = placed @ voters.vectors.T
    k = min(NEIGHBOURS, cosine.shape[1])
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 8
    prior = min(max(float(voters.labels.mean()), 1e-6), 1 - 1e-6)
    labels = voters.labels[nearest]
    good = (weight * labels).sum(axis=1) / prior + BASE_VOTES * prior
    bad = (weight * (1 - labels)).sum(axis=1) / (1 - prior) + BASE_VOTES * (1 - prior)
    return good / (good + bad)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column | None, label: str,
                    id_col: str, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text shares and labels of at most ``size`` labelled documents.

    The documents with the smallest id hashes are taken. Texts are turned
    into shares where they lie; the driver gets ``size`` fixed-size vectors.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).alias("_label"))
    known = known.where(usable) if usable is not None else known
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(size)

    @F.pandas_udf("binary")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([text_shares(t).astype(np.float16).tobytes() for t in texts])

    rows = (docs.select(id_col, text_col).join(F.broadcast(known), id_col)
            .select(id_col, "_label", shares(text_col).alias("shares"))
            .dropDuplicates([id_col]).orderBy(id_col).collect())
    known_shares = np.array([np.frombuffer(r.shares, np.float16) for r in rows], np.float32)
    return known_shares.reshape(-1, FEATURES), np.array([r._label for r in rows])


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                   score: str = "score", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a quality ``score`` from 0 to 1 of each whole text.

    ``labels`` (id, ``label``) teaches the score; ``usable``, a condition on
    its id, keeps rows out of the training. At most ``sample`` labelled
    documents vote. Only the text decides a score: null and empty texts get
    the score of a text without trigrams, and equal texts equal scores.
    Without any usable label every score is 0.5. Labels other than 0 and 1
    are ignored; an id labelled twice takes the larger one. Other columns
    pass through, and one named like ``score`` is replaced.
    """
    shares, known = labelled_sample(docs, labels, usable, label, id_col, text_col, sample)
    if not len(known):
        return docs.withColumn(score, F.lit(0.5))
    voters = docs.sparkSession.sparkContext.broadcast(tuple(fit(shares, known)))

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        scores = [vote(np.array([text_shares(t) for t in texts.iloc[at:at + BLOCK]]),
                       Voters(*voters.value))
                  for at in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.withColumn(score, judge.asNondeterministic()(F.col(text_col)))
