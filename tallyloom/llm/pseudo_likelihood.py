"""Document scores by masked pseudo-likelihood.

A small network predicts each word from the two words on either side. Its
words are classes: frequent ones have a class of their own, others share one,
within which their corpus frequency decides. It first predicts the group of
a class, then the class within its group, so that many classes stay cheap.

Vocabularies grow like the square root of the text, so the hashed words that
are told apart do too, and the classes like the square root of those. The
corpus is dealt by text into parts; each part starts from the same weights and
learns from all its words, and the parts' weights are averaged. A document's
score is the sum of its words' log-probabilities, each given both sides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.sums import summed

#: Hidden units, and the places of the words a prediction sees.
HIDDEN, PLACES = 8, (-2, -1, 1, 2)
#: Fewest hashed words told apart, and how many there are for each square root of a byte.
LEAST_CELLS, CELLS_PER_ROOT = 1 << 16, 8
#: Bytes that a part of the corpus has for each weight, so that averaging moves little beside the texts.
BYTES_PER_WEIGHT = 300
#: Words in a training step; step size.
STEP, RATE = 4096, 0.1
#: Words that are handled at once.
BLOCK = 1 << 15


class Model(NamedTuple):
    """Class of each hashed word, log-share of the word in its class, and the weights."""

    classes: np.ndarray
    shares: np.ndarray
    weights: np.ndarray

    @property
    def side(self) -> int:
        return side_of(len(self.classes))


def cells_for(size: int) -> int:
    """Hashed words that are told apart in a corpus of ``size`` bytes: a power of two."""
    return max(LEAST_CELLS, 1 << int(CELLS_PER_ROOT * size**0.5).bit_length())


def side_of(cells: int) -> int:
    """Number of groups of classes, and of classes in each."""
    return round(cells**0.25)


def hashed(text: str | None, cells: int) -> np.ndarray:
    """Hashed lower-case words of the whole text."""
    words = text.encode().lower().split() if text else []
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % cells


def shapes(side: int) -> tuple[tuple[int, ...], ...]:
    """Of the weights: words around, groups, their bias, classes in each group, their bias."""
    return (len(PLACES), side * side, HIDDEN), (HIDDEN, side), (side,), (side, HIDDEN, side), (side, side)


def layers(weights: np.ndarray, side: int) -> list[np.ndarray]:
    cuts = np.cumsum([np.prod(s) for s in shapes(side)])[:-1]
    return [part.reshape(shape) for part, shape in zip(np.split(weights, cuts), shapes(side))]


def start_model(counts: np.ndarray) -> Model:
    """Classes from the corpus counts, and weights that predict their frequency.

    A quarter of the classes are shared. The last one stands for a text's edge.
    """
    side = side_of(len(counts))
    own = 3 * side * side // 4
    classes = (np.arange(len(counts)) % (side * side - 1 - own) + own).astype(np.int32)
    classes[np.argsort(-counts, kind="stable")[:own]] = np.arange(own)
    smooth = counts + 0.5
    totals = np.maximum(np.bincount(classes, smooth, minlength=side * side), 1e-9)
    weights = np.random.default_rng(0).normal(0, 0.1, sum(np.prod(s) for s in shapes(side)))
    *_, group_bias, _, class_bias = layers(weights, side)
    group_bias[:] = np.log(totals.reshape(side, side).sum(axis=1) / totals.sum())
    class_bias[:] = np.log(totals.reshape(side, side))
    return Model(classes, np.log(smooth / totals[classes]).astype(np.float32), weights.astype(np.float32))


def predict(weights: np.ndarray, side: int, words: np.ndarray, around: np.ndarray,
            change: np.ndarray | None = None, amounts: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each word's class, given the classes around.

    The gradient of their negated sum, each word times its amount, is added
    to ``change`` if given.
    """
    near, groups, group_bias, classes, class_bias = layers(weights, side)
    order = np.argsort((words // side).astype(np.int16), kind="stable")  # words of one group lie together
    group, member = np.divmod(words[order], side)
    around = around[order]
    hidden = np.tanh(sum(near[k].take(around[:, k], axis=0) for k in range(len(PLACES))))
    found, back = np.zeros(len(words), np.float32), np.zeros_like(hidden)
    slopes = None if change is None else layers(change, side)
    amounts = None if change is None else amounts[order]

    def choose(rows: slice, right: np.ndarray, out: np.ndarray, bias: np.ndarray, layer: int, *which: int) -> None:
        scores = out.T @ hidden[rows].T + bias[:, None]  # a column for each word
        scores -= scores.max(axis=0)
        at = right, np.arange(len(right))
        chosen = scores[at]
        np.exp(scores, out=scores)
        totals = scores.sum(axis=0)
        found[rows] += chosen - np.log(totals)
        if slopes is not None:
            scores *= amounts[rows] / totals
            scores[at] -= amounts[rows]
            slopes[layer][which] += (scores @ hidden[rows]).T
            slopes[layer + 1][which] += scores.sum(axis=1)
            back[rows] += (out @ scores).T

    choose(slice(None), group, groups, group_bias, 1)
    cuts = np.searchsorted(group, np.arange(side + 1))
    for g in np.flatnonzero(np.diff(cuts)):
        rows = slice(cuts[g], cuts[g + 1])
        choose(rows, member[rows], classes[g], class_bias[g], 3, g)
    if slopes is not None:
        back *= 1 - hidden**2
        for k in range(len(PLACES)):
            at = around[:, k, None] * HIDDEN + np.arange(HIDDEN)
            slopes[0][k] += np.bincount(at.ravel(), back.ravel(), side * side * HIDDEN).reshape(-1, HIDDEN)
    logs = np.empty_like(found)
    logs[order] = found
    return logs


def surroundings(texts: list[np.ndarray], edge: int) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts, as classes, and the classes at ``PLACES`` around each; ``edge`` lies between texts."""
    reach = max(PLACES)
    lengths = np.array([len(t) for t in texts])
    gap = np.full(reach, edge, np.int32)
    line = np.concatenate([gap, *chain.from_iterable((t, gap) for t in texts)])
    at = np.arange(lengths.sum()) + np.repeat(reach * np.arange(1, len(texts) + 1), lengths)
    return line[at], np.stack([line[at + p] for p in PLACES], axis=1)


def learn(weights: np.ndarray, memory: np.ndarray, side: int, words: np.ndarray, around: np.ndarray,
          copies: np.ndarray) -> None:
    """Steps of adaptive gradient descent over the words, in place."""
    for at in range(0, len(words), STEP):
        part = slice(at, at + STEP)
        change = np.zeros_like(weights)
        amounts = (copies[part] / copies[part].sum()).astype(np.float32)
        predict(weights, side, words[part], around[part], change, amounts)
        memory += change**2
        weights -= RATE * change / np.sqrt(memory + 1e-8)


def blocks(texts: Iterable[str | None], cells: int) -> Iterator[list[np.ndarray]]:
    """The texts' hashed words, in lists of about ``BLOCK`` words."""
    held, words = [], 0
    for text in texts:
        held.append(hashed(text, cells))
        words += len(held[-1])
        if words >= BLOCK:
            yield held
            held, words = [], 0
    if held:
        yield held


def start_from(texts: DataFrame, cells: int) -> Model:
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(cells)
        for block in blocks(chain.from_iterable(b["text"] for b in batches), cells):
            counts += np.bincount(np.concatenate(block), minlength=cells)
        return counts

    return start_model(summed(texts, cells, count))


def train(texts: DataFrame) -> Model:
    """A model of all ``texts`` (one column, ``text``).

    Copies of a text are learnt from at once, with their number as weight, so
    a text that makes up much of the corpus is no burden to one task. Parts
    and their order follow from the texts alone; how ``texts`` is partitioned
    changes the weights by rounding only.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = start_from(texts, cells_for(size))
    if not size:
        return model
    side, cells = model.side, len(model.classes)
    shared = texts.sparkSession.sparkContext.broadcast(tuple(model))

    def improve(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        classes, _, start = shared.value
        weights, memory, seen, draw = start.copy(), np.zeros_like(start), 0.0, np.random.default_rng(0)
        copies: list[int] = []

        def read() -> Iterator[str]:
            for batch in batches:
                for text, n in zip(batch["text"], batch["copies"]):
                    copies.append(n)
                    yield text

        for block in blocks(read(), cells):
            words, around = surroundings([classes[c] for c in block], side * side - 1)
            amounts = np.repeat(np.array(copies, np.float64), [len(c) for c in block])
            order = draw.permutation(len(words))
            learn(weights, memory, side, words[order], around[order], amounts[order])
            seen += amounts.sum()
            copies.clear()
        return np.append(weights * seen, seen)

    parts = -(-size // (BYTES_PER_WEIGHT * len(model.weights)))
    dealt = (texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .repartition(parts, "text").sortWithinPartitions(F.xxhash64("text"), "text"))
    total = summed(dealt, len(model.weights) + 1, improve)
    shared.unpersist()
    return model._replace(weights=(total[:-1] / total[-1]).astype(np.float32)) if total[-1] else model


def log_likelihoods(texts: pd.Series, model: Model) -> pd.DataFrame:
    """Number of words of each text, and the sum of their log-probabilities."""
    sizes, sums = [], []
    side = model.side
    for block in blocks(texts, len(model.classes)):
        lengths = [len(c) for c in block]
        words, around = surroundings([model.classes[c] for c in block], side * side - 1)
        each = model.shares[np.concatenate(block)].astype(np.float64)
        for at in range(0, len(words), BLOCK):
            part = slice(at, at + BLOCK)
            each[part] += predict(model.weights, side, words[part], around[part])
        sizes += lengths
        sums.append(np.bincount(np.repeat(np.arange(len(block)), lengths), each, minlength=len(block)))
    return pd.DataFrame({"words": np.array(sizes, np.int64), "log_likelihood": np.concatenate(sums) if sums else []})


def likelihood_scores(docs: DataFrame, text_col: str = "text", score: str = "likelihood") -> DataFrame:
    """``docs`` with the struct ``score``: ``words`` and ``log_likelihood``.

    The model learns to predict every word of every text in ``docs`` once;
    then every word of every text is scored. Null and empty texts have no
    words and a log-likelihood of 0. Repeated rows count as often as they
    occur. Other columns pass through, and one named like ``score`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        tuple(train(docs.select(F.coalesce(text_col, F.lit("")).alias("text")))))

    @F.pandas_udf("words long, log_likelihood double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return log_likelihoods(texts, Model(*shared.value))

    return docs.withColumn(score, judge.asNondeterministic()(F.col(text_col)))
