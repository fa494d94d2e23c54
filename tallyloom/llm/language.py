"""Language of texts, by naive Bayes over hashed character n-grams.

A bounded sample of texts in each known language gives the frequencies of its
character n-grams. The table of their logarithms has a fixed size for each
language and is broadcast; every text adds up the rows of its own n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.sums import summed
from tallyloom.operators.common import top_per_group

#: Lengths of the n-grams, table rows they are hashed to, and texts learnt from in each language.
SIZES, CELLS, SAMPLE = (1, 2, 3, 4), 1 << 16, 2048
#: Count given to every n-gram beforehand, so that none is impossible.
SMOOTHING = 0.5
#: N-grams looked up at once.
BLOCK = 1 << 18
#: The language of texts without a letter.
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_cells(text: str | None) -> Iterator[np.ndarray]:
    """Table rows of all n-grams of the lower-cased words, in pieces of bounded size."""
    letters = f" {NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
    step = BLOCK // len(SIZES)
    for at in range(0, len(codes), step):
        part = codes[at:at + step + max(SIZES) - 1]
        hashed, found = np.zeros(len(part) + 1, np.uint32), []
        for size in range(1, max(SIZES) + 1):
            hashed = hashed[:-1] * np.uint32(0x01000193) + part[size - 1:]
            if size in SIZES:
                found.append((hashed[:step] ^ hashed[:step] >> 15) * np.uint32(0x9E3779B1) >> 16)
        yield np.concatenate(found)


def _sparse_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, first places, table rows) of the texts' n-grams, about ``BLOCK`` at a time."""
    rows, cells, held = [], [], 0
    for row, text in enumerate(texts):
        for part in ngram_cells(text):
            rows.append(row)
            cells.append(part)
            held += len(part)
            if held >= BLOCK:
                yield np.array(rows), np.cumsum([0, *map(len, cells[:-1])]), np.concatenate(cells)
                rows, cells, held = [], [], 0
    if rows:
        yield np.array(rows), np.cumsum([0, *map(len, cells[:-1])]), np.concatenate(cells)


def log_likelihoods(texts: pd.Series, table: np.ndarray) -> np.ndarray:
    """Log-likelihood of every text (rows) in every language (columns)."""
    total = np.zeros((len(texts), table.shape[1]))
    for rows, starts, cells in _sparse_blocks(texts):
        np.add.at(total, rows, np.add.reduceat(table[cells], starts, axis=0, dtype=np.float64))
    return total


def language_table(docs: DataFrame, languages: list[str], lang_col: str, text_col: str) -> np.ndarray:
    """Log-probabilities of the n-grams (rows) in each language (columns)."""
    number = {name: n for n, name in enumerate(languages)}

    def gather(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros((len(number), CELLS))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for cells in ngram_cells(text):
                    counts[number[lang]] += np.bincount(cells, minlength=CELLS)
        return counts.ravel()

    sample = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = summed(sample, len(languages) * CELLS, gather).reshape(len(languages), CELLS) + SMOOTHING
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def predict_languages(docs: DataFrame, usable: Column | None = None, lang_col: str = "lang",
                      id_col: str = "doc_id", text_col: str = "text", found: str = "language",
                      sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``found``, a struct of the most likely language and its score from 0 to 1.

    The languages are those that ``lang_col`` names in rows with a text, an
    id and a true ``usable`` condition. In each, at most ``sample`` ids teach
    (those with the smallest hashes), so a rare language is learnt from all
    its texts and a common one costs no more. Every language is as likely
    beforehand as any other; equal likelihoods go to the name that sorts
    first. Only the whole text decides, so equal texts get equal results. A
    text that is null or has no letter gets ``und`` with score 0, as do all
    texts if there is nothing to learn from. Other columns pass through, and
    one named like ``found`` is replaced.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.where(usable) if usable is not None else known
    chosen = top_per_group(known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).distinct(),
                           ["_lang"], sample, [F.xxhash64("_id").asc(), F.col("_id").asc()])
    # At most ``sample`` rows for each language.
    taught = known.join(F.broadcast(chosen), (F.col(id_col) == F.col("_id")) & (F.col(lang_col) == F.col("_lang")),
                        "left_semi")
    languages = sorted(r[0] for r in known.select(lang_col).distinct().collect())
    if not languages:
        return docs.withColumn(found, F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))
    table = docs.sparkSession.sparkContext.broadcast(language_table(taught, languages, lang_col, text_col))

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        # Each letter is part of one n-gram of every length; it shall count once.
        likely = log_likelihoods(texts, table.value) / len(SIZES)
        best = likely.argmax(axis=1) if len(texts) else np.zeros(0, int)
        others = np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1) if len(texts) else np.ones(0)
        return pd.DataFrame({"lang": [languages[n] for n in best], "score": 1 / others})

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(found, judge.asNondeterministic()(F.col(text_col))).withColumn(
        found, F.struct(F.when(lettered, F.col(f"{found}.lang")).otherwise(UNDETERMINED).alias("lang"),
                        F.when(lettered, F.col(f"{found}.score")).otherwise(0.0).alias("score")))
