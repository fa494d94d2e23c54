"""Spelling variants, found through a reduced alphabet.

Each letter is hashed to one of a few symbols. Words one edit apart are then
equal or one edit apart as reduced words too, and a reduced word has few
neighbours. They are generated, joined with the reduced vocabulary, and each
match is verified on the original words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

LETTER_RUN = r"[A-Za-z\x{C0}-\x{FF}]+"
#: Symbols of the reduced alphabet; a letter's code modulo this number spreads the common ones well.
SYMBOLS = 8
#: A reduced word's key is its symbols as digits to this base, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Neighbours of words made at once.
BLOCK = 1 << 20


def lower_ascii(word: str | Column) -> Column:
    """``word`` with A to Z, and no other letters, in lower case."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, one row with a lower-cased ``word`` for each run of letters in it."""
    others = [c for c in docs.columns if c not in (text_col, "word")]
    runs = F.regexp_extract_all(text_col, F.lit(LETTER_RUN), F.lit(0))
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _neighbours(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, keys) of reduced words one edit away; ``symbols`` has a row for each word.

    Of two neighbours, the one with the lower symbol or the additional symbol
    generates the other, so every pair is met once.
    """
    count, length = symbols.shape
    power = np.full(length, BASE, np.uint64)
    power[:1] = 1
    power = np.cumprod(power, dtype=np.uint64)
    digits = symbols * power
    upto = np.cumsum(digits, axis=1, dtype=np.uint64)
    whole = upto[:, -1]
    yield np.arange(count), whole
    for symbol in range(2, SYMBOLS + 1):
        word, place = np.nonzero(symbols < symbol)
        yield word, whole[word] + (np.uint64(symbol) - symbols[word, place]) * power[place]
    last_of_run = np.ones(symbols.shape, bool)  # leaving out any symbol of a run gives the same word
    last_of_run[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
    word, place = np.nonzero(last_of_run)
    yield word, upto[word, place] - digits[word, place] + (whole[word] - upto[word, place]) * np.uint64(INVERSE)


def _reduced(batches: Iterator[pd.DataFrame], all_edits: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lengths = batch["word"].str.len().to_numpy()
        for length in np.unique(lengths):
            alike = batch[lengths == length]
            step = max(1, BLOCK // int(length))
            for at in range(0, len(alike), step):
                words, ids = alike["word"].iloc[at:at + step], alike["id"].to_numpy()[at:at + step]
                codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(ids), -1)
                symbols = (codes % SYMBOLS + 1).astype(np.uint64)
                for word, keys in _neighbours(symbols):
                    yield pd.DataFrame({"id": ids[word], "key": keys.view(np.int64)})
                    if not all_edits:
                        break


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(id, other) for every two words of ``vocabulary`` (id, word) that are one edit apart, both ways.

    An edit inserts, deletes or replaces one character. Words must not be
    empty or occur twice.
    """
    words = vocabulary.select("id", "word")
    own = words.mapInPandas(lambda b: _reduced(b, False), "id long, key long")
    around = words.mapInPandas(lambda b: _reduced(b, True), "id long, key long")
    met = around.join(own.withColumnRenamed("id", "other"), "key").where("id != other").select("id", "other")
    spelt = met.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("word").alias("_word")), "other")
    near = spelt.where(F.levenshtein("word", "_word", 1) == 1).select(
        F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()
    return near.select(F.explode(F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"),
                                                                           F.col("id").alias("other")))).alias("p")
                       ).select("p.*")


def spelling_groups(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2,
                    word_col: str = "word") -> DataFrame:
    """(word, form, root, n, n_near, form_n): each frequent word with the spelling it is a variant of.

    ``words`` has a row for each occurrence. Words of at least ``min_length``
    characters that occur ``min_count`` times or more take part. A word's
    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else
    null; ``root`` is where following the forms ends, which is the word
    itself if it has none. ``n_near`` counts the words one edit away. Null
    words are left out, other columns are ignored, and an empty table gives
    no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to a word")
    checkpoint_root(words.sparkSession)
    counts = words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where((F.length("word") >= max(1, min_length)) & (F.col("n") >= min_count))
    vocabulary = counts.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    other = vocabulary.select(F.col("id").alias("other"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = near_words(vocabulary).join(other, "other").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    found = vocabulary.join(best, "id", "left").drop("id")
    often = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", F.when(often, F.col("best.form")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(often, -F.col("best.less")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """(word, root) of the words with a form. Each round doubles the forms followed."""
    steps = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps
