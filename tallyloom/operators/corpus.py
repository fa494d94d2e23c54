"""Text-corpus operators: words, counts, postings, tokens and indexes.

The corpus is ``(line_id, path, line)`` rows. ``file`` is the base name of
the path: equal base names in different folders are one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, clean_words, raw_tokens, trim_ws, word_pieces
from tallyloom.operators.common import global_rank, top_k, top_per_group


def with_file(corpus: DataFrame, path: str = "path") -> DataFrame:
    return corpus.withColumn("file", base_name(path))


def file_names(corpus: DataFrame) -> DataFrame:
    """(line_id, file, line): each line tagged with its file's base name."""
    return corpus.select("line_id", base_name("path").alias("file"), "line")


def non_empty_lines(corpus: DataFrame) -> DataFrame:
    """Drop lines that are exactly empty; blank-only lines stay."""
    return corpus.where(~F.col("line").eqNullSafe(F.lit("")))


def word_tokens(corpus: DataFrame) -> DataFrame:
    """(line_id, file, word): one row per cleaned word occurrence."""
    return corpus.select("line_id", base_name("path").alias("file"),
                         F.explode(word_pieces("line")).alias("word")).where(F.col("word") != "")


def word_file_counts(corpus: DataFrame) -> DataFrame:
    """(word, file, n): occurrences of each cleaned word per file.

    Aggregated map-side before the shuffle, so a very common word costs one
    row per (word, file, map task).
    """
    words = corpus.select(base_name("path").alias("file"),
                          F.explode(word_pieces("line")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def corpus_counters(corpus: DataFrame) -> DataFrame:
    """One row (lines, words): all lines, and all cleaned words, in one scan."""
    return corpus.agg(F.count(F.lit(1)).alias("lines"),
                      F.coalesce(F.sum(F.size(clean_words("line"))), F.lit(0))
                      .cast("bigint").alias("words"))


def observed_word_counts(corpus: DataFrame) -> tuple[DataFrame, Observation]:
    """``word_file_counts`` plus counters gathered during the same pass.

    The observation fills in (lines, words) when the counts are written.
    """
    obs = Observation("corpus_counters")
    watched = corpus.observe(obs, F.count(F.lit(1)).alias("lines"),
                             F.coalesce(F.sum(F.size(clean_words("line"))), F.lit(0))
                             .cast("bigint").alias("words"))
    return word_file_counts(watched), obs


def word_postings(counts: DataFrame) -> DataFrame:
    """(word, postings): each word's (file, n) list, sorted by file."""
    return counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("file", "n"))).alias("postings"))


def ranked_postings(counts: DataFrame) -> DataFrame:
    """(word, postings) with files by count descending, then file; words descending."""
    ranked = counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "file"))).alias("p"))
    postings = F.transform("p", lambda e: F.struct(e["file"].alias("file"),
                                                   (-e["neg"]).alias("n")))
    return ranked.select("word", postings.alias("postings")).orderBy(F.desc("word"))


def top_files_per_word(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` files where each word is most frequent; ties past k dropped.

    Rows come ordered by word descending, then n descending, then file.
    """
    kept = top_per_group(counts, ["word"], k, [F.desc("n"), F.asc("file")])
    return kept.select("word", "file", "n").orderBy(F.desc("word"), F.desc("n"), "file")


def top_distinct_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """One row per each of the ``k`` largest distinct n: its smallest (word, file)."""
    best = counts.groupBy("n").agg(F.min(F.struct("word", "file")).alias("m"))
    return (best.orderBy(F.desc("n")).limit(k)
            .select("m.word", "m.file", "n").orderBy(F.desc("n")))


def top_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """(rank, word, file, n): the ``k`` highest counts, ties by word then file."""
    ranked = top_k(counts, k, [F.desc("n"), F.asc("word"), F.asc("file")])
    return ranked.select("rank", "word", "file", "n").orderBy("rank")


def word_totals(counts: DataFrame) -> DataFrame:
    """(word, n, files): corpus-wide occurrences and number of files."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"),
                                      F.count(F.lit(1)).alias("files"))


def token_rows(corpus: DataFrame) -> DataFrame:
    """(line_id, file, token): one row per raw token occurrence."""
    return corpus.select("line_id", base_name("path").alias("file"),
                         F.explode(raw_tokens("line")).alias("token"))


def token_files(corpus: DataFrame) -> DataFrame:
    """Distinct (token, file) over the corpus's non-empty lines."""
    return token_rows(non_empty_lines(corpus)).select("token", "file").distinct()


def inverted_index(pairs: DataFrame) -> DataFrame:
    """(token, files): sorted distinct files per token, from (file, line) rows."""
    tokens = pairs.select("file", F.explode(raw_tokens("line")).alias("token"))
    return (tokens.distinct().groupBy("token")
            .agg(F.sort_array(F.collect_list("file")).alias("files")))


def token_file_counts(corpus: DataFrame) -> DataFrame:
    """(token, files): number of distinct files per non-empty raw token."""
    return (token_files(corpus).where(F.col("token") != "")
            .groupBy("token").agg(F.count(F.lit(1)).alias("files")))


def search_all_terms(counts: DataFrame, terms: list[str]) -> DataFrame:
    """(rank, file, score) for files containing every term.

    ``score`` sums the terms' occurrences in the file; ranks run 1..N by
    score descending, then file, numbered without a single-task window.
    """
    wanted = sorted(set(terms))
    if not wanted:
        return counts.sparkSession.createDataFrame([], "rank int, file string, score bigint")
    hits = counts.where(F.col("word").isin(wanted))
    per_file = (hits.groupBy("file")
                .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("score"))
                .where(F.col("terms") == len(wanted)).select("file", "score"))
    return global_rank(per_file, [F.desc("score"), F.asc("file")]).select(
        "rank", "file", "score")


def distinct_words_per_file(corpus: DataFrame) -> DataFrame:
    """(file, words): distinct cleaned words per file.

    Counted exactly in one pass: each (file, word) is reduced map-side, then
    counted per file. For a corpus of small files this ships less than a
    HyperLogLog sketch per file and task would (a sketch at 1% error is
    about 13 KB, more than a small file's vocabulary), and the count is
    exact, which is within any estimate's allowance.
    """
    words = corpus.select(base_name("path").alias("file"),
                          F.explode(word_pieces("line")).alias("word")).where(F.col("word") != "")
    return (words.distinct().groupBy("file").agg(F.count(F.lit(1)).alias("words")))


def repeated_lines(corpus: DataFrame, min_files: int = 2) -> DataFrame:
    """(line, files, n) for non-blank lines present in at least ``min_files`` files."""
    per_file = (corpus.where(trim_ws("line") != "")
                .groupBy("line", base_name("path").alias("file"))
                .agg(F.count(F.lit(1)).alias("c")))
    return (per_file.groupBy("line").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum("c").cast("bigint").alias("n"))
            .where(F.col("files") >= min_files))


def first_occurrences(corpus: DataFrame) -> DataFrame:
    """(line_id, path, line_no, line): each distinct line text once, at its
    first place by path then line number.

    ``min`` over a (path, line_no, line_id) struct is a partial aggregate, so
    a line repeated in every file (or the empty line) costs one row per map
    task before the shuffle.
    """
    first = corpus.groupBy("line").agg(F.min(F.struct("path", "line_no", "line_id")).alias("f"))
    return first.select(F.col("f.line_id").alias("line_id"), F.col("f.path").alias("path"),
                        F.col("f.line_no").alias("line_no"), "line")


def file_keywords(counts: DataFrame, k: int = 3) -> DataFrame:
    """(file, rank, word, n, score): the words that set each file apart.

    A word's score is its count in the file times the logarithm of how rarely
    files contain it; words that every file has score 0 and are left out.
    """
    files = counts.select("file").distinct().count()
    uses = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(uses, "word").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("df")), 6)).where("score > 0")
    return top_per_group(scored, ["file"], k, [F.desc("score"), F.asc("word")], rank="rank").select(
        "file", "rank", "word", "n", "score")
