"""Queries over ``corpus_lines`` (line_id, path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import layouts
from tallyloom.operators import corpus as C
from tallyloom.operators.search_index import add_to_index, index_blocks
from tallyloom.plans import jobs
from tallyloom.plans.sql_common import CLEAN_WORDS, FILE, RAW_TOKENS, WS_CHARS
from tallyloom.session import scratch_path
from tallyloom.sources.keyvalue import read_pairs, write_pairs
from tallyloom.sources.sinks import write_lines
from tallyloom.sources.tables import read_table
from tallyloom.sources.text import read_word_counts


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_lines")


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    return C.word_file_counts(_corpus(spark, tables))


WORDS_SQL = f"SELECT line_id, {FILE} AS file, unnest({CLEAN_WORDS}) AS word FROM corpus_lines"
COUNTS_SQL = f"SELECT word, file, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word, file"


def corpus_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each corpus line with the base name of its file."""
    return C.file_names(_corpus(spark, tables))


CORPUS_FILE_NAMES_SQL = f"SELECT line_id, {FILE} AS file, line FROM corpus_lines"


def non_empty_corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus lines that are not the empty string (blank-only lines stay)."""
    return C.non_empty_lines(_corpus(spark, tables)).select("line_id", "line")


NON_EMPTY_CORPUS_LINES_SQL = "SELECT line_id, line FROM corpus_lines WHERE line <> ''"


def clean_word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per cleaned word occurrence, with its line and file."""
    return C.word_tokens(_corpus(spark, tables))


CLEAN_WORD_TOKENS_SQL = WORDS_SQL


def word_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every cleaned word in every file."""
    return _counts(spark, tables)


WORD_FILE_COUNTS_SQL = COUNTS_SQL


def word_counts_with_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per file; the line and word counters come with the pass."""
    counts, _ = C.observed_word_counts(_corpus(spark, tables))
    return counts


WORD_COUNTS_WITH_COUNTERS_SQL = COUNTS_SQL


def corpus_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Total lines (empty ones included) and total cleaned words."""
    return C.corpus_counters(_corpus(spark, tables))


CORPUS_COUNTERS_SQL = (f"SELECT count(*) AS lines, "
                       f"CAST(coalesce(sum(len({CLEAN_WORDS})), 0) AS BIGINT) AS words "
                       f"FROM corpus_lines")


def word_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Each word's (file, n) posting list, sorted by file."""
    return C.word_postings(_counts(spark, tables))


def ranked_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Each word's postings by count descending; words in descending order."""
    return C.ranked_postings(_counts(spark, tables))


RANKED_POSTINGS_LISTED_SQL = (f"SELECT word, list({{'file': file, 'n': n}} ORDER BY n DESC, file) "
                              f"AS postings FROM ({COUNTS_SQL}) GROUP BY word")


def top_three_files_per_word(spark: SparkSession, tables: str) -> DataFrame:
    """The three files in which each word is most frequent."""
    return C.top_files_per_word(_counts(spark, tables), 3)


TOP_THREE_FILES_PER_WORD_SQL = f"""
SELECT word, file, n FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, file) AS rn
  FROM ({COUNTS_SQL})) WHERE rn <= 3
ORDER BY word DESC, n DESC, file"""


def top_ten_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One (word, file) row for each of the ten largest distinct counts."""
    return C.top_distinct_counts(_counts(spark, tables), 10)


TOP_TEN_WORD_COUNTS_SQL = f"""
SELECT min_by(word, word || chr(0) || file) AS word,
       min_by(file, word || chr(0) || file) AS file, n
FROM ({COUNTS_SQL}) GROUP BY n ORDER BY n DESC LIMIT 10"""


def top_word_counts_plain(spark: SparkSession, tables: str) -> DataFrame:
    """The ten (word, file) pairs with the highest counts, ranked 1 to 10."""
    return C.top_counts(_counts(spark, tables), 10)


TOP_WORD_COUNTS_PLAIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word, file) AS INTEGER) AS rank, word, file, n
FROM ({COUNTS_SQL}) ORDER BY n DESC, word, file LIMIT 10"""


def corpus_word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Corpus-wide occurrences of each word and the number of files using it."""
    return C.word_totals(_counts(spark, tables))


CORPUS_WORD_TOTALS_SQL = (f"SELECT word, sum(n)::BIGINT AS n, count(*) AS files "
                          f"FROM ({COUNTS_SQL}) GROUP BY word")


def raw_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per raw token occurrence of every line."""
    return C.token_rows(_corpus(spark, tables))


RAW_TOKENS_SQL = f"SELECT line_id, {FILE} AS file, unnest({RAW_TOKENS}) AS token FROM corpus_lines"

TOKEN_FILES_SQL = (f"SELECT DISTINCT token, file FROM (SELECT {FILE} AS file, "
                   f"unnest({RAW_TOKENS}) AS token FROM corpus_lines WHERE line <> '')")


INDEX_LISTED_SQL = (f"SELECT token, list_sort(list(file)) AS files FROM ({TOKEN_FILES_SQL}) "
                    f"GROUP BY token")


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw token of the non-empty lines with the sorted files holding it."""
    pairs = C.non_empty_lines(C.with_file(_corpus(spark, tables)))
    return C.inverted_index(pairs)


INVERTED_INDEX_LISTED_SQL = INDEX_LISTED_SQL


def token_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of files containing each non-empty raw token."""
    return C.token_file_counts(_corpus(spark, tables))


TOKEN_FILE_COUNTS_SQL = (f"SELECT token, count(*) AS files FROM ({TOKEN_FILES_SQL}) "
                         f"WHERE token <> '' GROUP BY token")


def frequent_terms(spark: SparkSession, tables: str, count: int = 2) -> list[str]:
    """The ``count`` words used in the most files (a default search)."""
    totals = C.word_totals(_counts(spark, tables))
    rows = totals.orderBy(F.desc("files"), F.desc("n"), "word").limit(count).collect()
    return [r.word for r in rows]


def search_all_terms(spark: SparkSession, tables: str,
                     terms: list[str] | None = None) -> DataFrame:
    """Files containing every term, ranked by total term occurrences.

    Without ``terms`` the two words found in the most files are searched.
    """
    if terms is None:
        terms = frequent_terms(spark, tables)
    return C.search_all_terms(_counts(spark, tables), terms)


def search_all_terms_sql(terms: list[str]) -> str:
    wanted = sorted(set(terms))
    if not wanted:
        return "SELECT 1::INTEGER AS rank, '' AS file, 0::BIGINT AS score WHERE false"
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in wanted)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, file) AS INTEGER) AS rank, file, score
FROM (SELECT file, sum(n)::BIGINT AS score FROM ({COUNTS_SQL})
      WHERE word IN ({listed}) GROUP BY file HAVING count(*) = {len(wanted)})"""


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct cleaned words in each file."""
    return C.distinct_words_per_file(_corpus(spark, tables))


APPROX_DISTINCT_WORDS_SQL = (f"SELECT file, count(DISTINCT word) AS words "
                             f"FROM ({WORDS_SQL}) GROUP BY file")


def compact_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """(file, line) for every non-empty corpus line, as stored by compaction."""
    return C.non_empty_lines(C.with_file(_corpus(spark, tables))).select("file", "line")


COMPACT_CORPUS_SQL = f"SELECT {FILE} AS file, line FROM corpus_lines WHERE line <> ''"


def compact_then_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the corpus into a key/value file, then index that file.

    The compacted file goes to a new folder under the checkpoint root; the
    index is read from it only after it has been written completely.
    """
    staged = scratch_path(spark, "compacted-corpus")
    write_pairs(compact_corpus(spark, tables), staged, "file", "line")
    return C.inverted_index(read_pairs(spark, staged, "file", "line"))


COMPACT_THEN_INDEX_LISTED_SQL = INDEX_LISTED_SQL
WORD_POSTINGS_LISTED_SQL = (f"SELECT word, list_sort(list({{'file': file, 'n': n}})) AS postings "
                            f"FROM ({COUNTS_SQL}) GROUP BY word")


def repeated_lines(spark: SparkSession, tables: str, min_files: int = 2) -> DataFrame:
    """Non-blank line texts found in at least ``min_files`` files (boilerplate).

    ``files`` counts distinct files holding the exact text and ``n`` all its
    occurrences. Each (line, file) is reduced map-side first, so a line
    repeated in every file costs one row per file and task.
    """
    return C.repeated_lines(_corpus(spark, tables), min_files)


REPEATED_LINES_SQL = f"""
SELECT line, count(DISTINCT {FILE}) AS files, count(*) AS n FROM corpus_lines
WHERE trim(line, {WS_CHARS}) <> '' GROUP BY line HAVING count(DISTINCT {FILE}) >= 2"""


def corpus_line_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct corpus line text once, kept at its first path and line number."""
    return C.first_occurrences(_corpus(spark, tables))


CORPUS_LINE_DEDUPE_SQL = """
SELECT line_id, path, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY path, line_no, line_id) AS rn
  FROM corpus_lines) WHERE rn = 1"""


def file_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """The three words that set each file apart, ranked from saved ``word<TAB>file---n`` lines."""
    saved = scratch_path(spark, "word-counts")
    write_lines(layouts.word_file_n(C.word_file_counts(read_table(spark, tables, "corpus_lines"))), saved)
    return C.file_keywords(read_word_counts(spark, saved))


FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_FILE_COUNTS_SQL}),
     uses AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
     scored AS (SELECT file, word, n, round(n * ln((SELECT count(DISTINCT file) FROM counts) / df), 6) AS score
                FROM counts JOIN uses USING (word))
SELECT file, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank, word, n, score
FROM scored WHERE score > 0 QUALIFY rank <= 3"""


def stored_search_index(spark: SparkSession, tables: str, block: int = 128) -> DataFrame:
    """Every word's postings in blocks, read back from an index stored for the corpus."""
    index = scratch_path(spark, "search-index")
    add_to_index(_corpus(spark, tables), index, block)
    return index_blocks(spark, index, block)


STORED_SEARCH_INDEX_LISTED_SQL = f"""
SELECT word, CAST(place // 128 AS INTEGER) AS block, list({{'file': file, 'n': n}} ORDER BY file) AS postings
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY file) - 1 AS place FROM ({COUNTS_SQL}))
GROUP BY word, block"""


def pack_corpus_by_size(spark: SparkSession, tables: str, target_bytes: int = 1 << 20) -> DataFrame:
    """What each of the files holds that the corpus is merged into, each of about ``target_bytes``."""
    stored = scratch_path(spark, "packed-corpus")
    jobs.pack_corpus_by_size(spark, tables, stored, target_bytes=target_bytes)
    return spark.read.parquet(f"{stored}/contents")
