"""A stored word index of a text corpus that grows as files arrive.

``index/segments/<name>`` holds what one delivery added:

* ``blocks`` (word, block, postings): each word's postings, cut into blocks
  and sorted by word,
* ``directory`` (file, first, last): the words each file of ``blocks`` spans,
* ``paths`` (path, mark): the text files in it, with a checksum of their lines,
* ``replaced`` (path, segment): files that it has a newer text of.

``index/versions`` lists the segments in use. A new version is written last,
so a search sees a delivery completely or not at all, and a failed run leaves
the index as it was. A delivery takes in earlier segments that are not much
larger than itself, so their number grows with the logarithm of the corpus.
Folders no longer in use are named to the caller and never removed here.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, word_pieces
from tallyloom.operators import corpus as C
from tallyloom.operators.common import tasks_for, with_running_total
from tallyloom.session import checkpoint_root
from tallyloom.streaming.keyed_table import finished_batches

BLOCK = 128
#: An earlier segment with at most this many times the new postings is merged with them.
GROWTH = 2
#: Characters of text whose words a task counts at a time.
TEXT_PER_TASK = 1 << 24


def _versions(index: str) -> str:
    return f"{index.rstrip('/')}/versions"


def segments(spark: SparkSession, index: str) -> list:
    """(segment, postings) of the segments in use, oldest first; none if there is no index yet."""
    versions = finished_batches(spark, _versions(index))
    if not versions:
        return []
    return spark.read.parquet(f"{_versions(index)}/batch={versions[-1]}").orderBy("place").collect()


def _together(spark: SparkSession, tables: list[DataFrame], schema: str) -> DataFrame:
    """The rows of all ``tables``, or an empty table if there are none.

    An empty table among others would hide from Spark how small they are, and
    a join with them would then shuffle every posting.
    """
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def _read(spark: SparkSession, index: str, names: list[str], part: str, schema: str) -> DataFrame:
    """``part`` of the named segments, with the segment each row comes from."""
    tables = [spark.read.schema(schema).parquet(f"{index.rstrip('/')}/segments/{n}/{part}").withColumn("segment", F.lit(n))
              for n in names]
    return _together(spark, tables, f"{schema}, segment string")


def _in_force(rows: DataFrame, index: str, names: list[str]) -> DataFrame:
    """Rows (path, segment, ...) whose path has no newer text in a later segment."""
    replaced = _read(rows.sparkSession, index, names, "replaced", "path string, stale string").select(
        "path", F.col("stale").alias("segment"))
    return rows.join(replaced, ["path", "segment"], "left_anti")


def stored_postings(spark: SparkSession, index: str, terms: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """(word, path, n) of every word, or of ``terms`` only.

    With terms, the directories name the files to open, and the condition on
    the sorted words lets the scan skip all other blocks in them.
    """
    live = [s.segment for s in segments(spark, index)]
    names = live if names is None else names
    schema = "word string, block long, postings array<struct<path: string, n: bigint>>"
    if terms is None:
        blocks = _read(spark, index, names, "blocks", schema)
    else:
        spans = _read(spark, index, names, "directory", "file string, first string, last string")
        wanted = spark.createDataFrame([(t,) for t in sorted(set(terms))], "term string")
        hit = spans.join(F.broadcast(wanted), F.col("term").between(F.col("first"), F.col("last")), "left_semi")
        files = [(r.segment, f"{index.rstrip('/')}/segments/{r.segment}/blocks/{r.file}") for r in hit.collect()]
        tables = [spark.read.schema(schema).parquet(*[f for s, f in files if s == n]).withColumn("segment", F.lit(n))
                  for n in names if any(s == n for s, _ in files)]
        blocks = _together(spark, tables, f"{schema}, segment string").where(F.col("word").isin(sorted(set(terms))))
    rows = blocks.select("segment", "word", F.explode("postings").alias("p")).select("segment", "word", "p.*")
    return _in_force(rows, index, live).select("word", "path", "n")


def stored_counts(spark: SparkSession, index: str, terms: list[str] | None = None, in_order: bool = False) -> DataFrame:
    """(word, file, n) as ``corpus.word_file_counts`` gives, read from the index.

    With ``in_order`` the rows are dealt to tasks by ranges of word and file,
    so that sorting them takes no further shuffle.
    """
    rows = stored_postings(spark, index, terms).select("word", base_name("path").alias("file"), "n")
    return (rows.repartitionByRange("word", "file") if in_order else rows).groupBy("word", "file").agg(F.sum("n").alias("n"))


def search_stored_index(spark: SparkSession, index: str, terms: list[str]) -> DataFrame:
    """(rank, file, score) as ``corpus.search_all_terms`` gives, reading only the terms' blocks."""
    return C.search_all_terms(stored_counts(spark, index, terms), terms)


def _blocks(rows: DataFrame, by: str, size: int, in_order: bool = False) -> DataFrame:
    """(word, block, postings) of (word, ``by``, n) rows: ``size`` in each block but a word's last.

    With ``in_order`` the blocks are dealt to tasks as in ``stored_counts``.
    """
    placed = with_running_total(rows, ["word"], [by], F.lit(1), "place").select(
        "word", F.floor(F.col("place") / F.lit(size)).alias("block"), by, "n")
    return (placed.repartitionByRange("word", "block") if in_order else placed).groupBy("word", "block").agg(
        F.array_sort(F.collect_list(F.struct(by, "n"))).alias("postings"))


def index_blocks(spark: SparkSession, index: str, block: int = BLOCK) -> DataFrame:
    """(word, block, postings): each word's (file, n) in file order, ``block`` to a row.

    All segments are read as one and files of equal base name are added up,
    so the rows do not depend on how the corpus was delivered.
    """
    return _blocks(stored_counts(spark, index, in_order=True), "file", block).withColumn("block", F.col("block").cast("int"))


def _word_counts(corpus: DataFrame, files: DataFrame, per_task: int = TEXT_PER_TASK) -> DataFrame:
    """(word, path, n) of the (path, size) ``files``, whose texts are dealt to tasks by their total size.

    A task keeps its counts in memory, where they take far more room than the
    text they come from.
    """
    size = files.agg(F.sum("size")).first()[0] or 0
    tasks = tasks_for(corpus.sparkSession, size, per_task)
    lines = corpus.select("path", "line").repartition(tasks, "path")
    paths = files.select("path").repartition(tasks, "path").distinct()
    # Spark would move a semi-join ahead of the dealing, and then deal by size in bytes.
    return (lines.join(paths, "path")
            .select("path", F.explode(word_pieces("line")).alias("word")).where("word != ''")
            .groupBy("word", "path").agg(F.count(F.lit(1)).alias("n")))


def add_to_index(corpus: DataFrame, index: str, block: int = BLOCK) -> dict:
    """Add whole text files, as (path, line) rows, to the stored index.

    Files whose lines are stored already are skipped; a file with other lines
    than before takes the place of its earlier text. Only the delivery is
    read, never the text of earlier files. Returns how many files were added
    and the ``unused`` segment folders that the new version no longer needs.
    """
    spark, index = corpus.sparkSession, index.rstrip("/")
    checkpoint_root(spark)
    live = segments(spark, index)
    names = [s.segment for s in live]
    marks = corpus.groupBy("path").agg(F.xxhash64(
        F.count(F.lit(1)), F.sum(F.xxhash64("line").cast("decimal(38,0)"))).alias("mark"),
        F.sum(F.length("line")).alias("size"))
    known = _in_force(_read(spark, index, names, "paths", "path string, mark long"), index, names)
    fresh = marks.join(known.withColumnRenamed("mark", "old"), "path", "left").where(
        "old is null or old != mark").select("path", "mark", "segment", "size").checkpoint()
    added = fresh.count()
    if not added and live:
        return {"files": 0, "unused": []}
    counts = _word_counts(corpus, fresh).checkpoint()

    size, merged = counts.count(), []
    for segment in reversed(live):
        if segment.postings > GROWTH * size:
            break
        merged.append(segment.segment)
        size += segment.postings
    kept = [s for s in live if s.segment not in merged]
    newer = fresh.select("path")
    postings, paths = counts, fresh.select("path", "mark")
    stale = fresh.where("segment is not null").select("path", F.col("segment").alias("stale"))
    if merged:
        postings = postings.unionByName(stored_postings(spark, index, names=merged).join(newer, "path", "left_anti"))
        paths = paths.unionByName(known.where(F.col("segment").isin(merged)).select("path", "mark").join(
            newer, "path", "left_anti"))
        stale = stale.unionByName(_read(spark, index, merged, "replaced", "path string, stale string").drop("segment"))

    name = uuid.uuid4().hex[:12]
    folder = f"{index}/segments/{name}"
    _blocks(postings, "path", block, in_order=True).orderBy("word", "block").write.parquet(f"{folder}/blocks")
    paths.write.parquet(f"{folder}/paths")
    stale.where(F.col("stale").isin([s.segment for s in kept])).distinct().write.parquet(f"{folder}/replaced")
    written = spark.read.schema("word string").parquet(f"{folder}/blocks")
    written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("word").alias("first"), F.max("word").alias("last")).write.parquet(f"{folder}/directory")

    listed = [(n, s.segment, s.postings) for n, s in enumerate(kept)] + [(len(kept), name, size)]
    number = max(finished_batches(spark, _versions(index)), default=-1) + 1
    spark.createDataFrame(listed, "place int, segment string, postings long").coalesce(1).write.parquet(
        f"{_versions(index)}/batch={number}")
    return {"files": added, "unused": [f"{index}/segments/{m}" for m in merged]}
