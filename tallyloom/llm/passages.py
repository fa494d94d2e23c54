"""Benchmark passages inside training documents.

The documents' words are stored as a positional inverted index: a Parquet table
with a row for each term of each segment, which is a run of whole texts, and
the term's places in the segment. A search reads the benchmark's terms from it
and brings each segment's lists together. A window is looked up by its rarest
term: that term's list, shifted by its place in the window, gives the possible
starts, which are then intersected with the shifted lists of the other terms,
rarest first. Where some words may differ, a window is looked up by one more
term than that, as one of them must be in its place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import scratch_path

#: After ASCII lower-casing: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: The same words for Spark's functions, in text of any case.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a segment of the index, to within one text.
SEGMENT_WORDS = 1 << 20
#: Benchmark text searched at once; larger benchmarks are searched block by block.
BLOCK_BYTES = 32 << 20
#: Possible window starts held at once.
STARTS = 1 << 21
INDEX = "segment long, term binary, places array<int>, texts array<{key}>"
FOUND = ("segment long, number long, key {key}, words long, "
         "places array<int>, items array<long>, near_items array<long>")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode().lower()) if text else []


def segment_rows(number: int, keys: list, tokens: list[np.ndarray],
                 terms: dict[bytes, int], key_type: pa.DataType) -> pa.RecordBatch:
    """The index rows of one segment; the empty term stands after each text."""
    line = np.concatenate(tokens)
    ends = np.concatenate(([0], np.cumsum(np.bincount(line, minlength=len(terms)))))
    by_term = np.sort(line << 32 | np.arange(len(line))) & 0xFFFFFFFF  # the places, by term and then in order
    places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(by_term, pa.int32()))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms), number)), pa.array(list(terms), pa.binary()), places,
         pa.array([keys] + [None] * (len(terms) - 1), pa.list_(key_type))],
        names=["segment", "term", "places", "texts"])


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of a task's texts (key, text), segment by segment."""
    number = TaskContext.get().partitionId() << 32
    keys, tokens, held = [], [], 0
    terms = defaultdict(count().__next__)
    for batch in batches:
        key_type = batch.column(0).type
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = WORD.findall(text.as_py().lower())
            terms[b""]
            keys.append(key)
            tokens.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
            tokens.append(np.zeros(1, np.int64))
            held += len(words)
            if held >= SEGMENT_WORDS:
                yield segment_rows(number, keys, tokens, terms, key_type)
                number, keys, tokens, held = number + 1, [], [], 0
                terms = defaultdict(count().__next__)
    if keys:
        yield segment_rows(number, keys, tokens, terms, key_type)


def store_index(texts: DataFrame, path: str) -> DataFrame:
    """The positional index of ``texts`` (key of any simple type, text), written to ``path``.

    A row holds the ascending ``places`` of one ``term`` in one ``segment``.
    The empty term's places are the ends of the segment's texts, and its row
    alone lists their keys in ``texts``. A null text counts as empty; keys may
    be null or repeated. The table can be searched for any number of benchmarks.
    """
    schema = INDEX.format(key=texts.schema["key"].dataType.simpleString())
    rows = texts.select("key", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows.mapInArrow(index_texts, schema).write.parquet(path)
    return texts.sparkSession.read.schema(schema).parquet(path)


class Windows(NamedTuple):
    """The distinct windows of some benchmark items, as rows of term numbers."""

    terms: dict[bytes, int]
    rows: np.ndarray
    length: np.ndarray
    owners: list[list[int]]


def item_windows(items: list[tuple[int, str]], width: int) -> Windows:
    terms: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for item, text in items:
        ids = [terms.setdefault(w, len(terms) + 1) for w in words_of(text)]
        for at in range(max(1, len(ids) - width + 1) if ids else 0):
            owners.setdefault(tuple(ids[at:at + width]), set()).add(item)
    rows = np.zeros((len(owners), width), np.int32)
    for row, window in zip(rows, owners):
        row[:len(window)] = window
    return Windows(terms, rows, np.array([len(w) for w in owners], np.int64), [sorted(o) for o in owners.values()])


class Lists(NamedTuple):
    """A segment's posting lists, by the benchmark's term numbers.

    ``places`` holds the lists end to end; ``first`` and ``counts`` say where
    each begins and how long it is. ``term_at`` is the lists merged, for
    intersecting: the term at each place, 0 for one the benchmark lacks.
    """

    places: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    term_at: np.ndarray
    ends: np.ndarray


def read_lists(rows: pa.Table, terms: dict[bytes, int]) -> tuple[Lists, pa.Array]:
    """The lists of one segment's index rows, and the keys of its texts."""
    lists = rows["places"].combine_chunks()
    sizes, places = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    names = rows["term"].to_pylist()
    numbers = np.fromiter((terms.get(t, 0) for t in names), np.int64, len(names))
    begin = np.cumsum(sizes) - sizes
    at = names.index(b"")
    ends = places[begin[at]:begin[at] + sizes[at]]
    first, counts = np.zeros((2, len(terms) + 1), np.int64)
    first[numbers], counts[numbers] = begin, sizes
    counts[0] = 0
    term_at = np.zeros(ends[-1] + 1, np.int32)
    term_at[places] = np.repeat(numbers, sizes)
    return Lists(places, first, counts, term_at, ends), rows["texts"][at].values


def search(lists: Lists, windows: Windows, near: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, window, terms missing) once for each place that holds a window.

    All but at most ``near`` terms stand where the window has them.
    """
    rows, length = windows.rows, windows.length
    if not len(rows):
        return
    inside = np.arange(rows.shape[1]) < length[:, None]
    known = lists.counts[rows]
    order = np.argsort(np.where(inside & (known > 0), known, np.iinfo(np.int64).max), axis=1, kind="stable")
    allowed = np.where(length == rows.shape[1], near, 0)  # a short item has too few words to spare any
    spare = allowed - (inside & (known == 0)).sum(axis=1)
    for by in range(min(near + 1, rows.shape[1])):
        term = np.take_along_axis(rows, order[:, by:by + 1], axis=1)[:, 0]
        hits = np.where(spare >= by, lists.counts[term], 0)
        alive = np.flatnonzero(hits)
        ends = np.cumsum(hits[alive])
        total = int(ends[-1]) if len(ends) else 0
        for low in range(0, total, STARTS):
            at = np.arange(low, min(low + STARTS, total))
            pick = np.searchsorted(ends, at, side="right")
            window = alive[pick]
            start = lists.places[lists.first[term[window]] + at - (ends[pick] - hits[window])] - order[window, by]
            start, window = start[start >= 0], window[start >= 0]
            text = np.searchsorted(lists.ends, start)
            keep = start + length[window] <= lists.ends[text]  # no window runs from one text into the next
            text, start, window = text[keep], start[keep], window[keep]
            missing = np.zeros(len(start), np.int64)
            for k in range(rows.shape[1]):
                place = order[window, k]
                used = place < length[window]
                differs = used & (lists.term_at[np.where(used, start + place, 0)] != rows[window, place])
                missing += differs
                # A start with a rarer term in its place was found by that term.
                keep = differs if k < by else missing <= allowed[window]
                text, start, window, missing = text[keep], start[keep], window[keep], missing[keep]
            yield text, start, window, missing


def search_segment(rows: pa.Table, windows: Windows, near: int) -> pa.Table:
    """Every text of one segment: its words, places of hit words, and found items."""
    lists, keys = read_lists(rows, windows.terms)
    edge = np.zeros(len(lists.term_at) + 1, np.int64)
    exact, close = defaultdict(set), defaultdict(set)
    for text, start, window, missing in search(lists, windows, near):
        whole = missing == 0
        np.add.at(edge, start[whole], 1)
        np.add.at(edge, (start + windows.length[window])[whole], -1)
        for sets, of in ((exact, whole), (close, ~whole)):
            for t, w in set(zip(text[of].tolist(), window[of].tolist())):
                sets[t].update(windows.owners[w])
    begin = np.concatenate(([0], lists.ends[:-1] + 1))
    hit = np.flatnonzero(np.cumsum(edge) > 0)
    first_hits = np.append(np.searchsorted(hit, begin), len(hit))
    places = hit - np.repeat(begin, np.diff(first_hits))
    items = lambda sets: pa.array([sorted(sets.get(t, ())) for t in range(len(keys))], pa.list_(pa.int64()))
    return pa.table({
        "segment": pa.array(np.full(len(keys), rows["segment"][0].as_py())), "number": pa.array(np.arange(len(keys))),
        "key": keys, "words": pa.array(lists.ends - begin, pa.int64()),
        "places": pa.ListArray.from_arrays(pa.array(first_hits, pa.int32()), pa.array(places, pa.int32())),
        "items": items(exact), "near_items": items(close)})


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str,
                     block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text."""
    block, held = [], 0
    rows = benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    for item, text in rows.select(item_col, text_col).toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= block_bytes:
            yield block
            block, held = [], 0
    yield block


def search_index(index: DataFrame, benchmark: DataFrame, width: int, near: int, item_col: str = "item_id",
                 text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(key, words, places, items, near_items) for every indexed text.

    ``words`` is the text's number of words, ``places`` are those of the words
    inside an occurrence of ``width`` consecutive words of an item (an item
    with fewer words is one window), ``items`` are those items, sorted, and
    ``near_items`` those of which a window occurs with 1 to ``near`` other
    words. Without items or words nothing is found. Only lists of the benchmark's terms leave the index. The windows of one
    block of the benchmark are sent to all tasks; a benchmark beyond
    ``block_bytes`` is searched block by block, each from the same index.
    """
    spark, path = index.sparkSession, scratch_path(index.sparkSession, "passages")
    plain = F.translate(F.coalesce(text_col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(plain, F.lit(ANY_CASE_WORD), F.lit(0))
    terms = benchmark.select(F.explode(words.cast("array<binary>")).alias("term")).unionAll(
        spark.range(1).select(F.lit("").cast("binary")))
    found = FOUND.format(key=index.schema["texts"].dataType.elementType.simpleString())
    lists = index.join(terms, "term", "left_semi").select("segment", "term", "places", "texts")

    def searcher(shared: Broadcast):
        def answer(rows: pa.Table) -> pa.Table:
            return search_segment(rows, Windows(*shared.value), near)

        return answer

    for items in benchmark_blocks(benchmark, item_col, text_col, block_bytes):
        shared = spark.sparkContext.broadcast(tuple(item_windows(items, width)))
        lists.groupBy("segment").applyInArrow(searcher(shared), found).write.mode("append").parquet(path)
        shared.unpersist()
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return spark.read.schema(found).parquet(path).groupBy("segment", "number").agg(  # one row from each block
        F.first("key").alias("key"), F.first("words").alias("words"),
        every("places"), every("items"), every("near_items")).drop("segment", "number")


def unused(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, near: int = 0,
                  item_col: str = "item_id", text_col: str = "text",
                  marks: str = "marks", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages found in each whole text.

    Adds the struct ``marks``: ``words`` (the text's number of words),
    ``places`` (places of the words inside an occurrence of ``width``
    consecutive words of an item; an item with fewer words is one window),
    ``items`` (those items, sorted) and ``near_items`` (items of which a
    window occurs with 1 to ``near`` other words, whichever these are). A null
    or empty text has no words, an item without words no windows. Repeated
    rows stay; other columns pass through, and one named like ``marks`` is
    replaced.

    Texts are indexed and found again by their MD5. What is found is stored
    before it is joined to ``docs``, so Spark knows its size and moves the
    documents only if it is too large to send to all tasks.
    """
    spark = docs.sparkSession
    key, words, hits = (unused(name, docs.columns) for name in ("_key", "_words", "_hits"))
    digest = F.unhex(F.md5(F.col(text_col).cast("binary")))
    index = store_index(docs.select(digest.alias("key"), F.col(text_col).alias("text")), scratch_path(spark, "postings"))
    path = scratch_path(spark, "found")
    marked = search_index(index, benchmark, width, near, item_col, text_col, block_bytes)
    marked.where("size(places) + size(near_items) > 0").dropDuplicates(["key"]).write.parquet(path)
    found = spark.read.parquet(path).select(F.col("key").alias(key), F.struct("places", "items", "near_items").alias(hits))
    none = lambda name, kind: F.coalesce(F.col(f"{hits}.{name}"), F.array().cast(f"array<{kind}>")).alias(name)
    counted = docs.withColumn(key, digest).withColumn(
        words, F.coalesce(F.regexp_count(text_col, F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long"))
    return counted.join(found, key, "left").withColumn(marks, F.struct(
        F.col(words).alias("words"), none("places", "int"), none("items", "long"),
        none("near_items", "long"))).drop(key, words, hits)
