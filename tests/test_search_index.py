"""The stored search index, grown by deliveries of made-up text files."""

import re

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tallyloom.operators import corpus as C
from tallyloom.operators import search_index as S

FILES = {f"corpus/{folder}/f{n}.txt": ["the cat", f"word{n % 5} the", ""] for folder in "ab" for n in range(12)}


def lines(spark, files):
    rows = [(path, line) for path, text in files.items() for line in text]
    return spark.createDataFrame(rows, "path string, line string")


def blocks(spark, index):
    return sorted(rows_of(S.index_blocks(spark, index, 4)))


@pytest.fixture()
def at_once(spark, scratch):
    S.add_to_index(lines(spark, FILES), f"{scratch}/once", 4)
    return blocks(spark, f"{scratch}/once")


def test_blocks_are_full_but_the_last_and_in_file_order(at_once):
    the = [postings for word, _, postings in at_once if word == "the"]
    assert [len(p) for p in the] == [4, 4, 4]
    assert [file for p in the for file, _ in p] == sorted(f"f{n}.txt" for n in range(12))
    assert {n for p in the for _, n in p} == {4}  # both folders' files of one name


def test_deliveries_in_any_order_give_the_same_index(spark, scratch, at_once):
    paths = sorted(FILES)
    for part in (paths[15:], paths[:2], paths[2:15], paths[:2]):
        S.add_to_index(lines(spark, {p: FILES[p] for p in part}), f"{scratch}/grown", 4)
    assert blocks(spark, f"{scratch}/grown") == at_once


def test_known_files_are_skipped_and_changed_ones_replaced(spark, scratch):
    index, path = f"{scratch}/index", "corpus/a/f0.txt"
    S.add_to_index(lines(spark, FILES), index)
    before = S.segments(spark, index)
    assert S.add_to_index(lines(spark, FILES), index) == {"files": 0, "unused": []}
    assert S.segments(spark, index) == before
    for text in (["only dogs"], ["only birds"], FILES[path]):
        assert S.add_to_index(lines(spark, {path: text}), index)["files"] == 1
        expected = rows_of(C.word_file_counts(lines(spark, {**FILES, path: text})))
        assert sorted(rows_of(S.stored_counts(spark, index))) == sorted(expected)


def test_search_opens_only_the_files_of_its_terms(spark, scratch):
    index = f"{scratch}/index"
    files = {f"p{n}": [f"{chr(97 + n % 26)}word{n} common"] for n in range(200)}
    S.add_to_index(lines(spark, files), index)
    counts = C.word_file_counts(lines(spark, files))
    for terms in (["common", "aword0"], ["common"], ["missing"], ["common", "missing"], []):
        assert rows_of(S.search_stored_index(spark, index, terms)) == rows_of(C.search_all_terms(counts, terms))
    plan = S.stored_postings(spark, index, ["aword0"])._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "aword0" in plan


def test_an_unfinished_delivery_is_not_seen(spark, scratch, monkeypatch):
    index = f"{scratch}/index"
    S.add_to_index(lines(spark, {"a": ["one"]}), index)
    monkeypatch.setattr(S, "_versions", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        S.add_to_index(lines(spark, {"b": ["two"]}), index)
    monkeypatch.undo()
    assert [r.word for r in S.stored_counts(spark, index).collect()] == ["one"]


def test_empty_corpus(spark, scratch):
    S.add_to_index(lines(spark, {}), f"{scratch}/index")
    assert blocks(spark, f"{scratch}/index") == []


def test_words_are_counted_in_tasks_that_do_not_grow_with_the_corpus(spark):
    corpus = spark.range(400).select(F.format_string("corpus/f%03d.txt", "id").alias("path"),
                                     F.lit("one two three four").alias("line"))
    counts = S._word_counts(corpus, corpus.select("path", F.length("line").alias("size")), per_task=180)
    assert counts.count() == counts.where("n = 1").count() == 4 * 400
    tasks = counts.groupBy(F.spark_partition_id().alias("task")).count()
    assert tasks.agg(F.max("count")).first()[0] < 4 * 400 / 8


def test_postings_are_grouped_and_sorted_in_one_shuffle(spark, scratch):
    S.add_to_index(lines(spark, FILES), f"{scratch}/index")
    counts = S.stored_counts(spark, f"{scratch}/index", in_order=True)
    assert "hashpartitioning" not in counts._jdf.queryExecution().executedPlan().toString()
    blocks = S._blocks(spark.createDataFrame([("a", "f", 1)], "word string, path string, n long"), "path", 4, in_order=True)
    for rows, keys in ((counts, ["word", "file"]), (blocks, ["word", "block"])):
        plan = rows.orderBy(*keys)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("rangepartitioning") == 1
        assert not re.search(rf"hashpartitioning\(word#\d+, {keys[1]}#", plan)


def test_missing_lines_and_words_without_letters_add_nothing(spark, scratch):
    text = {"a/f": ["one", None, "", "12 !"], "b/f": ["one two"], "c": [None]}
    S.add_to_index(lines(spark, text), f"{scratch}/index")
    assert blocks(spark, f"{scratch}/index") == [("one", 0, (("f", 2),)), ("two", 0, (("f", 1),))]
