"""Whole queries over a few written-out rows, with their expected results spelled out."""

import os

from helpers import rows_of
from tallyloom.plans import corpus, graph, staff


def _table(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_headcounts_per_department(spark, scratch):
    _table(spark, scratch, "dept_lines", "line_id long, line string", [(0, "1 Sales"), (9, "2 Stock")])
    _table(spark, scratch, "emp_lines", "line_id long, line string",
           [(0, "7 Ann 1"), (9, "8 Bo 1"), (18, "9 Cy 2"), (27, "7 Ann 1"), (36, "5 Di 4")])
    got = {tuple(r) for r in staff.department_headcounts(spark, scratch).collect()}
    assert got == {("Sales", 3, 2), ("Stock", 1, 1), (None, 1, 1)}


def test_most_followed_users(spark, scratch):
    _table(spark, scratch, "follow_lists", "line_id long, line string",
           [(0, "a:b,c,b"), (9, "b:c"), (18, "d:c,a"), (27, "no colon")])
    got = graph.top_followed_users(spark, scratch)
    assert sorted((r["user"], r["followers"]) for r in got.collect()) == [("a", 1), ("b", 1), ("c", 3)]


def test_corpus_words_and_repeated_lines(spark, scratch):
    _table(spark, scratch, "corpus_lines", "line_id long, path string, line_no int, line string",
           [(0, "corpus/x/2026/f1", 1, "red blue"), (1, "corpus/x/2026/f1", 2, "red"),
            (2, "corpus/x/2026/f2", 1, "red blue"), (3, "corpus/x/2026/f2", 2, "")])
    totals = rows_of(corpus.corpus_word_totals(spark, scratch))
    assert sorted(totals) == [("blue", 2, 2), ("red", 3, 2)]
    assert [r.line for r in corpus.repeated_lines(spark, scratch).collect()] == ["red blue"]
