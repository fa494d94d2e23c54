"""Stages of the corpus pipeline on small tables written here."""

import random

import corpus_pipeline


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(400)}" for _ in range(words))


def test_documents_with_reworded_benchmark_items_go(spark, scratch):
    item = prose(1, 60)
    reworded = " ".join("other" if n % 10 == 4 else w for n, w in enumerate(item.split()))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so {item} it is"), (2, f"so {reworded} it is"), (3, prose(2, 60))],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert [r.doc_id for r in kept.collect()] == [3]


def test_one_row_of_each_group_stays(spark):
    twice, nameless, mixed = prose(3, 300), prose(4, 300), prose(5, 300)
    rows = [(5, twice), (5, twice), (6, twice), (None, nameless), (None, nameless), (None, f"{nameless} end"),
            (None, mixed), (9, mixed), (8, mixed), (7, prose(6, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept.collect()) == sorted(
        [(5, twice[:20]), (0, nameless[:20]), (8, mixed[:20]), (7, prose(6, 300)[:20])])
