"""Language prediction on texts made up here: two invented languages that share their letters."""

import random

from pyspark.sql import functions as F

from tallyloom.llm.language import predict_languages

SOUNDS = {"north": ["kro", "nask", "vir", "tol"], "south": ["lia", "mero", "sau", "tino"]}


def words(language, seed, count=30):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SOUNDS[language], k=2)) for _ in range(count))


def predicted(docs, *args, **kwargs):
    return {r.doc_id: tuple(r.language) for r in predict_languages(docs, *args, **kwargs).collect()}


def test_held_out_texts_get_their_language(spark):
    rows = [(n, words(lang, n, 3 + n % 20), lang, "x") for n in range(200) for lang in [sorted(SOUNDS)[n % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    found = predicted(docs, F.col("doc_id") % 5 != 0)
    right = [found[i][0] == lang for i, _, lang, _ in rows if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= score <= 1 for _, score in found.values())


def test_a_rare_language_is_learnt_beside_a_common_one(spark):
    rows = [(n, words("north", n), "north") for n in range(60)] + [(100, words("south", 1), "south"), (101, words("south", 2), None)]
    found = predicted(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=5)
    assert found[101][0] == "south" and found[59][0] == "north"


def test_odd_texts(spark):
    rows = [(1, words("north", 1), "north"), (2, words("south", 2), "south"), (3, None, "south"), (4, "", None),
            (5, "12 ½ !? \n", None), (6, words("south", 3, 100_000), None), (7, words("south", 2), None),
            (8, "NASKVIR", None), (None, words("north", 4), "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predicted(docs)
    assert found[3] == found[4] == found[5] == ("und", 0.0)
    assert found[6][0] == "south" and found[7] == found[2] and found[8][0] == "north"
    assert all(lang != "unseen" for lang, _ in found.values())
    assert {lang for lang, _ in predicted(docs, F.lit(False)).values()} == {"und"}
    assert predicted(docs.limit(0)) == {}
