"""Spelling groups against a comparison of all words, on words made up here."""

import random

import pytest

from tallyloom.llm.spelling import letter_runs, spelling_groups


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compared(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * n else None for (w, n), b in zip(counts.items(), best.values())}
    found = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return found


def groups(spark, counts, **settings):
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(3)
    return {tuple(r) for r in spelling_groups(words, **settings).collect()}


@pytest.mark.parametrize("letters", ["ab", "aiqyé", "abcdefghijklmnopqrstuvwxyzàÿ"])
def test_groups_equal_a_comparison_of_all_words(spark, letters):
    draw = random.Random(letters)
    counts = {}
    while len(counts) < 150:
        word = "".join(draw.choices(letters, k=draw.randint(5, 8)))
        for made in (word, word[1:], word[:3] + draw.choice(letters) + word[3:], word[:2] + draw.choice(letters) + word[3:]):
            if len(made) >= 5:
                counts.setdefault(made, draw.choice([3, 3, 4, 6, 7, 12, 30]))
    assert groups(spark, counts) == compared(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96}
    assert {(w, root) for w, _, root, *_ in groups(spark, counts)} == {(w, "bbbbb") for w in counts}


def test_rare_short_and_very_long_words(spark):
    long = "xy" * 10_000
    counts = {"tiny": 9, "tinys": 2, "other": 3, long: 3, long + "x": 6}
    assert groups(spark, counts) == compared({w: counts[w] for w in ("other", long, long + "x")})
    assert groups(spark, {}) == set()


def test_letter_runs_lower_only_plain_letters(spark):
    docs = spark.createDataFrame([(1, "ÀBc-dE 3f×g’H\nŒuvre", "k"), (2, None, "k"), (3, "", "k")],
                                 "doc_id long, text string, word string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, w) for w in ("Àbc", "de", "f×g", "h", "uvre")]
