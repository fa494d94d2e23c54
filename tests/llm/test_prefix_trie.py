"""The prefix trie against a dictionary of all prefixes, on conversations made up here."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyloom.llm.prefix_trie import end_digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def expected(convs):
    """{(smallest member, depth): (parent, members, children, leaves, saved)} and the members that end there."""
    members = defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for key in members:
        if key:
            children[key[:-1]] += 1
    for key, convs_here in members.items():
        for depth in range(len(key) + 1):
            saved[key[:depth]] += (len(convs_here) - 1) * (len(key[-1][1]) if key else 0)
            leaves[key[:depth]] += key not in children
    nodes = {(m[0], len(k)): (members[k[:-1]][0] if k else None, len(m), children.get(k, 0), leaves[k], saved[k])
             for k, m in members.items()}
    ends = {(m[0], len(k)): [c for c in m if len(convs[c]) == len(k)] for k, m in members.items()}
    return nodes, {k: m for k, m in ends.items() if m}


def check(spark, convs, part_nodes, extra=()):
    rows = [(c, n, role, text, "x") for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in extra], "conv_id long"), part_nodes=part_nodes)
    nodes, ends = expected({**{c: [] for c in extra}, **convs})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in trie.nodes.collect()} == nodes
    digests = {(r.conv_id, r.depth): r.digest for r in end_digests(trie.ends).collect()}
    assert digests == {k: sha256(",".join(map(str, m)).encode()).hexdigest() for k, m in ends.items()}


@pytest.mark.parametrize("part_nodes", [3, 5000])
def test_trie_equals_a_dictionary_of_prefixes(spark, part_nodes):
    draw = random.Random(part_nodes)
    convs = {c: [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "some text"])) for _ in range(draw.randint(1, 6))]
             for c in range(-20, 60)}
    check(spark, convs, part_nodes, extra=[-50, 3, 99])


def test_a_single_long_conversation_beside_its_own_opening(spark):
    long = [("user", str(n % 3)) for n in range(300)]
    check(spark, {7: long, 5: long[:200], 9: long[:200] + [("user", "other")]}, 20)


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, 2, "user", "b", "x"), (1, None, None, None, "x"), (2, None, "", "", "x"), (2, 1, "user", "b", "x"),
            (3, 1, "user", "p", "x"), (3, 1, "user", "q", "x"), (4, 1, "user", "q", "x"), (4, 1, "user", "p", "x"),
            (5, 1, "user", "p", "x"), (5, 1, "user", "p", "x"), (None, 1, "user", "p", "x")]
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS)).nodes
    found = {(r.conv_id, r.depth): r.n_convs for r in nodes.collect()}
    assert found[1, 0] == 5 and found[1, 2] == 2 and found[3, 2] == 2 and found[5, 2] == 1
    assert prefix_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0
