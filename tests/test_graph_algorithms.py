"""Iterative graph algorithms against direct computations on small graphs."""

import re

import numpy as np

from tallyloom.operators import graph as GR
from tallyloom.operators import graph_iterative as GI
from tallyloom.operators.communities import communities
from tallyloom.operators.similarity import similar_sets


def simple_of(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    return GR.simple_edges(GR.follow_edges(GR.parse_follow_lines(df).accepted))


def test_rank_matches_power_iteration(spark):
    lines = ["A:B,C", "B:C", "C:A", "D:C,E", "E:"]
    simple = simple_of(spark, lines + ["F:A"])
    got = {r.user: r.rank for r in GI.follow_rank(simple).collect()}
    nodes = sorted(got)
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for r in simple.collect():
        out.setdefault(r.src, []).append(r.dst)
    for s in nodes:
        if s in out:
            for d in out[s]:
                m[idx[d], idx[s]] += 0.85 / len(out[s])
        else:
            m[:, idx[s]] += 0.85 / n
    m += 0.15 / n
    v = np.full(n, 1.0 / n)
    for _ in range(2000):
        v = m @ v
    for u in nodes:
        assert abs(got[u] - v[idx[u]]) / v[idx[u]] < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_use_smallest_name(spark):
    simple = simple_of(spark, ["d:c", "c:b", "b:a", "x:y", "z:y", "q:q"])
    got = {r.user: (r.component, r.size) for r in GI.connected_components(simple).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}


def test_hops_follow_direction(spark):
    simple = simple_of(spark, ["A:B", "B:C", "C:A,D", "E:A"])
    got = {r.user: r.hops for r in GI.hops_from(simple, "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3}
    assert [tuple(r) for r in GI.hops_from(simple, "nobody").collect()] == [("nobody", 0)]


def test_reciprocal_core_peels_weak_users(spark):
    clique = ["A:B,C,D,E", "B:A,C,D", "C:A,B,D", "D:A,B,C", "E:A"]
    got = {r.user: r.partners for r in GI.reciprocal_core(simple_of(spark, clique), 3).collect()}
    assert got == {"A": 3, "B": 3, "C": 3, "D": 3}
    assert GI.reciprocal_core(simple_of(spark, ["A:B", "B:A"]), 3).count() == 0


def test_similar_sets_find_close_pairs_only(spark):
    base = [f"t{i}" for i in range(10)]
    lines = [
        "a:" + ",".join(base),
        "b:" + ",".join(base[:9] + ["z"]),
        "c:" + ",".join(base[:5] + [f"o{i}" for i in range(8)]),
        "d:" + ",".join(f"p{i}" for i in range(10)),
        "e:t0,t1,t2,t3",
    ]
    sets = simple_of(spark, lines).selectExpr("src AS user", "dst AS item")
    got = {(r.a, r.b): r.similarity for r in similar_sets(sets).collect()}
    assert set(got) == {("a", "b")}
    assert abs(got[("a", "b")] - 9 / 11) < 1e-12


def test_every_pair_at_the_threshold_is_found(spark):
    # 500 pairs of sets that share 6 of 10 items in all, and 500 that share 3 of 13.
    rows = []
    for pair in range(1000):
        shared = 6 if pair < 500 else 3
        rows += [(f"{pair}{side}", f"{pair}-{i}") for side in "ab" for i in range(shared)]
        rows += [(f"{pair}{side}", f"{pair}{side}{i}") for side in "ab" for i in range(2 if pair < 500 else 5)]
    got = similar_sets(spark.createDataFrame(rows, "user string, item string")).collect()
    assert {(r.a, r.b) for r in got} == {(f"{p}a", f"{p}b") for p in range(500)}
    assert all(abs(r.similarity - 0.6) < 1e-9 for r in got)


def test_announcement_accounts_add_followers_not_yet_reached(spark):
    simple = simple_of(spark, ["u:A,B", "v:A,B", "w:A,w", "x:C,D", "x:C"])
    got = [tuple(r) for r in GI.widest_reach(simple).orderBy("rank").collect()]
    assert got == [(1, "A", 3, 3), (2, "C", 1, 4)]
    assert GI.widest_reach(simple, 1).count() == 1
    assert GI.widest_reach(simple.where("false")).count() == 0


def test_communities_separate_groups_joined_by_single_links(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abcd"]
    links = [(x, y) for g in groups for x in g for y in g if x != y]
    links += [(groups[i][0], groups[(i + 1) % 4][1]) for i in range(4)]
    links += [("solo", "solo"), ("solo", None), ("p", "q")]
    got = communities(spark.createDataFrame(links, "a string, b string")).collect()
    expected = {(n, g[0], 6) for g in groups for n in g} | {("p", "p", 2), ("q", "p", 2)}
    assert len(got) == 26 and {tuple(r) for r in got} == expected


def test_communities_of_an_empty_graph(spark):
    assert communities(spark.createDataFrame([], "a string, b string")).count() == 0


def test_size_estimates_do_not_grow_with_the_rounds_of_communities(spark, capsys):
    links = [(f"{g}{i}", f"{g}{j}") for g in "pqrs" for i in range(6) for j in range(i)] + [("p0", "q0"), ("r0", "s0")]
    communities(spark.createDataFrame(links, "a string, b string")).explain(mode="cost")
    estimates = re.findall(r"sizeInBytes=\S+E\+(\d+) B", capsys.readouterr().out)
    assert all(int(digits) < 60 for digits in estimates), estimates
