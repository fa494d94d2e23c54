"""Frequent action paths and mutual reach groups against direct computations, on made-up rows."""

import datetime
import random
from itertools import product

import pytest

from tallyloom.operators import action_paths as A
from tallyloom.operators.reach_groups import mutual_reach

REQUESTS = "entry_id long, logged_at timestamp, ip string, action string"
START = datetime.datetime(2026, 3, 2)


def contains(session, path):
    rest = iter(session)
    return all(action in rest for action in path)


@pytest.mark.parametrize("short", [2, 64])
def test_paths_equal_a_search_of_all_sequences(spark, monkeypatch, short):
    monkeypatch.setattr(A, "SHORT", short)
    draw, rows, sessions = random.Random(short), [], []
    for ip in range(12):
        moment = START
        for _ in range(4):
            moment += datetime.timedelta(hours=2)
            session = draw.choices(["get", "GET", "post", "put"], [5, 1, 3, 2], k=draw.choice([1, 2, 3, 5, 7]))
            for action in session:
                rows.append((len(rows), moment, f"ip{ip}", action))
                moment += datetime.timedelta(minutes=draw.choice([0, 3, 20, 30]))
            sessions.append(session)
    rows += rows[:20]  # delivered twice
    sessions = [s for s in sessions if len(s) > 1]
    expected = {}
    for length in range(2, 8):
        for path in product(["get", "GET", "post", "put"], repeat=length):
            n = sum(contains(s, path) for s in sessions)
            if n / len(sessions) >= 0.2:
                expected[" ".join(path)] = (n, n / len(sessions))
    found = A.frequent_action_paths(spark.createDataFrame(rows, REQUESTS), 0.2)
    assert {r.path: (r.sessions, r.share) for r in found.collect()} == expected


def test_no_sessions_no_paths(spark):
    assert A.frequent_action_paths(spark.createDataFrame([], REQUESTS)).count() == 0
    assert A.frequent_action_paths(spark.createDataFrame([(1, START, "a", "get")], REQUESTS)).count() == 0


def reachable(edges, start):
    seen, todo = {start}, [start]
    while todo:
        here = todo.pop()
        for nxt in edges.get(here, ()):
            if nxt not in seen:
                seen.add(nxt)
                todo.append(nxt)
    return seen


def test_groups_equal_a_direct_search(spark):
    draw = random.Random(7)
    pairs = {(f"u{draw.randrange(40)}", f"u{draw.randrange(40)}") for _ in range(60)}
    pairs |= {(f"c{n}", f"c{(n + 1) % 150}") for n in range(150)}  # a long cycle of its own
    pairs |= {(f"l{n}", f"l{n + 1}") for n in range(70)} | {("u1", "l0"), ("l70", "u1"), ("u2", "l5")}  # a loop with a way in
    pairs |= {(f"p{n}", f"p{n + 1}") for n in range(50)}
    pairs = sorted(p for p in pairs if p[0] != p[1])
    ahead, back = {}, {}
    for a, b in pairs:
        ahead.setdefault(a, []).append(b)
        back.setdefault(b, []).append(a)
    expected = {}
    for user in {u for p in pairs for u in p}:
        group = reachable(ahead, user) & reachable(back, user)
        expected[user] = (min(group), len(group))
    for edges in (pairs, [(b, a) for a, b in pairs]):
        found = mutual_reach(spark.createDataFrame(edges, "src string, dst string"))
        assert {r.user: (r.component, r.size) for r in found.collect()} == expected


def test_no_edges_no_groups(spark):
    assert mutual_reach(spark.createDataFrame([], "src string, dst string")).count() == 0
