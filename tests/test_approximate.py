"""Approximate queries checked against exact answers and their error rules."""

import pytest

from conftest import duck_for, tables_dir
from tallyloom.plans import games, logs, numbers


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_ips_within_five_percent_and_exact_when_small(spark, data):
    got = {r.action: r.ips for r in logs.approx_distinct_ips(spark, tables_dir(data)).collect()}
    exact = dict(duck_for(data).execute(logs.EXACT_DISTINCT_IPS_SQL).fetchall())
    assert set(got) == set(exact)
    for action, n in exact.items():
        if n < 100:
            assert got[action] == n
        else:
            assert abs(got[action] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_heavy_ips_follow_the_reporting_rule(spark, data):
    got = {r.ip: r.n for r in logs.approx_top_ips(spark, tables_dir(data)).collect()}
    exact = dict(duck_for(data).execute(logs.IP_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    for ip, c in exact.items():
        if c >= 0.01 * total:
            assert ip in got
        if c < 0.005 * total:
            assert ip not in got
    for ip, n in got.items():
        assert abs(n - exact[ip]) <= 0.001 * total


def test_quantiles_rank_within_half_a_percent(spark):
    data = "sf0.01"
    values = sorted(v for (v,) in duck_for(data).execute(
        f"SELECT n FROM ({numbers.NUMBERS_SQL})").fetchall())
    count = len(values)
    for row in numbers.approx_number_quantiles(spark, tables_dir(data)).collect():
        lo = sum(1 for v in values if v < row.value)
        hi = sum(1 for v in values if v <= row.value)
        assert lo <= (row.p + 0.005) * count and hi >= (row.p - 0.005) * count


def test_sample_is_seeded_and_near_the_fraction(spark):
    a = games.sampled_win_rates(spark, tables_dir("sf0.1"))
    b = games.sampled_win_rates(spark, tables_dir("sf0.1"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sampled = sum(r.games for r in a.collect())
    accepted = games.parse_game_lines(spark, tables_dir("sf0.1")).count()
    assert abs(sampled - 0.1 * accepted) <= 0.05 * 0.1 * accepted


def test_distinct_ips_one_pass_branch_stays_within_error(spark):
    from tallyloom.operators import logs as L
    from tallyloom.sources.tables import read_table
    requests = L.parse_access_log(read_table(spark, tables_dir("sf0.01"), "access_log")).accepted
    got = {r.action: r.ips for r in L.distinct_ips_per_action(requests).collect()}
    exact = dict(duck_for("sf0.01").execute(logs.EXACT_DISTINCT_IPS_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[a] - n) <= max(2, 0.05 * n) for a, n in exact.items())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_delay_quantiles_rank_within_half_a_percent(spark, data):
    delays = {}
    for action, d in duck_for(data).execute(logs.DELAYS_SQL).fetchall():
        delays.setdefault(action, []).append(d)
    rows = logs.late_arrival_profile(spark, tables_dir(data)).collect()
    assert {r.action for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.action])
        n = len(values)
        assert r.requests == n and abs(r.max_seconds - values[-1]) < 1e-6
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo <= (p + 0.005) * n + 1 and hi >= (p - 0.005) * n - 1
