"""Every query with reference SQL returns the same rows as DuckDB running it.

Pairs are found by name: ``NAME_SQL`` (or ``NAME_LISTED_SQL`` for list
outputs) beside the query function ``name`` in a plans module.
"""

import importlib

import pytest

from conftest import duck_for, tables_dir
from helpers import as_bag, norm, rows_of

MODULES = ["corpus", "logs", "games", "numbers", "staff", "graph", "streams"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tallyloom.plans.{m}")
        for attr in dir(mod):
            for suffix in ("_LISTED_SQL", "_SQL"):
                if attr.endswith(suffix):
                    fn = getattr(mod, attr[: -len(suffix)].lower(), None)
                    if callable(fn):
                        out.append(pytest.param(fn, getattr(mod, attr), id=f"{m}.{fn.__name__}"))
                    break
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_reference_sql(spark, data, query, sql):
    got = rows_of(query(spark, tables_dir(data)))
    expected = [tuple(norm(x) for x in r) for r in duck_for(data).execute(sql).fetchall()]
    assert len(got) == len(expected)
    assert as_bag(got) == as_bag(expected)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_search_matches_reference_sql(spark, data):
    from tallyloom.plans import corpus
    terms = corpus.frequent_terms(spark, tables_dir(data), 2) + ["Zzz-not-a-word"]
    for chosen in (terms[:2], terms[:1], terms):
        got = rows_of(corpus.search_all_terms(spark, tables_dir(data), chosen))
        expected = [tuple(norm(x) for x in r)
                    for r in duck_for(data).execute(corpus.search_all_terms_sql(chosen)).fetchall()]
        assert got == sorted(expected)
