"""Approximate jobs checked against exact answers computed by brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest

from squall.plans import approx
from squall.plans.names import births_of
from squall.plans.storms import fixes_of
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def birth_rows(spark, folder):
    return births_of(spark, folder).select("birth_year", "birth_name", "birth_state_code", "popularity").collect()


def rank_ok(values, q, got, tol):
    """``got`` is an input value whose ascending rank range comes within
    ``tol * n`` of the exact rank ``q * n``."""
    s = sorted(values)
    n = len(s)
    if got not in s:
        return False
    lo = s.index(got)
    hi = n - 1 - s[::-1].index(got)
    target = q * n
    return lo - tol * n <= target <= hi + 1 + tol * n


def test_distinct_names_within_five_percent(spark, folder, birth_rows):
    exact = defaultdict(set)
    lines = defaultdict(int)
    for r in birth_rows:
        exact[r.birth_year].add(r.birth_name)
        lines[r.birth_year] += 1
    got = {r.birth_year: r for r in approx.distinct_names_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, names in exact.items():
        assert abs(got[year].distinct_names - len(names)) <= 0.05 * len(names)
        assert got[year].lines == lines[year]


def test_top_names(spark, folder, birth_rows):
    totals = defaultdict(int)
    for r in birth_rows:
        totals[r.birth_name] += r.popularity
    grand = sum(totals.values())
    ranked = sorted(totals.values(), reverse=True)
    twentieth = ranked[19]
    got = {r.birth_name: r.births for r in approx.top_names_approx(spark, folder).collect()}
    assert len(got) == 20
    for name, births in got.items():
        assert abs(births - totals[name]) <= 0.001 * grand
    for name, births in totals.items():
        if births > twentieth + 0.001 * grand:
            assert name in got


def test_birth_count_quantiles(spark, folder, birth_rows):
    per_state = defaultdict(list)
    for r in birth_rows:
        per_state[r.birth_state_code].append(r.popularity)
    got = {r.birth_state_code: r for r in approx.birth_count_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(per_state)
    for st, values in per_state.items():
        assert got[st].lines == len(values)
        assert rank_ok(values, 0.5, got[st].p50, 0.01)
        assert rank_ok(values, 0.99, got[st].p99, 0.01)


def test_wind_quantiles(spark, folder):
    rows = fixes_of(spark, folder).where("wind IS NOT NULL").select("storm_id", "wind").collect()
    per_basin = defaultdict(list)
    for r in rows:
        per_basin[r.storm_id[:2]].append(r.wind)
    got = {r.basin: r for r in approx.wind_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(per_basin)
    for b, values in per_basin.items():
        assert got[b].fixes == len(values)
        assert rank_ok(values, 0.5, got[b].p50, 0.01)
        assert rank_ok(values, 0.9, got[b].p90, 0.01)
