"""Approximate profiles against exact answers computed in Python."""

import math
import os
from collections import defaultdict

import pytest

from mobipanel.plans import quality
from mobipanel.plans.analysis import Analysis

SAMPLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_quartiles_are_values_within_rank_tolerance(spark, data_dir, sample):
    a = Analysis.from_root(spark, os.path.join(data_dir, sample))
    values = defaultdict(list)
    for r in a.distance.where("county IS NOT NULL AND m50 IS NOT NULL").select("state", "m50").collect():
        values[r.state].append(r.m50)
    got = {r.state: r for r in quality.m50_quartiles(a).collect()}
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[state]
        assert row.rows == n
        assert row.q25 <= row.q50 <= row.q75
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (state, p, q)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("sample", SAMPLES)
def test_county_counts_within_tolerance_and_exact_when_small(spark, data_dir, sample):
    a = Analysis.from_root(spark, os.path.join(data_dir, sample))
    rows = a.community.where("parent_loc <> 'United States'").select("parent_loc", "mobility_type", "location")
    exact = defaultdict(set)
    for r in rows.collect():
        exact[(r.parent_loc, r.mobility_type)].add(r.location)
    got = {(r.state, r.mobility_type): r.counties for r in quality.county_counts(a).collect()}
    assert set(got) == set(exact)
    for key, names in exact.items():
        n = len(names)
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key
