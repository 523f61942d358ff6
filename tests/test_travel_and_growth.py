"""Travel levels, growth forecasts, repeated observations and county sums: against SQL on
the sample feeds, and their laws on small rows made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobipanel.operators.two_way import two_way_slopes
from mobipanel.plans import counties, quality, travel, trends
from tests.compare import assert_same_bag, duckdb_over

D = dt.date
QUERIES = {
    "travel_index_rebuild": (travel.travel_index_rebuild, travel.TRAVEL_INDEX_REBUILD),
    "travel_break_dates": (travel.travel_break_dates, travel.TRAVEL_BREAK_DATES),
    "county_count_reconciliation": (counties.county_count_reconciliation, counties.COUNTY_COUNT_RECONCILIATION),
    "repeated_observations": (quality.repeated_observations, quality.REPEATED_OBSERVATIONS),
    "growth_forecast_report": (trends.growth_forecast_report, trends.GROWTH_FORECAST_REPORT),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_reports_equal_sql(spark, data_dir, sample, name):
    query, sql = QUERIES[name]
    root = os.path.join(data_dir, sample)
    assert assert_same_bag(query(spark, root), duckdb_over(root), sql, rel=1e-8) > 0


# ---- travel ------------------------------------------------------------------------------
def test_the_index_follows_each_places_own_normal(spark):
    rows = [("A", None, D(2020, 3, 1), 4.0), ("A", None, D(2020, 3, 1), 4.0), ("A", None, D(2020, 3, 7), 8.0), ("A", None, D(2020, 3, 8), 3.0),
            ("A", "x", D(2020, 3, 2), 0.0), ("A", "x", D(2020, 4, 2), 5.0), ("A", "y", D(2020, 4, 2), 5.0), ("A", "z", D(2020, 3, 2), None)]
    got = travel.with_own_index(spark.createDataFrame(rows, "state STRING, county STRING, date DATE, m50 DOUBLE")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.normal_m50 == {None: 6.0, "x": 0.0}.get(r.county)
        assert r.rebuilt_index == (None if r.county else pytest.approx(100 * r.m50 / 6))


def best_split(values):
    """The first split with the smallest squared deviations, found by trying all."""
    apart = [sum(len(p) * np.var(p) for p in (values[:k], values[k:])) for k in range(1, len(values))]
    return 1 + next(k for k, a in enumerate(apart) if a <= min(apart) + 1e-9 * len(values) * np.var(values))


@pytest.mark.parametrize("factor", [1.0, 1e-3, 7e5])
def test_levels_shift_where_all_splits_say(spark, factor):
    random = np.random.default_rng(5)
    series = {f"s{k}": (random.integers(0, 6, random.integers(2, 30)) + 3.0 * (k % 3)).tolist() for k in range(40)}
    series |= {"tie": [1.0, 2.0, 1.0], "same": [0.1 * 3] * 7, "single": [4.0], "late": [1.0] * 20 + [9.0]}
    rows = [(name, D(2020, 3, 1) + dt.timedelta(2 * k), v * factor) for name, values in series.items() for k, v in enumerate(values)]
    got = {r.name: r for r in travel.level_shifts(spark.createDataFrame(rows, "name STRING, day DATE, v DOUBLE"), ["name"], "day", "v").collect()}
    assert got.keys() == series.keys()
    for name, values in series.items():
        r = got[name]
        assert r.days == len(values)
        if min(values) == max(values):
            assert r.break_date is r.before is r.after is None
            continue
        k = best_split(values)
        assert r.break_date == D(2020, 3, 1) + dt.timedelta(2 * k), name
        assert (r.before, r.after) == (pytest.approx(np.mean(values[:k]) * factor), pytest.approx(np.mean(values[k:]) * factor))


# ---- counties ------------------------------------------------------------------------------
def test_county_sums_keep_the_last_known_values(spark):
    trend = spark.createDataFrame(
        [("A", D(2020, 4, d), 10.0 * d, None if d == 4 else 1.0) for d in range(1, 5)] + [("B", D(2020, 4, 1), 5.0, 0.0)],
        "province_state STRING, date DATE, confirmed_cases DOUBLE, fatalities DOUBLE")
    reports = [
        (1, D(2020, 3, 30), 3.0, None, D(2020, 3, 30)), (1, D(2020, 4, 2), 9.0, 1.0, D(2020, 4, 2)), (1, D(2020, 4, 2), 7.0, 2.0, D(2020, 4, 3)),
        (1, D(2020, 4, 2), 7.0, 2.0, D(2020, 4, 3)), (2, D(2020, 4, 3), 4.0, None, D(2020, 4, 3)), (2, D(2020, 4, 9), 99.0, 9.0, D(2020, 4, 9)),
        (8, D(2020, 4, 1), 50.0, 5.0, D(2020, 4, 1))]
    got = counties.reconcile(
        trend, spark.createDataFrame(reports, "county_id LONG, date DATE, confirmed_cases DOUBLE, fatalities DOUBLE, sent_on DATE"),
        spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "county_id LONG, state STRING"))
    assert {(r.province_state, r.date.day): tuple(r)[4:] for r in got.collect()} == {
        ("A", 1): (1, 3.0, None, 7.0, None), ("A", 2): (1, 7.0, 2.0, 13.0, -1.0), ("A", 3): (2, 11.0, 2.0, 19.0, -1.0),
        ("A", 4): (2, 11.0, 2.0, 29.0, None), ("B", 1): (0, None, None, None, None)}


# ---- repeated rows ----------------------------------------------------------------------------
def test_copies_and_variants_are_told_apart(spark):
    rows = [(k, "A", 1.0) for k in range(5)] + [(9, "B", 1.0), (9, "B", 2.0), (9, "B", None), (1, "C", 1.0), (1, None, None), (2, None, None)]
    got = quality.repeated(spark.createDataFrame(rows, "id INT, place STRING, v DOUBLE"), {"at": F.col("place")}, "v", ("id",)).collect()
    assert {tuple(r) for r in got} == {("A", 5, 1, 1.0, 1.0), ("B", 3, 3, 1.0, 2.0), (None, 2, 1, None, None)}


# ---- growth ----------------------------------------------------------------------------------
def test_growth_goes_on_as_before(spark):
    start = D(2020, 4, 22)
    counts = {"double": lambda d: 64.0 * 2 ** (d / 4), "same": lambda d: 7.0, "halve": lambda d: 2.0**-d}

    def forecast(after, factor=1.0):
        rows = [(s, start + dt.timedelta(d), factor * (f(d) if d < 0 else after)) for s, f in counts.items() for d in range(-20, 3)]
        rows += [("once", start - dt.timedelta(3), 5.0), ("once", start, after), ("none", start, 0.0)]
        got = trends.growth_forecast(spark.createDataFrame(rows, "province_state STRING, date DATE, confirmed_cases DOUBLE").repartition(5), start)
        return {(r.province_state, (r.date - start).days): (r.expected_cases, r.doubling_days) for r in got.collect()}

    got = forecast(50.0)
    assert len(got) == 10 and got["once", 0] == (None, None)
    for d in range(3):
        assert got["double", d] == (pytest.approx(counts["double"](d)), pytest.approx(4))
        assert got["same", d] == (pytest.approx(7), None) and got["halve", d][1] == pytest.approx(-1)
    # What comes later has no influence on the forecast.
    for key, values in forecast(9000.0).items():
        assert values == tuple(None if v is None else pytest.approx(v) for v in got[key])
    assert forecast(50.0, 3.0)["double", 1][1] == pytest.approx(4)


# ---- mobility and cases within states ------------------------------------------------------------
def by_dummies(points):
    """Slope and explained share from a fit with a column for every unit and day."""
    units, days = (sorted({p[k] for p in points}) for k in (0, 1))
    constants = np.array([[u == p[0] for u in units] + [d == p[1] for d in days] for p in points], float)
    x, y = np.array([p[2] for p in points]), np.array([p[3] for p in points])
    x, y = (v - constants @ np.linalg.lstsq(constants, v, rcond=None)[0] for v in (x, y))
    return x @ y / (x @ x), (x @ y) ** 2 / (x @ x) / (y @ y)


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_slopes_equal_a_fit_with_a_column_for_every_constant(spark, shift):
    random = np.random.default_rng(6)
    points = [(u, D(2020, 3, 1) + dt.timedelta(d), float(random.normal() + u + d / 3)) for u in range(12) for d in range(15) if random.random() < 0.7]
    points = [(u, d, x, 2 * x + u * u - d.day + float(random.normal())) for u, d, x in points]
    rows = [("m", u, d, x + shift * (u == 3) + shift * (d.day == 4), y, None if u % 2 else y) for u, d, x, y in points]
    # One unit alone, units without common days, constants only, and a group without pairs.
    rows += [("one", 1, D(2020, 3, d), float(d * d), float(d), 1.0) for d in range(1, 9)]
    rows += [("apart", d % 2, D(2020, 3, d), float(d * d), float(d), 1.0) for d in range(1, 9)]
    rows += [("sum", u, D(2020, 3, d), 0.1 * u + 0.7 * d, float(random.normal()), 1.0) for u in range(5) for d in range(1, 9)]
    rows += [("none", None, None, None, None, None), ("none", 1, D(2020, 3, 1), 1.0, None, None)]
    table = spark.createDataFrame(rows, "measure STRING, unit INT, day DATE, x DOUBLE, y DOUBLE, z DOUBLE").repartition(3)
    got = {(r.measure, r.variant): (r.pairs, r.slope, r.explained) for r in two_way_slopes(table, "measure", "unit", "day", "x", {0: "y", 7: "z"}).collect()}
    assert len(got) == 10
    for variant, chosen in ((0, points), (7, [p for p in points if p[0] % 2 == 0])):
        assert got["m", variant] == (len(chosen), *(pytest.approx(v, rel=1e-6) for v in by_dummies(chosen)))
    assert got["one", 0] == got["apart", 0] == (8, None, None) and got["sum", 0] == (40, None, None) and got["none", 7] == (0, None, None)


def test_effects_use_the_pairs_of_the_correlation(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    effects, correlations = ({(r.measure, r.lag_days): r for r in query(spark, root).collect()} for query in (trends.mobility_effect_model, trends.mobility_case_correlation))
    assert {k: r.pairs for k, r in effects.items()} == {k: r.pairs for k, r in correlations.items()}
    assert any(r.slope is not None for r in effects.values()) and all(r.explained is None or 0 <= r.explained <= 1 for r in effects.values())
