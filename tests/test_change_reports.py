"""Reports over policy changes, counties and deliveries: against SQL on the sample
feeds, and their laws on small rows made up for the tests."""

import datetime as dt
import os
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobipanel.functions.names import caseless
from mobipanel.operators.history import in_force, periods
from mobipanel.plans import counties, deliveries, policy_changes, trends
from mobipanel.plans.analysis import Analysis
from mobipanel.sources.storage import job_folder
from mobipanel.sources.tables import read_table, table_path
from tests.compare import assert_same_bag, duckdb_over

D = dt.date
QUERIES = {
    "policy_in_force_report": (policy_changes.policy_in_force_report, policy_changes.POLICY_IN_FORCE_REPORT),
    "policy_change_effect": (policy_changes.policy_change_effect, policy_changes.POLICY_CHANGE_EFFECT),
    "mobility_case_correlation": (trends.mobility_case_correlation, trends.MOBILITY_CASE_CORRELATION),
    "distance_outliers": (counties.distance_outliers, counties.DISTANCE_OUTLIERS),
    "county_rate_report": (counties.county_rate_report, counties.COUNTY_RATE_REPORT),
    "merge_case_delivery": (deliveries.merge_case_delivery, deliveries.MERGE_CASE_DELIVERY),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_reports_equal_sql(spark, data_dir, sample, name):
    query, sql = QUERIES[name]
    root = os.path.join(data_dir, sample)
    assert assert_same_bag(query(spark, root), duckdb_over(root), sql, rel=1e-8) > 0


# ---- policy changes --------------------------------------------------------------------
HISTORY = [
    (1, "A", D(2020, 3, 10), "open"), (2, "A", D(2020, 3, 20), "typo"), (3, "A", D(2020, 3, 20), "closed"), (3, "A", D(2020, 3, 20), "closed"),
    (4, "A", None, "never"), (5, "A", D(2020, 4, 1), None), (6, "B", D(2020, 3, 15), "open"), (7, "a", D(2020, 3, 1), "other")]


def history(spark, more=()):
    changes = spark.createDataFrame([*HISTORY, *more], "id LONG, place STRING, since DATE, level STRING")
    return periods(changes, "place", "since", "id", ["level"])


def test_the_latest_change_is_in_force(spark):
    days = [("A", D(2020, 3, 9), None), ("A", D(2020, 3, 10), "open"), ("A", D(2020, 3, 19), "open"), ("A", D(2020, 3, 20), "closed"),
            ("A", D(2020, 4, 2), None), ("B", D(2020, 5, 1), "open"), ("C", D(2020, 5, 1), None), (None, D(2020, 5, 1), None), ("A", None, None)]
    rows = spark.createDataFrame(days, "place STRING, day DATE, wanted STRING")
    for more in ([], [(9, "A", D(2021, 1, 1), "later")]):
        got = in_force(rows, history(spark, more), "place", "day", "since", ["level"]).collect()
        assert len(got) == len(days) and all(r.level == r.wanted for r in got)


def test_periods_know_their_end_and_what_was_before(spark):
    got = {(r.place, r.since): (r.until, r.level, r.previous and r.previous.level) for r in history(spark).collect()}
    assert got["A", D(2020, 3, 20)] == (D(2020, 4, 1), "closed", "open")
    assert got["A", D(2020, 4, 1)] == (None, None, "closed") and len(got) == 5


def test_every_day_counts_under_one_level(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    report = policy_changes.policy_in_force_report(spark, root).agg(F.sum("state_days"), F.sum("distance_rows")).first()
    assert tuple(report) == (trends.state_daily_trend(spark, root).count(), Analysis.from_root(spark, root).whole_state_distance.distinct().count())


def test_changes_close_together_share_days(spark):
    changes = spark.createDataFrame([("A", D(2020, 3, 10)), ("A", D(2020, 3, 12)), ("A", D(2021, 1, 1))], "state STRING, start_date DATE")
    facts = [("A", D(2020, 3, d), float(d)) for d in range(1, 21)] + [("A", D(2020, 3, 11), None), ("B", D(2020, 3, 10), 1e6)]
    got = policy_changes.around(changes, spark.createDataFrame(facts, "state STRING, date DATE, cases DOUBLE"), ["cases"], 3)
    assert {r.start_date: (r.cases_before, r.cases_after) for r in got.collect()} == {
        D(2020, 3, 10): (8.0, 11.0), D(2020, 3, 12): (10.0, 13.0), D(2021, 1, 1): (None, None)}


# ---- correlation -----------------------------------------------------------------------------
def test_lags_are_calendar_days_and_constants_have_no_correlation(spark):
    random = np.random.default_rng(1)
    days = [D(2020, 3, 1) + dt.timedelta(k) for k in range(20)]
    rates = {(s, d): float(random.normal()) for s in "AB" for d in days if random.random() < 0.8}
    values = {(s, d): float(random.normal()) for s in "ABC" for d in days}
    measures = [(s, d, "m", v) for (s, d), v in values.items()] + [("A", d, "same", 2.0) for d in days] + [(None, None, "none", None)]
    got = trends.lagged_correlation(
        spark.createDataFrame(measures, "state STRING, date DATE, measure STRING, value DOUBLE"),
        spark.createDataFrame([(*k, v) for k, v in rates.items()], "state STRING, date DATE, rate DOUBLE"), (0, 3, 100))
    got = {(r.measure, r.lag_days): (r.pairs, r.correlation) for r in got.collect()}
    for lag in (0, 3):
        pairs = [(v, rates[s, d + dt.timedelta(lag)]) for (s, d), v in values.items() if (s, d + dt.timedelta(lag)) in rates]
        assert got["m", lag][0] == len(pairs) and got["m", lag][1] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
    assert got["same", 0][0] > 1 and got["same", 0][1] is None
    assert got["m", 100] == got["none", 0] == (0, None)


# ---- counties ------------------------------------------------------------------------------------
def test_names_match_whatever_their_case_and_encoding():
    assert caseless(" DOÑA Ana ") == caseless(unicodedata.normalize("NFD", "doña ana"))
    assert caseless("STRASSE") == caseless("straße") and caseless("Dona Ana") != caseless("Doña Ana")
    assert caseless("a b") != caseless("ab") and caseless("Ａ") != caseless("A")


def test_every_county_is_named_alike_or_listed(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    analysis = Analysis.from_root(spark, root)
    places = Counter((r.state, r.county) for r in analysis.distance.collect() if r.county is not None)
    others = {(r.parent_loc, r.location) for r in analysis.community.select("parent_loc", "location").distinct().collect()}
    expected = []
    for place, rows in places.items():
        if place not in others:
            alike = [o for o in others if tuple(map(caseless, o)) == tuple(map(caseless, place))]
            expected += [(*place, *o, rows) for o in alike or [(None, None)]]
    got = [tuple(r) for r in counties.county_name_match(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(r[2] for r in got)


def test_outlier_bounds_are_those_of_numpy(spark):
    values = [*np.random.default_rng(2).integers(0, 40, 101) / 2, 900.0, -300.0]
    low, high = np.quantile(values, [0.25, 0.75])
    low, high = low - 3 * (high - low), high + 3 * (high - low)
    got = counties.outliers(spark.createDataFrame([(float(v),) for v in values], "v DOUBLE").repartition(3), "v").collect()
    assert sorted(tuple(r) for r in got) == [(-300.0, low, high), (900.0, low, high)]
    assert counties.outliers(spark.createDataFrame([], "v DOUBLE"), "v").count() == 0


# ---- deliveries ---------------------------------------------------------------------------------------
LINES = [
    "id,state,country,date,cases,deaths", "1,A,US,2020-04-01,10,1", "2,A,US,2020-04-01,11,", ",B,US,2020-04-02,5,0", "4,B,US ,2020-04-03,6,0",
    "5,,US,2020-04-03,6,0", "6,B,,2020-04-03,6,0", "7,B,US,4/3/2020,6,0", "8,B,US,2020-04-03,many,0", "9,Paris,France,2020-04-03,6,0", "# a comment", "10,A,US"]


def test_a_delivery_replaces_its_days_once(spark, scratch_dir):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no LONG, line STRING")
    stored = spark.createDataFrame(
        [("A", D(2020, 4, 1), 9.0, 1.0), ("A", D(2020, 3, 31), 8.0, None)], "province_state STRING, date DATE, confirmed_cases DOUBLE, fatalities DOUBLE")
    expected = [("A", D(2020, 3, 31), 8.0, None, False), ("A", D(2020, 4, 1), 11.0, None, True), ("B", D(2020, 4, 2), 5.0, 0.0, True)]
    for run in ("first", "second", "second"):
        stored = deliveries.merge_delivery(stored, lines, f"{scratch_dir}/{run}") if run == "first" else deliveries.merge_delivery(
            read_table(spark, f"{scratch_dir}/first/cases.parquet"), lines, f"{scratch_dir}/{run}")
        assert sorted(map(tuple, stored.collect()), key=str) == expected
        invalid = read_table(spark, f"{scratch_dir}/{run}/invalid_lines.parquet").collect()
        assert sorted((r.line_no, r.line) for r in invalid) == [(k, LINES[k]) for k in (5, 6, 7, 8, 10, 11)]


def test_a_rerun_leaves_one_copy(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    folder = job_folder(spark, "case-merge", root)
    sizes = []
    for _ in range(2):
        merged = deliveries.merge_case_delivery(spark, root)
        assert merged.count() == merged.select("province_state", "date").distinct().count()
        sizes.append([read_table(spark, table_path(folder, t)).count() for t in ("cases", "invalid_lines")])
    assert sizes[0] == sizes[1] and sizes[0][1] > 0
