"""Golden results on the hand-built fixture, and its edge cases."""

import datetime as dt

import pytest

from mobipanel.plans.analysis import Analysis
from mobipanel.plans.model import CaseModels
from tests import fixture


def analysis(spark, **changes):
    return Analysis(spark, fixture.feeds(spark, **changes))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def a(spark):
    return analysis(spark)


def test_cleaning_row_counts(a):
    assert (a.cases.count(), a.community.count(), a.distance.count()) == (6, 9, 12)


def test_join_row_counts(a):
    assert a.policy_partial.count() == 3  # D's religious code is unknown
    assert a.policy_decoded.count() == 3
    assert a.state_mobility.count() == 6  # four whole-state rows have no category
    assert a.state_cases.count() == 6
    assert a.county_mobility.count() == 7  # Z County is in one feed only
    assert a.county_cases.count() == 7
    assert a.policy_cases.count() == 5  # D has no decoded policy
    assert a.county_panel.count() == 6  # B on 04-21 has null fatalities
    assert a.state_panel.count() == 4


def test_policy_averages(a):
    rows = by_key(a.policy_averages, "current_restrictions")
    home = rows["stay at home"]
    assert home.average_cases == pytest.approx(0.01375)
    assert home.average_fatalities == pytest.approx(0.005 / 3)
    assert home.avg_num_cases == pytest.approx(25)
    assert home.avg_num_fatalities == pytest.approx(8 / 3)
    safer = rows["safer at home"]
    assert (safer.average_cases, safer.average_fatalities, safer.avg_num_cases, safer.avg_num_fatalities) == (
        pytest.approx(0.05), 0.0, 25.0, 0.0)


def test_policy_snapshot(a):
    home = by_key(a.policy_snapshot, "current_restrictions")["stay at home"]
    assert (home.cases_density, home.fatalities_density, home.num_cases, home.num_fatalities) == (
        pytest.approx(0.02), pytest.approx(0.002), pytest.approx(35), pytest.approx(3.5))


def test_county_category_means_include_outlier(a):
    rows = {(r.state, r.county, r.mobility_type): r for r in a.county_category_means.collect()}
    x = rows[("A", "X County", "Parks")]
    assert (x.mobility_change, x.average_cases, x.average_fatalities) == (
        pytest.approx(-15), pytest.approx(0.02), pytest.approx(0.002))
    assert ("A", "Pocahontas County", "Parks") in rows


def test_state_category_means_are_means_of_means(a):
    rows = by_key(a.state_category_means, "state")
    # A flat mean over panel rows would give -23.
    assert (rows["A"].state_avg_mobility_change, rows["A"].state_avg_cases, rows["A"].state_avg_fatalities) == (
        pytest.approx(-25), pytest.approx(0.0275), pytest.approx(0.00275))
    assert (rows["B"].state_avg_mobility_change, rows["B"].state_avg_cases, rows["B"].state_avg_fatalities) == (
        pytest.approx(-40), pytest.approx(0.01), pytest.approx(0.001))


def test_county_distance_means_weigh_days_by_categories(a):
    rows = {(r.state, r.county): r for r in a.county_distance_means.collect()}
    x = rows[("A", "X County")]
    # One row per day would give 2.5 and 25.
    assert (x.avg_m50, x.avg_m50_index, x.average_cases, x.average_fatalities) == (
        pytest.approx(2), pytest.approx(20), pytest.approx(0.07 / 3), pytest.approx(0.007 / 3))
    assert ("A", "Pocahontas County") not in rows


def test_state_distance_means(a):
    rows = by_key(a.state_distance_means, "state")
    # A flat mean would give 3 and 30 for A.
    assert (rows["A"].state_avg_m50, rows["A"].state_avg_m50_index, rows["A"].state_avg_cases,
            rows["A"].state_avg_fatalities) == (
        pytest.approx(4), pytest.approx(40), pytest.approx(0.08 / 3), pytest.approx(0.008 / 3))
    assert (rows["B"].state_avg_m50, rows["B"].state_avg_m50_index, rows["B"].state_avg_cases,
            rows["B"].state_avg_fatalities) == (
        pytest.approx(3), pytest.approx(30), pytest.approx(0.01), pytest.approx(0.001))


def test_pre_aggregated_distance_means_equal_row_means(a):
    fast = sorted(tuple(r) for r in a.county_distance_means.collect())
    slow = sorted(tuple(r) for r in a.county_distance_means_from_rows.collect())
    assert len(fast) == len(slow)
    for f, s in zip(fast, slow):
        assert f[:2] == s[:2] and f[-1] == s[-1]
        assert f[2:6] == pytest.approx(s[2:6])


def test_weighted_category_means_equal_row_means(spark):
    cases = fixture.CASES + [(8, "A", "US", fixture.D28, 30.0, 3.0)]
    distance = fixture.DISTANCE + [fixture.DISTANCE[6]]  # a copied county-day
    a = analysis(spark, case_reports=cases, travel_distance=distance)
    fast = sorted(tuple(r) for r in a.county_category_means.collect())
    slow = sorted(tuple(r) for r in a.county_category_means_from_rows.collect())
    assert len(fast) == len(slow)
    for f, s in zip(fast, slow):
        assert (f[0], f[1], f[3], f[6]) == (s[0], s[1], s[3], s[6])
        assert (f[2], f[4], f[5]) == pytest.approx((s[2], s[4], s[5]))


def test_label_index_most_frequent_first(spark):
    m = CaseModels(analysis(spark))
    rows = {r.religious_restrictions: r.label_religious_rest for r in
            m.indexed.select("religious_restrictions", "label_religious_rest").distinct().collect()}
    assert rows == {"limited": 0.0, "open": 1.0}


def test_observations_and_split(spark):
    m = CaseModels(analysis(spark))
    assert m.analysis.observations.count() == 3  # A's two categories on 04-28 collapse
    split = {r.split: r["count"] for r in m.split.groupBy("split").count().collect()}
    assert split == {"train": 1, "test": 2}


# ---- edge cases --------------------------------------------------------------------------------
def test_resent_state_day_multiplies_panel_rows(spark):
    cases = fixture.CASES + [(8, "A", "US", fixture.D28, 30.0, 3.0)]
    a = analysis(spark, case_reports=cases)
    rows = a.state_panel.where("state = 'A' AND date = DATE'2020-04-28'").count()
    assert rows == 8  # two categories x two case rows x two policy case rows


def test_panel_shortcut_equals_literal_joins(spark):
    from mobipanel.operators import panels

    cases = fixture.CASES + [(8, "A", "US", fixture.D28, 30.0, 3.0), (9, "B", "US", fixture.D28, 40.0, None)]
    a = analysis(spark, case_reports=cases)
    literal_state = panels.panel_from_cases(a.state_cases, a.policy_cases)
    literal_county = panels.panel_from_cases(a.county_cases, a.policy_cases, prefix="statewide_")
    assert sorted(a.state_panel.collect()) == sorted(literal_state.collect())
    assert sorted(a.county_panel.collect()) == sorted(literal_county.collect())


def test_zero_population_keeps_rows_with_null_rates(spark):
    policy = [p if p[0] != "C" else ("C", 1, dt.date(2020, 4, 30), 2, 0) for p in fixture.POLICY]
    a = analysis(spark, state_policy=policy)
    rows = [r for r in a.policy_rates.collect() if r.province_state == "C"]
    assert len(rows) == 1 and rows[0].cases_density is None and rows[0].fatality_density is None


def test_null_population_drops_state(spark):
    policy = [p if p[0] != "C" else ("C", 1, dt.date(2020, 4, 30), 2, None) for p in fixture.POLICY]
    a = analysis(spark, state_policy=policy)
    assert [r for r in a.policy_cases.collect() if r.province_state == "C"] == []


def test_cutoff_is_open_ended(spark):
    extra = [(10, "A", "US", dt.date(2020, 4, 27), 28.0, 2.0), (11, "A", "US", dt.date(2020, 4, 29), 33.0, 3.0)]
    a = analysis(spark, case_reports=fixture.CASES + extra)
    dates = {r.date for r in a.after_cutoff.collect()}
    assert dates == {fixture.D28, dt.date(2020, 4, 29)}
    home = by_key(a.policy_snapshot, "current_restrictions")["stay at home"]
    assert home.num_cases == pytest.approx((30 + 40 + 33) / 3)


def test_split_day_goes_to_test(spark):
    d22 = dt.date(2020, 4, 22)
    a = analysis(
        spark,
        case_reports=fixture.CASES + [(12, "A", "US", d22, 12.0, 1.0)],
        category_mobility=fixture.COMMUNITY + [("A", "state", "United States", "Parks", d22, -12.0)],
        travel_distance=fixture.DISTANCE + [(d22, "US", 1, "A", None, "01", 100, 3.0, 33)],
    )
    m = CaseModels(a)
    rows = m.split.where(f"date = DATE'{d22}'").collect()
    assert [r.split for r in rows] == ["test"]


def test_outlier_only_leaves_distance_means(spark):
    community = fixture.COMMUNITY + [("Pocahontas County", "county", "B", "Parks", fixture.D28, -5.0)]
    distance = fixture.DISTANCE + [(fixture.D28, "US", 2, "B", "Pocahontas County", "02003", 10, 50.0, 9000)]
    a = analysis(spark, category_mobility=community, travel_distance=distance)
    assert a.county_category_means.where("state = 'B' AND county = 'Pocahontas County'").count() == 1
    assert a.county_distance_means.where("county = 'Pocahontas County'").count() == 0


def test_null_feature_rows_are_skipped_by_assembly(spark):
    distance = [d if not (d[3] == "A" and d[4] is None and d[0] == fixture.D28)
                else d[:7] + (None, d[8]) for d in fixture.DISTANCE]
    m = CaseModels(analysis(spark, travel_distance=distance))
    assert m.split.count() == 3
    assert m.assembled("base").count() == 2
