"""Plan shapes: no Cartesian products or Python UDFs, no forced join of the fact
feeds, the fixed-size tables are broadcast, and scans are pruned."""

import contextlib
import io
import math
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mobipanel.plans import counties, model, quality, reports, tables, travel
from mobipanel.plans.analysis import Analysis
from mobipanel.settings import DEFAULT
from mobipanel.sources import schemas
from tests import fixture


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    tables.county_panel, tables.state_panel, tables.county_distance_means, tables.state_category_means,
    tables.policy_averages, reports.state_distance_report, reports.rank_state_mobility, model.drop_columns,
    quality.unmatched_county_days, quality.panel_coverage, quality.cleaning_audit,
]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_cartesian_products_or_python(spark, data_dir, fn):
    text = plan_text(fn(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def forced_joins(df) -> str:
    """The join strategies that the query itself asks for."""
    return " ".join(line for line in df._jdf.queryExecution().analyzed().toString().splitlines() if "ResolvedHint" in line)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_the_join_of_the_big_feeds_follows_their_sizes(spark, data_dir, limit):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        joined = tables.county_mobility(spark, os.path.join(data_dir, "sf0.01"))
        assert not forced_joins(joined)
        assert ("SortMergeJoin" in plan_text(joined)) == (limit == "-1")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_panels_ask_only_for_broadcasts_of_bounded_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for query in (tables.county_panel, tables.county_category_means, tables.county_distance_means):
        asked = forced_joins(query(spark, root))
        assert "strategy=broadcast" in asked and "merge" not in asked and "hash" not in asked


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(tables.county_distance_means(spark, os.path.join(data_dir, "sf0.01")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "mobility_type" in line]
    assert not schemas  # the distance means never read the category or its change
    assert "ReadSchema: struct<location:string,parent_loc:string,date:date>" in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "country_code" in line]
    assert pushed and "EqualTo(country_code,US)" in pushed[0]
    assert "Not(EqualTo(county,Pocahontas County))" in pushed[0]


def test_above_the_bound_joins_fall_back_to_shuffles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tight = Analysis.from_root(spark, root, replace(DEFAULT, broadcast_max_rows=5))
        assert "BroadcastHashJoin" not in plan_text(tight.county_panel)
        fallback = sorted(map(tuple, tight.county_panel.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    usual = sorted(map(tuple, Analysis.from_root(spark, root).county_panel.collect()), key=repr)
    assert fallback == usual


def shuffle_keys(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "hashpartitioning(" in line]


def test_repeated_rows_are_shuffled_once(spark):
    rows = spark.range(9).selectExpr("id % 2 AS place", "id % 3 AS day", "id AS value")
    found = quality.repeated(rows, {"place": F.col("place"), "day": F.col("day")}, "value", place=("place",))
    assert len([line for line in plan_text(found).splitlines() if line.endswith(") Exchange")]) == 1


def test_the_big_feeds_meet_by_month(spark, data_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = shuffle_keys(tables.county_mobility(spark, os.path.join(data_dir, "sf0.01")))
        assert len(keys) == 2 and all("trunc(" in k for k in keys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_outliers_shuffle_whole_rows_once(spark, data_dir):
    assert not [k for k in shuffle_keys(counties.distance_outliers(spark, os.path.join(data_dir, "sf0.01"))) if "samples" in k]


def test_break_dates_shuffle_whole_rows_once(spark, data_dir):
    assert not [k for k in shuffle_keys(travel.travel_break_dates(spark, os.path.join(data_dir, "sf0.01"))) if "samples" in k]


@pytest.mark.parametrize("table", ["county_panel", "county_cases", "county_category_means"])
def test_category_rows_are_shuffled_once_without_broadcasts(spark, table):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        analysis = Analysis(spark, fixture.feeds(spark), replace(DEFAULT, broadcast_max_rows=1))
        steps = plan_text(getattr(analysis, table)).split("\n\n")
        assert len([s for s in steps if ") Exchange" in s and "hashpartitioning(" in s and "mobility_change" in s]) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_kept_joins_serve_all_county_tables(spark):
    kept, usual = (Analysis(spark, fixture.feeds(spark)) for _ in range(2))
    kept.keep_mobility_joins()
    for table in ("county_cases", "county_panel", "county_category_means", "county_distance_means"):
        assert "parent_loc" not in plan_text(getattr(kept, table)), table
        rows = [sorted(getattr(a, table).collect(), key=lambda row: repr([round(v, 6) if isinstance(v, float) else v for v in row]))
                for a in (kept, usual)]
        for one, other in zip(*rows, strict=True):
            # Means may differ in the last digits, as values are added in another order.
            assert all(v == w or math.isclose(v, w, rel_tol=1e-12) for v, w in zip(one, other, strict=True)), table


def test_county_reports_are_shuffled_before_they_are_sorted(spark):
    reports = spark.createDataFrame([(1, fixture.D21, 5.0, 0.0, fixture.D28)], schemas.REPORT_TABLES["county_case_reports"])
    places = spark.createDataFrame([(1, "A", "X County", 100)], schemas.REPORT_TABLES["county_population"])
    keys = shuffle_keys(counties.reconcile(Analysis(spark, fixture.feeds(spark)).cases, reports, places))
    assert not [k for k in keys if "county_id" in k and "date" in k]
