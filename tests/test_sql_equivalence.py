"""Every table-shaped query equals its plain-SQL statement, run by DuckDB on
the same Parquet tables: the clean sample and the sample with nulls, repeated
rows and repeated keys."""

import os

import pytest

from mobipanel.plans import batch, model, quality, reports, sql_equivalents as S, tables, views
from tests.compare import assert_same_bag, duckdb_over

CASES = {
    "filter_country": (tables.filter_country, S.FILTER_COUNTRY),
    "distinct_cases": (tables.distinct_cases, S.DISTINCT_CASES),
    "clean_community": (tables.clean_community, S.CLEAN_COMMUNITY),
    "clean_distance": (tables.clean_distance, S.CLEAN_DISTANCE),
    "level_by_parent": (tables.level_by_parent, S.LEVEL_BY_PARENT),
    "level_by_null": (tables.level_by_null, S.LEVEL_BY_NULL),
    "decode_religious": (tables.decode_religious, S.DECODE_RELIGIOUS),
    "decode_current": (tables.decode_current, S.DECODE_CURRENT),
    "project_rename": (tables.project_rename, S.PROJECT_RENAME),
    "state_mobility": (tables.state_mobility, S.STATE_MOBILITY),
    "county_mobility": (tables.county_mobility, S.COUNTY_MOBILITY),
    "policy_cases": (tables.policy_cases, S.POLICY_CASES),
    "state_cases": (tables.state_cases, S.STATE_CASES),
    "county_cases": (tables.county_cases, S.COUNTY_CASES),
    "state_panel": (tables.state_panel, S.STATE_PANEL),
    "county_panel": (tables.county_panel, S.COUNTY_PANEL),
    "policy_rates": (tables.policy_rates, S.POLICY_RATES),
    "county_rates": (tables.county_rates, S.COUNTY_RATES),
    "state_rates": (tables.state_rates, S.STATE_RATES),
    "after_cutoff": (tables.after_cutoff, S.AFTER_CUTOFF),
    "exclude_outlier": (tables.exclude_outlier, S.EXCLUDE_OUTLIER),
    "distinct_observations": (tables.distinct_observations, S.DISTINCT_OBSERVATIONS),
    "policy_averages": (tables.policy_averages, S.POLICY_AVERAGES),
    "policy_snapshot": (tables.policy_snapshot, S.POLICY_SNAPSHOT),
    "county_category_means": (tables.county_category_means, S.COUNTY_CATEGORY_MEANS),
    "state_category_means": (tables.state_category_means, S.STATE_CATEGORY_MEANS),
    "county_distance_means": (tables.county_distance_means, S.COUNTY_DISTANCE_MEANS),
    "state_distance_means": (tables.state_distance_means, S.STATE_DISTANCE_MEANS),
    "state_drilldown": (tables.state_drilldown, S.STATE_DRILLDOWN),
    "ordered_panel": (reports.ordered_panel, S.ORDERED_PANEL),
    "ordered_county_panel": (reports.ordered_county_panel, S.ORDERED_COUNTY_PANEL),
    "rank_policies": (reports.rank_policies, S.RANK_POLICIES),
    "rank_policy_snapshot": (reports.rank_policy_snapshot, S.RANK_POLICY_SNAPSHOT),
    "rank_state_density": (reports.rank_state_density, S.RANK_STATE_DENSITY),
    "rank_state_mobility": (reports.rank_state_mobility, S.RANK_STATE_MOBILITY),
    "rank_state_distance": (reports.rank_state_distance, S.RANK_STATE_DISTANCE),
    "lowest_k": (reports.lowest_k, S.LOWEST_K),
}

# Model input, data quality, stored tables and views: the sample with odd rows
# is enough to exercise them.
MORE = {
    "index_religious": (model.index_religious, S.INDEX_RELIGIOUS),
    "index_current": (model.index_current, S.INDEX_CURRENT),
    "drop_columns": (model.drop_columns, S.DROP_COLUMNS),
    "materialize_features": (model.materialize_features, S.MATERIALIZE_FEATURES),
    "time_split": (model.time_split, S.TIME_SPLIT),
    "split_counts": (model.split_counts, S.SPLIT_COUNTS),
    "describe_label": (model.describe_label, S.DESCRIBE_LABEL),
    "assemble_base": (model.assemble_base, S.ASSEMBLE_BASE),
    "assemble_extended": (model.assemble_extended, S.ASSEMBLE_EXTENDED),
    "cleaning_audit": (quality.cleaning_audit, S.CLEANING_AUDIT),
    "panel_coverage": (quality.panel_coverage, S.PANEL_COVERAGE),
    "unmatched_county_days": (quality.unmatched_county_days, S.UNMATCHED_COUNTY_DAYS),
    "ingest_feeds": (batch.ingest_feeds, S.INGEST_FEEDS),
    "clean_feeds": (batch.clean_feeds, S.CLEAN_FEEDS),
    "parquet_raw": (batch.parquet_raw, S.PARQUET_RAW),
    "parquet_clean": (batch.parquet_clean, S.PARQUET_CLEAN),
    "parquet_scan": (batch.parquet_scan, S.PARQUET_SCAN),
    "build_state_panel": (batch.build_state_panel, S.BUILD_STATE_PANEL),
    "build_county_panel": (batch.build_county_panel, S.BUILD_COUNTY_PANEL),
    "sql_views": (views.sql_views, S.SQL_VIEWS),
}

ORDERED = {
    "policy_rate_report": (reports.policy_rate_report, S.POLICY_RATE_REPORT),
    "state_mobility_report": (reports.state_mobility_report, S.STATE_MOBILITY_REPORT),
    "state_distance_report": (reports.state_distance_report, S.STATE_DISTANCE_REPORT),
}

SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duckdb_over(os.path.join(data_dir, s)) for s in SAMPLES}


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, connections, sample, name):
    fn, sql = CASES[name]
    root = os.path.join(data_dir, sample)
    assert_same_bag(fn(spark, root), connections[sample], sql)


@pytest.mark.parametrize("name", sorted(MORE))
def test_more_queries_match_sql(spark, data_dir, connections, name):
    fn, sql = MORE[name]
    assert_same_bag(fn(spark, os.path.join(data_dir, "odd")), connections["odd"], sql)


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order_matches_sql(spark, data_dir, connections, sample, name):
    fn, sql = ORDERED[name]
    root = os.path.join(data_dir, sample)
    assert_same_bag(fn(spark, root), connections[sample], sql, ordered=True)


def test_positions_follow_report_order(spark, data_dir):
    """Positions are 1..n without gaps and follow the listing's order."""
    df = reports.ordered_panel(spark, os.path.join(data_dir, "sf0.001"))
    rows = sorted(df.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.state, r.date) for r in rows]
    assert keys == sorted(keys)
