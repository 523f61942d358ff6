"""Queries that return one of the analysis' tables.

Each function takes a session and the folder holding the feeds
(``<root>/<feed>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobipanel.operators import cleaning
from mobipanel.plans.analysis import Analysis
from mobipanel.sources.schemas import CASE_REPORTS
from mobipanel.sources.tables import read_case_lines, read_feed
from mobipanel.sources.text import parse_lines


# ---- cleaning -----------------------------------------------------------------
def filter_country(spark: SparkSession, root: str) -> DataFrame:
    """Case rows of the US feed code; 'us', 'US ' and foreign rows drop out."""
    return cleaning.filter_country(read_feed(spark, root, "case_reports"))


def distinct_cases(spark: SparkSession, root: str) -> DataFrame:
    """Case rows with exact copies (all six columns, id included) removed."""
    return cleaning.distinct_rows(read_feed(spark, root, "case_reports"))


def clean_community(spark: SparkSession, root: str) -> DataFrame:
    """Category mobility rows that name a location and a parent location."""
    return Analysis.from_root(spark, root).community


def clean_distance(spark: SparkSession, root: str) -> DataFrame:
    """Travel distance rows of the US code that name a state."""
    return Analysis.from_root(spark, root).distance


def level_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """State-level category rows: parent is the nation."""
    return Analysis.from_root(spark, root).state_community


def level_by_null(spark: SparkSession, root: str) -> DataFrame:
    """Whole-state distance rows: no county."""
    return Analysis.from_root(spark, root).whole_state_distance


# ---- policy ---------------------------------------------------------------------
def decode_religious(spark: SparkSession, root: str) -> DataFrame:
    """Policy rows with their religious-gathering label; unknown codes drop out."""
    return Analysis.from_root(spark, root).policy_partial


def decode_current(spark: SparkSession, root: str) -> DataFrame:
    """One decoded policy row per state with both labels."""
    return Analysis.from_root(spark, root).policy_decoded


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """The decoded policy under the panel's column names."""
    return Analysis.from_root(spark, root).policy_projected


# ---- joins ---------------------------------------------------------------------------
def state_mobility(spark: SparkSession, root: str) -> DataFrame:
    """Whole-state distance rows with the state's category rows of the day."""
    return Analysis.from_root(spark, root).state_mobility


def county_mobility(spark: SparkSession, root: str) -> DataFrame:
    """County distance rows paired with the county's category rows of the day."""
    return Analysis.from_root(spark, root).county_mobility


def policy_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned case rows with their state's decoded policy."""
    return Analysis.from_root(spark, root).policy_cases


def state_cases(spark: SparkSession, root: str) -> DataFrame:
    """State mobility rows with the state's cumulative counts of the day."""
    return Analysis.from_root(spark, root).state_cases


def county_cases(spark: SparkSession, root: str) -> DataFrame:
    """County mobility rows with the statewide counts of the day."""
    return Analysis.from_root(spark, root).county_cases


def state_panel(spark: SparkSession, root: str) -> DataFrame:
    """The daily state panel."""
    return Analysis.from_root(spark, root).state_panel


def county_panel(spark: SparkSession, root: str) -> DataFrame:
    """The daily county panel."""
    return Analysis.from_root(spark, root).county_panel


# ---- rates and snapshots -----------------------------------------------------------------
def policy_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-capita case and fatality rates of every policy case row."""
    return Analysis.from_root(spark, root).policy_rates


def county_rates(spark: SparkSession, root: str) -> DataFrame:
    """State rates repeated on the county panel's rows."""
    return Analysis.from_root(spark, root).county_rates


def state_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates on the state panel."""
    return Analysis.from_root(spark, root).state_rates


def after_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Policy rate rows of the final-day snapshot (strictly after the cutoff)."""
    return Analysis.from_root(spark, root).after_cutoff


def exclude_outlier(spark: SparkSession, root: str) -> DataFrame:
    """County rate rows without the outlier county (and without null counties)."""
    return Analysis.from_root(spark, root).without_outlier


def distinct_observations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state-day observations with both rates: the model's input."""
    return Analysis.from_root(spark, root).observations


# ---- grouped means ------------------------------------------------------------------------------
def policy_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean rates and counts per restriction level over all dates."""
    return Analysis.from_root(spark, root).policy_averages


def policy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Mean rates and counts per restriction level on the final-day snapshot."""
    return Analysis.from_root(spark, root).policy_snapshot


def county_category_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean mobility change and state rates per county, category and level."""
    return Analysis.from_root(spark, root).county_category_means


def state_category_means(spark: SparkSession, root: str) -> DataFrame:
    """Per state and level, the unweighted mean of county-category means."""
    return Analysis.from_root(spark, root).state_category_means


def county_distance_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean travel distance, index and rates per county and level, outlier removed."""
    return Analysis.from_root(spark, root).county_distance_means


def state_distance_means(spark: SparkSession, root: str) -> DataFrame:
    """Per state and level, the unweighted mean of county distance means."""
    return Analysis.from_root(spark, root).state_distance_means


def state_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """County distance means of the drill-down state."""
    return Analysis.from_root(spark, root).state_drilldown


# ---- delivered text --------------------------------------------------------------------------
def parse_case_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed case rows from the case feed's delivered text lines."""
    return parse_lines(read_case_lines(spark, root), CASE_REPORTS)
