"""Ranked listings and ordered reports.

Every ordering is ascending with nulls first and ends in key columns, so a
listing is repeatable.  Restriction levels come from a fixed code dictionary,
so rankings of levels use a small window; rankings of states or panel rows
use the distributed ``with_position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.operators.ranking import lowest, ordered, small_rank, with_position
from mobipanel.plans.analysis import Analysis

PANEL_ORDER = ["state", "date", "mobility_type", "mobility_change", "confirmed_cases", "fatalities",
               "m50", "m50_index"]


def _first(df: DataFrame, name: str) -> DataFrame:
    return df.select(name, *[c for c in df.columns if c != name])


def ordered_panel(spark: SparkSession, root: str) -> DataFrame:
    """The state panel in report order with a 1-based position."""
    ranked = with_position(Analysis.from_root(spark, root).state_panel, PANEL_ORDER)
    return _first(ranked, "position")


COUNTY_PANEL_ORDER = ["state", "date", "county", "mobility_type", "mobility_change", "statewide_confirmed_cases",
                      "statewide_fatalities", "m50", "m50_index"]


def ordered_county_panel(spark: SparkSession, root: str) -> DataFrame:
    """The county panel in report order (state, date, county, ...) with a 1-based position."""
    ranked = with_position(Analysis.from_root(spark, root).county_panel, COUNTY_PANEL_ORDER)
    return _first(ranked, "position")


def rank_policies(spark: SparkSession, root: str) -> DataFrame:
    """Restriction levels ranked by average case rate and by fatality rate."""
    df = Analysis.from_root(spark, root).policy_averages
    df = small_rank(df, ["average_cases", "current_restrictions"], "case_rank")
    return small_rank(df, ["average_fatalities", "current_restrictions"], "fatality_rank")


def rank_policy_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Restriction levels on the final day ranked by mean cases and fatalities."""
    df = Analysis.from_root(spark, root).policy_snapshot
    df = small_rank(df, ["num_cases", "current_restrictions"], "case_rank")
    return small_rank(df, ["num_fatalities", "current_restrictions"], "fatality_rank")


def rank_state_density(spark: SparkSession, root: str) -> DataFrame:
    """Each state's final-day rates with its level, from the lowest case rate."""
    df = Analysis.from_root(spark, root).after_cutoff.select(
        "province_state", "cases_density", "fatality_density", "current_restrictions",
        "confirmed_cases", "fatalities",
    )
    ranked = with_position(df, ["cases_density", "province_state", "confirmed_cases", "fatalities"])
    return _first(ranked, "position")


def _two_ranks(df: DataFrame, first: tuple[str, str], second: tuple[str, str], keys: list[str]) -> DataFrame:
    df = with_position(df, [first[0], *keys], first[1])
    # Derived from the first numbering's stored input: reproducible as is.
    df = with_position(df, [second[0], *keys], second[1])
    return df.withColumns({first[1]: F.col(first[1]).cast("int"), second[1]: F.col(second[1]).cast("int")})


def rank_state_mobility(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by mean category mobility change and by mean case rate."""
    df = Analysis.from_root(spark, root).state_category_means
    return _two_ranks(df, ("state_avg_mobility_change", "mobility_rank"), ("state_avg_cases", "cases_rank"),
                      ["state", "current_restrictions"])


def rank_state_distance(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by mean travel distance index and by mean case rate."""
    df = Analysis.from_root(spark, root).state_distance_means
    return _two_ranks(df, ("state_avg_m50_index", "index_rank"), ("state_avg_cases", "cases_rank"),
                      ["state", "current_restrictions"])


def lowest_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` states with the lowest mean travel distance index.

    A distributed top-k keeps ``k`` rows per task; the position window then
    sees at most ``k`` rows.
    """
    df = Analysis.from_root(spark, root).state_distance_means
    top = lowest(df, ["state_avg_m50_index", "state", "current_restrictions"], k)
    ranked = small_rank(top, ["state_avg_m50_index", "state", "current_restrictions"], "position")
    return _first(ranked.withColumn("position", F.col("position").cast("int")), "position")


def policy_rate_report(spark: SparkSession, root: str) -> DataFrame:
    """Average rates per restriction level, from the lowest average case rate."""
    return ordered(Analysis.from_root(spark, root).policy_averages, ["average_cases", "current_restrictions"])


def state_mobility_report(spark: SparkSession, root: str) -> DataFrame:
    """Per state and level, mean-of-means mobility change and rates, by mobility change."""
    df = Analysis.from_root(spark, root).state_category_means
    return ordered(df, ["state_avg_mobility_change", "state", "current_restrictions"])


def state_distance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per state and level, mean-of-means travel distance and index, by the index."""
    df = Analysis.from_root(spark, root).state_distance_means
    return ordered(df, ["state_avg_m50_index", "state", "current_restrictions"])
