"""Publishing results under names that SQL statements can query.

Views are session-scoped and point at lazy plans: each query on a name runs its
plan.  ``sql_views`` first stores the joins that many of them share.
Registering a name again replaces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.plans.analysis import Analysis
from mobipanel.plans.model import CaseModels


def published_tables(analysis: Analysis, models: CaseModels | None = None) -> dict[str, DataFrame]:
    """View name -> DataFrame for the cleaned feeds and the derived results."""
    a = analysis
    tables = {
        "cases": a.cases,
        "community_mobility": a.community,
        "dl_mobility": a.distance,
        "social_distancing": a.policy,
        "key_social_distancing": a.feeds["policy_codes"],
        "policy_decoded": a.policy_decoded,
        "state_mobility": a.state_mobility,
        "county_mobility": a.county_mobility,
        "policy_cases": a.policy_cases,
        "state_cases": a.state_cases,
        "county_cases": a.county_cases,
        "state_panel": a.state_panel,
        "county_panel": a.county_panel,
        "policy_rates": a.policy_rates,
        "county_rates": a.county_rates,
        "state_rates": a.state_rates,
        "policy_averages": a.policy_averages,
        "policy_snapshot": a.policy_snapshot,
        "county_category_means": a.county_category_means,
        "state_category_means": a.state_category_means,
        "county_distance_means": a.county_distance_means,
        "state_distance_means": a.state_distance_means,
        "observations": a.observations,
    }
    if models is not None:
        tables["features"] = models.feature_table
    return tables


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view with the number of rows a query on it returns."""
    parts = [
        spark.sql(f"SELECT '{name}' AS name, count(*) AS rows FROM {name}")  # names are our own identifiers
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts).select("name", F.col("rows").cast("long"))


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the cleaned feeds and derived results as views; rows per name."""
    models = CaseModels.from_root(spark, root)
    models.analysis.keep_mobility_joins()
    names = register_views(published_tables(models.analysis, models))
    return view_row_counts(spark, names)
