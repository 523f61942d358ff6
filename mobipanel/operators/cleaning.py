"""Cleaning rules of the three dirty feeds, and the level selections.

* cases: keep the United States feed code, then drop exact copies (all six
  columns equal, ``id`` included; rows differing only in id both stay);
* category mobility: drop rows without a location or a parent location;
* travel distance: keep the United States code and rows that name a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mobipanel.functions.predicates import keep_equal, keep_null, require_not_null
from mobipanel.settings import DEFAULT, Settings


def filter_country(cases: DataFrame, code: str = DEFAULT.country_code) -> DataFrame:
    """Case rows whose ``country_region`` equals ``code`` exactly."""
    return keep_equal(cases, "country_region", code)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all columns by default).

    Nulls compare equal here.  Spark runs this as a hash aggregate with a
    map-side partial step, so copies collapse before the shuffle.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def clean_cases(cases: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """US rows with exact copies removed.

    The country filter is applied first so the deduplicating shuffle only
    carries US rows; the result equals deduplicating first, because the
    filter looks at one row at a time.
    """
    return distinct_rows(filter_country(cases, settings.country_code))


def clean_community(community: DataFrame) -> DataFrame:
    """Category mobility rows that name both a location and its parent."""
    return require_not_null(community, ["location", "parent_loc"])


def clean_distance(distance: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Travel distance rows of the US code that name a state."""
    return require_not_null(keep_equal(distance, "country_code", settings.country_code), ["state"])


def level_by_parent(community: DataFrame, nation: str = DEFAULT.nation) -> DataFrame:
    """State-level category rows: those whose parent is the nation."""
    return keep_equal(community, "parent_loc", nation)


def level_by_null(distance: DataFrame, child: str = "county") -> DataFrame:
    """Whole-state distance rows: those with no county."""
    return keep_null(distance, child)
