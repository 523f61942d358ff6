"""Row filters used by cleaning and reporting.

Matching is exact text equality: case-sensitive, untrimmed, no Unicode
normalisation.  A null never matches, so filters on equality drop nulls and
filters on inequality drop them too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def exclude_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is non-null and differs from ``value``."""
    return df.where(F.col(column) != F.lit(value))


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def keep_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (e.g. whole-state rows have no county)."""
    return df.where(F.col(column).isNull())


def after(df: DataFrame, column: str, cutoff: dt.date) -> DataFrame:
    """Rows dated strictly after ``cutoff``; open-ended, null dates dropped."""
    return df.where(F.col(column) > F.lit(cutoff))
