"""Grouped means and summaries.

Means skip nulls column by column and give null for an all-null group; a
null grouping key forms its own group.  Spark computes ``avg`` with a
map-side partial aggregate, so a hot key costs one small partial row per
task before the shuffle, not one row per input row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_means(
    df: DataFrame,
    keys: list[str],
    measures: dict[str, str],
    order: list[str] | None = None,
) -> DataFrame:
    """``avg`` of each ``{output: input}`` measure per group of ``keys``.

    ``order`` lists the output columns (keys and outputs) in the order wanted.
    """
    out = df.groupBy(*keys).agg(*[F.avg(src).alias(name) for name, src in measures.items()])
    return out.select(*(order or [*keys, *measures]))


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count of non-null values, mean, sample standard deviation, min, max."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def split_counts(df: DataFrame, date_col: str, cutoff: dt.date) -> DataFrame:
    """Test, total and training row counts of a date split, in one pass."""
    d = F.col(date_col)
    return df.agg(
        F.count_if(d >= F.lit(cutoff)).alias("test_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d < F.lit(cutoff)).alias("train_rows"),
    )


def weighted_means(
    df: DataFrame,
    keys: list[str],
    measures: dict[str, str],
    weight: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Means per group where each input row stands for ``weight`` identical rows.

    Equal to ``group_means`` over the rows expanded ``weight`` times: nulls
    are skipped (their weight does not count) and an all-null group gives
    null.  Used to average pre-aggregated rows without expanding them.
    """
    w = F.col(weight).cast("double")
    aggs = []
    for name, src in measures.items():
        x = F.col(src).cast("double")
        total = F.sum(x * w)
        weight_of_values = F.sum(F.when(x.isNotNull(), w))
        aggs.append(F.when(weight_of_values != 0, total / weight_of_values).alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*(order or [*keys, *measures]))
