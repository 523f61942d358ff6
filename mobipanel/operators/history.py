"""Values that hold from one change to the next.

A history has one row per change: the key it applies to, the first day it is in
force, and the new values.  It becomes a table of periods that don't overlap, which
rows with a date are matched to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(history: DataFrame, key: str, start: str, version: str, values: list[str]) -> DataFrame:
    """One row per key and start day, with ``until``, the key's next start day (null
    for the last one), and ``previous``, the values before it.

    Of several changes of a key for one day the largest ``version`` counts.  Changes
    without a start day never come into force.
    """
    dated = history.where(F.col(start).isNotNull() & F.col(key).isNotNull())
    # Copies and corrected entries meet in a grouped maximum, so only single changes reach the window.
    changes = dated.groupBy(key, start).agg(F.max_by(F.struct(*values), version).alias("_now"))
    in_order = Window.partitionBy(key).orderBy(start)
    return changes.select(
        key, start, F.lead(start).over(in_order).alias("until"), F.lag("_now").over(in_order).alias("previous"), "_now.*")


def in_force(rows: DataFrame, changes: DataFrame, key: str, day: str, start: str, values: list[str]) -> DataFrame:
    """Add to each row the values of its key that are in force on its day.

    ``changes`` comes from ``periods``.  Rows before the first change of their key, or
    without a key or day, get nulls; no row is lost or repeated.
    """
    then = changes.select(F.col(key).alias("_key"), F.col(start).alias("_from"), F.col("until").alias("_until"), *values)
    holds = (F.col(key) == F.col("_key")) & (F.col(day) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    return rows.join(then, holds, "left").drop("_key", "_from", "_until")
