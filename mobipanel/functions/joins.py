"""Helpers for joins and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1).count()``, which stops reading once
    the bound is passed.  Above the bound the side is returned unmarked and
    Spark plans a shuffle join, where adaptive execution can still split
    skewed keys or switch to broadcast from runtime sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def together(df: DataFrame, columns: list[str], rows_per_task: int = 500_000) -> DataFrame:
    """``df`` shuffled so that rows equal in ``columns`` are in the same task.

    Later groupings and windows over these and further columns need no other
    shuffle.  The number of tasks follows the number of rows, so that what a task
    groups fits its memory.
    """
    return df.repartition(df.count() // rows_per_task + 1, *columns)
