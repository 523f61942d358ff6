"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from mobipanel.sources.storage import checkpoint_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read from there.

    The copy cuts the lineage, keeps generated ids fixed and survives lost
    executors.  Spark removes it when the session's cleaner is told to
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).  ``name`` labels
    the job.
    """
    context = rows.sparkSession.sparkContext
    # Spark deletes the shuffle files of earlier steps once nothing on the driver
    # refers to them, which a driver with free memory may not notice for long.
    gc.collect()
    context._jvm.System.gc()
    checkpoint_root(rows.sparkSession)
    context.setJobDescription(f"store {name}")
    try:
        return rows.checkpoint(eager=True)
    finally:
        context.setJobDescription(None)
