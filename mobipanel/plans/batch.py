"""The stored batch: raw feeds -> cleaned feeds -> panels -> feature table.

Every stage reads the stored output of the one before and writes its own
tables under a store root:

    <store>/raw/<feed>.parquet        ingest: the feeds as delivered, declared types
    <store>/clean/<feed>.parquet      clean: the cleaning rules applied
    <store>/panels/<name>.parquet     decoded policy, state panel, county panel
    <store>/model/features.parquet    the model's feature table

Writes replace earlier output, so a rerun never appends a second copy.
``run_batch`` resumes after a stop.  Each finished stage leaves a record of what
it was made from: the source files, the settings and the record of the stage
before.  A stage is skipped only if its record still matches and its tables all
carry Spark's commit marker; otherwise it and all later ones run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.operators import cleaning
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.model import CaseModels
from mobipanel.settings import DEFAULT, Settings
from mobipanel.sources import schemas
from mobipanel.sources.storage import file_list, is_committed, job_folder, read_text, store_all, write_text
from mobipanel.sources.tables import read_feeds, read_table, table_path

FEEDS = list(schemas.FEEDS)
PANEL_TABLES = ["policy_decoded", "state_panel", "county_panel"]


def _layer(store_root: str, layer: str) -> str:
    return f"{store_root.rstrip('/')}/{layer}"


def _row_counts(spark: SparkSession, tables: dict[str, str], column: str = "rows") -> DataFrame:
    """One row per table with the row count of its stored copy (one job)."""
    parts = [
        read_table(spark, path).groupBy().agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias(column))
        for name, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- stages ---------------------------------------------------------------------------------
def ingest(spark: SparkSession, source_root: str, store_root: str) -> dict[str, str]:
    """Store the five feeds, read with their declared schemas, unchanged."""
    out = {name: table_path(_layer(store_root, "raw"), name) for name in FEEDS}
    feeds = read_feeds(spark, source_root)
    store_all({out[name]: feeds[name] for name in FEEDS})
    return out


def clean(spark: SparkSession, raw_root: str, store_root: str, settings: Settings = DEFAULT) -> dict[str, str]:
    """Store the cleaned feeds; policy and codes pass through unchanged."""
    raw = read_feeds(spark, raw_root)
    cleaned = {
        "case_reports": cleaning.clean_cases(raw["case_reports"], settings),
        "category_mobility": cleaning.clean_community(raw["category_mobility"]),
        "travel_distance": cleaning.clean_distance(raw["travel_distance"], settings),
        "state_policy": raw["state_policy"],
        "policy_codes": raw["policy_codes"],
    }
    out = {name: table_path(_layer(store_root, "clean"), name) for name in FEEDS}
    store_all({out[name]: cleaned[name] for name in FEEDS})
    return out


def build_panels(spark: SparkSession, clean_root: str, store_root: str, which: list[str] | None = None,
                 settings: Settings = DEFAULT) -> dict[str, str]:
    """Store the decoded policy and the state and/or county panel."""
    analysis = Analysis.from_root(spark, clean_root, settings, cleaned=True)
    built = {
        "policy_decoded": analysis.policy_decoded,
        "state_panel": analysis.state_panel,
        "county_panel": analysis.county_panel,
    }
    out = {name: table_path(_layer(store_root, "panels"), name) for name in which or PANEL_TABLES}
    store_all({path: built[name] for name, path in out.items()})
    return out


def build_features(spark: SparkSession, clean_root: str, store_root: str,
                   settings: Settings = DEFAULT) -> dict[str, str]:
    """Store the model's feature table (indexers fitted before any split)."""
    model_root = _layer(store_root, "model")
    models = CaseModels(Analysis.from_root(spark, clean_root, settings, cleaned=True), store_root=model_root)
    models.stored_features  # the first access writes the table and reads it back
    return {"features": table_path(model_root, "features")}


# ---- the resumable batch ------------------------------------------------------------------------
def batch_tables(store_root: str) -> dict[str, dict[str, str]]:
    """The stored tables of each stage, in stage order."""
    raw, clean_, panels, model = (_layer(store_root, x) for x in ("raw", "clean", "panels", "model"))
    return {
        "ingest": {f"raw/{n}": table_path(raw, n) for n in FEEDS},
        "clean": {f"clean/{n}": table_path(clean_, n) for n in FEEDS},
        "panels": {f"panels/{n}": table_path(panels, n) for n in PANEL_TABLES},
        "features": {"model/features": table_path(model, "features")},
    }


def run_batch(spark: SparkSession, source_root: str, store_root: str, settings: Settings = DEFAULT,
              on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Run (or resume) the whole batch and report each stored table's rows."""
    stages = batch_tables(store_root)
    clean_root = _layer(store_root, "clean")
    runners = {
        "ingest": lambda: ingest(spark, source_root, store_root),
        "clean": lambda: clean(spark, _layer(store_root, "raw"), store_root, settings),
        "panels": lambda: build_panels(spark, clean_root, store_root, settings=settings),
        "features": lambda: build_features(spark, clean_root, store_root, settings),
    }
    redo, made_from = False, repr((file_list(spark, [table_path(source_root, n) for n in FEEDS]), settings))
    for stage, tables in stages.items():
        made_from = hashlib.sha256(f"{stage} {made_from}".encode()).hexdigest()
        record = f"{store_root.rstrip('/')}/records/{stage}"
        redo = redo or read_text(spark, record) != made_from or not all(is_committed(spark, p) for p in tables.values())
        if redo:
            write_text(spark, record, "unfinished")
            if on_stage is not None:
                on_stage(stage)
            runners[stage]()
            write_text(spark, record, made_from)
    every = {name: path for tables in stages.values() for name, path in tables.items()}
    return _row_counts(spark, every)


# ---- queries ------------------------------------------------------------------------------------
def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Store the five feeds as raw tables in the job's folder; rows per table."""
    stored = ingest(spark, root, job_folder(spark, "ingest", root))
    return _row_counts(spark, stored)


def clean_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Store the five cleaned feeds in the job's folder; rows in and out per table."""
    stored = clean(spark, root, job_folder(spark, "clean", root))
    rows_in = _row_counts(spark, {n: table_path(root, n) for n in FEEDS}, "rows_in")
    rows_out = _row_counts(spark, stored, "rows_out")
    return rows_in.join(rows_out, "table").select("table", "rows_in", "rows_out")


def parquet_raw(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw feeds and return the case table read back from storage."""
    stored = ingest(spark, root, job_folder(spark, "raw", root))
    return read_table(spark, stored["case_reports"])


def parquet_clean(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned feeds and return the cleaned case table read back."""
    stored = clean(spark, root, job_folder(spark, "parquet-clean", root))
    return read_table(spark, stored["case_reports"])


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Query the stored travel distance table by its location, no catalog entry."""
    return read_table(spark, table_path(root, "travel_distance"))


def build_state_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean, decode and join into the state panel, store it, return it read back."""
    run = job_folder(spark, "state-panel", root)
    clean(spark, root, run)
    stored = build_panels(spark, _layer(run, "clean"), run, ["policy_decoded", "state_panel"])
    return read_table(spark, stored["state_panel"])


def build_county_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean and join into the county panel, store it, return it read back."""
    run = job_folder(spark, "county-panel", root)
    clean(spark, root, run)
    stored = build_panels(spark, _layer(run, "clean"), run, ["policy_decoded", "county_panel"])
    return read_table(spark, stored["county_panel"])


def case_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Observations -> indexers -> stored feature table -> split -> both fits -> metrics."""
    run = job_folder(spark, "case-model", root)
    models = CaseModels.from_root(spark, root, store_root=_layer(run, "model"))
    return models.job_report()

