"""Stored jobs: reruns replace, changed input is noticed, positions hold."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from mobipanel.operators.regression import Moments, solve_elastic_net
from mobipanel.plans import batch
from mobipanel.plans.model import CaseModels
from mobipanel.settings import DEFAULT
from mobipanel.sources import schemas, storage
from mobipanel.sources.text import parse_lines


def test_batch_notices_changed_source_and_settings(spark, data_dir, scratch_dir):
    small, odd = os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "sf0.01")
    store, stages = f"{scratch_dir}/store", []
    batch.run_batch(spark, small, store).collect()
    batch.run_batch(spark, small, store, on_stage=stages.append).collect()
    assert stages == []
    got = {r.table: r.rows for r in batch.run_batch(spark, odd, store, on_stage=stages.append).collect()}
    assert stages == ["ingest", "clean", "panels", "features"]
    assert got["raw/case_reports"] == spark.read.parquet(f"{odd}/case_reports.parquet").count()
    stages.clear()
    batch.run_batch(spark, odd, store, replace(DEFAULT, country_code="us"), stages.append)
    assert stages[0] == "ingest"


def test_stored_queries_leave_one_copy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = batch.parquet_raw(spark, root)
    count, files = first.count(), len(first.inputFiles())
    again = batch.parquet_raw(spark, root)
    folder = storage.job_folder(spark, "raw", root)
    assert again.count() == count
    assert len(storage.file_list(spark, [f"{folder}/raw/case_reports.parquet"])) <= files + 1  # and the commit marker


def test_a_cluster_needs_a_shared_folder():
    assert storage.fallback_root("local[4]", "/data/warehouse") == "/data/warehouse/_checkpoints"
    assert storage.fallback_root("yarn", "hdfs://host/warehouse") == "hdfs://host/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.fallback_root("spark://host:7077", "file:/data/warehouse")


def test_every_model_has_a_row_without_test_rows(spark, data_dir):
    late = replace(DEFAULT, split_date=dt.date(2030, 1, 1))
    models = CaseModels.from_root(spark, os.path.join(data_dir, "sf0.001"), late)
    assert {tuple(r) for r in models.holdout_metrics().collect()} == {("base", None, None), ("extended", None, None)}


def test_unfinished_solution_is_an_error():
    import numpy as np

    moments = Moments(10, np.zeros(2), 0.0, np.array([[1.0, 0.5], [0.5, 1.0]]), np.array([1.0, 0.2]), 1.0)
    with pytest.raises(RuntimeError, match="still move"):
        solve_elastic_net(moments, 0.1, 0.5, max_sweeps=0)


def test_only_decimal_numbers_parse(spark):
    # Lines made up for this test.
    values = {"12d": None, "7f": None, "0x1p3": None, "1e3": 1000.0, "-0.5": -0.5, "3": 3.0}
    lines = [(0, "h")] + [(i, f"{i},S,US,2020-03-01,{v},1.0") for i, v in enumerate(values, 1)]
    got = parse_lines(spark.createDataFrame(lines, schemas.CASE_LINES), schemas.CASE_REPORTS).collect()
    assert {r.id: r.confirmed_cases for r in got} == {i: v for i, v in enumerate(values.values(), 1)}
