"""Properties: cleaning is idempotent and equals a brute-force version on
random rows, rewrites replace, the date split partitions the dated rows, the
state mobility join keeps every distance row, and results do not depend on
the number of shuffle partitions."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mobipanel.operators import cleaning
from mobipanel.plans import batch, tables
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.model import CaseModels
from mobipanel.sources import schemas
from mobipanel.sources.tables import read_table

# Small made-up case rows: few distinct values so copies and near-copies are common.
case_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["A", "B", "A ", None]),
        st.sampled_from(["US", "us", "US ", "United States", "Elsewhere", None]),
        st.sampled_from([dt.date(2020, 4, 27), dt.date(2020, 4, 28), None]),
        st.sampled_from([1.0, 2.0, None]),
        st.sampled_from([0.0, 1.0, None]),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=case_rows)
def test_case_cleaning_matches_brute_force_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, schemas.CASE_REPORTS)
    once = cleaning.clean_cases(df)
    expected = sorted(set(r for r in rows if r[2] == "US"), key=repr)
    assert sorted(map(tuple, once.collect()), key=repr) == expected
    twice = cleaning.clean_cases(once)
    assert sorted(map(tuple, twice.collect()), key=repr) == expected


def test_rewriting_a_store_replaces_it(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    first = {r.table: r.rows for r in batch.run_batch(spark, root, scratch_dir).collect()}
    batch.ingest(spark, root, scratch_dir)
    batch.clean(spark, f"{scratch_dir}/raw", scratch_dir)
    again = {name: read_table(spark, path).count()
             for tables_ in batch.batch_tables(scratch_dir).values() for name, path in tables_.items()}
    assert again == first


def test_split_partitions_dated_rows(spark, data_dir):
    m = CaseModels.from_root(spark, os.path.join(data_dir, "odd"))
    features = m.feature_table
    dated = features.where("date IS NOT NULL").count()
    split = {r.split: r["count"] for r in m.split.groupBy("split").count().collect()}
    assert sum(split.values()) == dated
    assert m.split.where("(split = 'train') <> (date < DATE'2020-04-22')").count() == 0


def test_state_mobility_keeps_every_distance_row(spark, data_dir):
    a = Analysis.from_root(spark, os.path.join(data_dir, "odd"))
    d = a.whole_state_distance.select("state", "date", "m50", "m50_index")
    kept = a.state_mobility.select("state", "date", "m50", "m50_index").distinct()
    # Set operations compare nulls as equal, so null distances are matched too.
    assert d.distinct().exceptAll(kept).count() == 0
    assert a.state_mobility.count() >= d.count()


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, partitions):
    root = os.path.join(data_dir, "odd")
    base = {r.state: r for r in tables.state_distance_means(spark, root).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = {r.state: r for r in tables.state_distance_means(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert set(base) == set(other)
    for state, row in base.items():
        for name in ("state_avg_m50", "state_avg_m50_index", "state_avg_cases", "state_avg_fatalities"):
            a, b = row[name], other[state][name]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)
