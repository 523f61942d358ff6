"""Model input: label encoding, the feature table, the date split and assembly."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Restriction labels and the numeric columns that encode them.
LABEL_COLUMNS = {
    "religious_restrictions": "label_religious_rest",
    "current_restrictions": "label_curr_rest",
}

BASE_FEATURES = ["m50", "m50_index", "label_religious_rest", "label_curr_rest"]
# The extended model also sees the label and fatalities: a known target leak.
EXTENDED_FEATURES = [*BASE_FEATURES, "cases", "fatalities"]

FEATURE_TABLE_DROPS = ["fatality_density", "religious_restrictions", "current_restrictions"]


def fit_label_indexer(
    observations: DataFrame,
    columns: dict[str, str] = LABEL_COLUMNS,
    handle_invalid: str = "error",
) -> StringIndexerModel:
    """Fit one indexer for all label columns in a single pass.

    The most frequent label gets 0.0; equal counts go to the label that sorts
    first.  The indices are not the source codes.  A null label fails
    ``transform`` unless ``handle_invalid`` says otherwise.
    """
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=list(columns.values()),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    return indexer.fit(observations)


def label_index_table(indexed: DataFrame, label: str, index: str) -> DataFrame:
    """One row per label: the label, its index and its row count."""
    return indexed.groupBy(label, index).agg(F.count(F.lit(1)).alias("rows"))


def feature_table(indexed: DataFrame) -> DataFrame:
    """Indexed observations without the fatality rate and the text labels."""
    return indexed.drop(*FEATURE_TABLE_DROPS)


def time_split(df: DataFrame, date_col: str, cutoff: dt.date, name: str = "split") -> DataFrame:
    """Tag dated rows 'train' (before ``cutoff``) or 'test' (on or after it).

    Rows without a date belong to neither set and are dropped.
    """
    d = F.col(date_col)
    return df.where(d.isNotNull()).withColumn(
        name, F.when(d < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    )


def assemble(df: DataFrame, features: list[str], label: str, keep: list[str] | None = None) -> DataFrame:
    """Pack ``features`` (in order) into a vector column next to the label.

    Rows with a null or NaN feature are skipped rather than failing the job.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    return assembler.transform(df).select(*(keep or []), "features", label)


def as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` column."""
    return df.withColumn(column, vector_to_array(F.col(column)))
