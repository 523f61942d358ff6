"""Reading the feeds and stored tables.

A table lives at ``<root>/<name>.parquet``; the same layout is used for the
delivered feeds and for every layer this library stores (raw, clean, panels).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mobipanel.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Query a stored Parquet table by location, without any catalog entry.

    With a schema the columns are bound by name to the declared names, order
    and types; without one the stored schema is used as it is.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five feeds, read with its declared schema."""
    return read_table(spark, table_path(root, name), schemas.FEEDS[name])


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in schemas.FEEDS}


def read_report_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables that single reports read, with its declared schema."""
    return read_table(spark, table_path(root, name), schemas.REPORT_TABLES[name])


def read_case_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "case_lines"), schemas.CASE_LINES)
