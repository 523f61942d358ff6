"""Bringing stored case counts up to date with a delivery of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.operators.cleaning import filter_country
from mobipanel.settings import DEFAULT
from mobipanel.sources.schemas import CASE_REPORTS
from mobipanel.sources.storage import job_folder, store_all
from mobipanel.sources.tables import read_case_lines, read_feed, read_table, table_path
from mobipanel.sources.text import parse_lines

MERGE_CASE_DELIVERY = """
WITH first AS (SELECT min(line_no) AS header FROM case_lines), parsed AS (
    SELECT line_no, f[2] AS province_state, f[3] AS country_region,
        CASE WHEN regexp_full_match(f[4], '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(f[4] AS DATE) END AS date,
        try_cast(f[5] AS DOUBLE) AS confirmed_cases, try_cast(f[6] AS DOUBLE) AS fatalities
    FROM (
        SELECT line_no, [nullif(regexp_replace(regexp_replace(x, '^,', ''), '^"(.*)"$', '\\1'), '')
            FOR x IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')] AS f
        FROM case_lines, first WHERE line_no > header)
), valid AS (
    SELECT province_state, date, true AS delivered, line_no AS version, confirmed_cases, fatalities FROM parsed
    WHERE country_region = 'US' AND province_state IS NOT NULL AND date IS NOT NULL AND confirmed_cases IS NOT NULL
    UNION ALL
    SELECT province_state, date, false, id, confirmed_cases, fatalities FROM case_reports
    WHERE country_region = 'US' AND province_state IS NOT NULL
)
SELECT province_state, date, confirmed_cases, fatalities, delivered FROM valid
QUALIFY row_number() OVER (PARTITION BY province_state, date ORDER BY delivered DESC, version DESC) = 1
"""

_DAY = ["province_state", "date"]
_COUNTS = ["confirmed_cases", "fatalities"]


def read_delivery(lines: DataFrame, country: str = DEFAULT.country_code) -> tuple[DataFrame, DataFrame]:
    """Part a delivery into counts (with ``line_no``) and the lines that are invalid.

    Rows of other countries are neither.  A row is invalid if it names no country, or
    if it is of ``country`` and lacks its state, day or number of cases.
    """
    parsed = parse_lines(lines, CASE_REPORTS, keep=("line_no", "line"))
    ours = parsed.where(F.col("country_region").isNull() | (F.col("country_region") == country))
    complete = F.col("country_region").isNotNull()
    for column in (*_DAY, "confirmed_cases"):
        complete = complete & F.col(column).isNotNull()
    return ours.where(complete).select("line_no", *_DAY, *_COUNTS), ours.where(~complete).select("line_no", "line")


def newest(rows: DataFrame, version: str) -> DataFrame:
    """The counts of each state and day; of several rows the largest ``version`` counts."""
    return rows.groupBy(*_DAY).agg(F.max_by(F.struct(*_COUNTS), version).alias("_counts")).select(*_DAY, "_counts.*")


def merge_counts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivery's counts for every state and day that it has, the stored ones for
    all others.  ``delivered`` tells which.

    Both tables have one row per state and day.  A delivered day without fatalities
    clears the stored ones.  Merging the result with the same delivery changes nothing.
    """
    new = delivered.select(*_DAY, F.struct(*_COUNTS).alias("_new"))
    old = stored.select(*_DAY, F.struct(*_COUNTS).alias("_old"))
    rows = old.join(new, _DAY, "full").withColumn("_counts", F.coalesce("_new", "_old"))
    return rows.select(*_DAY, "_counts.*", F.col("_new").isNotNull().alias("delivered"))


def merge_delivery(stored: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge delivered lines into ``stored`` and store the result in ``folder``.

    It is written to ``cases.parquet`` and the invalid lines to ``invalid_lines.parquet``,
    replacing earlier copies, so ``stored`` must be read from elsewhere.  Returns the
    merged table as stored.
    """
    counts, invalid = read_delivery(lines)
    merged = table_path(folder, "cases")
    store_all({merged: merge_counts(stored, newest(counts, "line_no")), table_path(folder, "invalid_lines"): invalid})
    return read_table(lines.sparkSession, merged)


def merge_case_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Bring the state counts of the case feed up to date with the delivered lines."""
    stored = filter_country(read_feed(spark, root, "case_reports")).where(F.col("province_state").isNotNull())
    return merge_delivery(newest(stored, "id"), read_case_lines(spark, root), job_folder(spark, "case-merge", root))
