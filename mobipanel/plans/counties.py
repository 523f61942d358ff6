"""Reports on counties: names that the feeds spell differently, outliers, rates from the
counties' own counts, and how these add up to the states' counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.functions.joins import together
from mobipanel.functions.names import caseless_key
from mobipanel.functions.predicates import after, require_not_null
from mobipanel.functions.rates import with_rates
from mobipanel.operators.ranking import rank_within
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.trends import STATE_DAILY_TREND, daily_trend
from mobipanel.settings import DEFAULT
from mobipanel.sources.tables import read_report_table

# A county is an outlier this many interquartile ranges beyond the quartiles.
OUTLIER_RANGES = 3

DISTANCE_OUTLIERS = f"""
WITH counties AS (
    SELECT state, county, count(DISTINCT date) AS days, median(m50_index)::DOUBLE AS typical_index
    FROM (SELECT DISTINCT * FROM travel_distance
          WHERE country_code = 'US' AND state IS NOT NULL AND county IS NOT NULL AND m50_index IS NOT NULL)
    GROUP BY state, county
), quartiles AS (
    SELECT quantile_cont(typical_index, 0.25) AS q1, quantile_cont(typical_index, 0.75) AS q3 FROM counties
), bounds AS (
    SELECT q1 - {OUTLIER_RANGES} * (q3 - q1) AS lower_bound, q3 + {OUTLIER_RANGES} * (q3 - q1) AS upper_bound FROM quartiles
)
SELECT * FROM counties, bounds WHERE typical_index < lower_bound OR typical_index > upper_bound
"""

COUNTY_RATE_REPORT = """
WITH latest AS (
    SELECT * FROM county_case_reports WHERE date > DATE '2020-04-27'
    QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY date DESC, sent_on DESC, confirmed_cases DESC, fatalities DESC NULLS LAST) = 1
), rates AS (
    SELECT p.county_id, p.state, p.county, l.date, l.confirmed_cases, l.fatalities,
        l.confirmed_cases / nullif(p.population, 0) AS cases_density, l.fatalities / nullif(p.population, 0) AS fatality_density
    FROM latest l JOIN county_population p USING (county_id)
)
SELECT *, CASE WHEN cases_density IS NOT NULL THEN rank() OVER (PARTITION BY state ORDER BY cases_density NULLS LAST) END AS rank_in_state
FROM rates
"""

COUNTY_COUNT_RECONCILIATION = f"""
WITH trend AS ({STATE_DAILY_TREND}), reports AS (
    SELECT * FROM county_case_reports
    QUALIFY row_number() OVER (PARTITION BY county_id, date ORDER BY sent_on DESC, confirmed_cases DESC, fatalities DESC NULLS LAST) = 1
), known AS (
    SELECT t.province_state, t.date, r.county_id,
        arg_max(r.confirmed_cases, r.date) FILTER (r.confirmed_cases IS NOT NULL) AS cases,
        arg_max(r.fatalities, r.date) FILTER (r.fatalities IS NOT NULL) AS deaths
    FROM trend t JOIN county_population p ON p.state = t.province_state JOIN reports r ON r.county_id = p.county_id AND r.date <= t.date
    GROUP BY ALL
), sums AS (
    SELECT province_state, date, count(cases) AS counties, sum(cases) AS county_cases, sum(deaths) AS county_fatalities FROM known GROUP BY ALL
)
SELECT t.province_state, t.date, t.confirmed_cases, t.fatalities, coalesce(s.counties, 0) AS counties, s.county_cases, s.county_fatalities,
    t.confirmed_cases - s.county_cases AS missing_cases, t.fatalities - s.county_fatalities AS missing_fatalities
FROM trend t LEFT JOIN sums s USING (province_state, date)
"""


def match_names(places: DataFrame, others: DataFrame) -> DataFrame:
    """Places (``state``, ``county``) that ``others`` (``parent_loc``, ``location``)
    doesn't name in exactly the same way, each with the places there that have
    another spelling of its name, or nulls without any.

    Both tables have distinct rows; further columns of ``places`` are kept.
    """
    exact = (F.col("state") == F.col("parent_loc")) & (F.col("county") == F.col("location"))
    unmatched = places.join(others, exact, "left_anti").withColumns({"_state": caseless_key("state"), "_county": caseless_key("county")})
    keyed = others.withColumns({"_parent": caseless_key("parent_loc"), "_location": caseless_key("location")})
    alike = (F.col("_state") == F.col("_parent")) & (F.col("_county") == F.col("_location"))
    return unmatched.join(keyed, alike, "left").drop("_state", "_county", "_parent", "_location")


def county_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Counties of the distance feed that the mobility feed spells differently or lacks.

    ``distance_rows`` tells how many rows of the distance feed hang on the name.
    """
    analysis = Analysis.from_root(spark, root)
    places = analysis.distance.where(F.col("county").isNotNull()).groupBy("state", "county").agg(F.count(F.lit(1)).alias("distance_rows"))
    others = analysis.community.select("parent_loc", "location").distinct()
    return match_names(places, others).select("state", "county", "parent_loc", "location", "distance_rows")


def outliers(typical: DataFrame, value: str, ranges: float = OUTLIER_RANGES) -> DataFrame:
    """Rows whose ``value`` lies more than ``ranges`` interquartile ranges outside the
    quartiles of all rows, with both bounds.

    The quartiles are exact.  Spark finds them from the number of rows for each
    distinct value, so rows are counted where they are.
    """
    quartiles = typical.select(F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)))).scalar()
    reach = (quartiles[1] - quartiles[0]) * ranges
    bounded = typical.withColumns({"lower_bound": quartiles[0] - reach, "upper_bound": quartiles[1] + reach})
    return bounded.where((F.col(value) < F.col("lower_bound")) | (F.col(value) > F.col("upper_bound")))


def distance_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Counties whose median travel index lies far outside those of all others."""
    rows = require_not_null(Analysis.from_root(spark, root).distance, ["county", "m50_index"])
    rows = together(rows, ["state", "county"]).distinct()
    typical = rows.groupBy("state", "county").agg(F.count_distinct("date").alias("days"), F.median("m50_index").alias("typical_index"))
    return outliers(typical, "typical_index")


def county_rate_report(spark: SparkSession, root: str) -> DataFrame:
    """Final-day case and fatality rates of each county, ranked within its state.

    Of a county's reports the latest day counts, and of several for it the one sent
    last; equal ones go by the higher counts.  Counties without a population row are left out.
    """
    reports = after(read_report_table(spark, root, "county_case_reports"), "date", DEFAULT.snapshot_after)
    latest = reports.groupBy("county_id").agg(F.max(F.struct("date", "sent_on", "confirmed_cases", "fatalities")).alias("_latest"))
    counties = read_report_table(spark, root, "county_population").join(latest, "county_id")
    rates = with_rates(
        counties.select("county_id", "state", "county", "population", "_latest.date", "_latest.confirmed_cases", "_latest.fatalities"),
        {"cases_density": "confirmed_cases", "fatality_density": "fatalities"}, "population").drop("population")
    return rank_within(rates, "state", "cases_density", "rank_in_state")


def running_sums(reports: DataFrame, member: str, group: str, day: str, measures: list[str]) -> DataFrame:
    """What each day adds to the sum of the members' latest values, per ``group`` and ``day``.

    ``reports`` has one row per member and day with running totals; a null keeps the
    member's last value.  Only changes are passed on, so members aren't repeated for
    every day.  ``_new_<measure>`` counts members with their first value.
    """
    before = Window.partitionBy(member).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    last = {m: F.last(m, ignorenulls=True).over(before) for m in measures}
    changes = reports.select(group, day, *measures, *(last[m].alias(f"_last_{m}") for m in measures))
    added = [F.sum(F.col(m) - F.coalesce(f"_last_{m}", F.lit(0.0))).alias(f"_added_{m}") for m in measures]
    first = [F.count_if(F.col(m).isNotNull() & F.col(f"_last_{m}").isNull()).alias(f"_new_{m}") for m in measures]
    return changes.groupBy(group, day).agg(*added, *first)


def reconcile(trend: DataFrame, reports: DataFrame, counties: DataFrame) -> DataFrame:
    """Each state's running totals beside the sum of its counties' on the same day.

    Of a county's reports for one day the one sent last counts, and of equal ones the
    higher counts.  Reports of unknown counties are left out, so what no county claims
    is missing from the sum.

    The reports are first shuffled by county: finding the latest sorts them, and a task
    would sort all it reads of a well compressed file.
    """
    measures = ["confirmed_cases", "fatalities"]
    latest = together(reports, ["county_id"], rows_per_task=2_000_000).groupBy("county_id", "date").agg(F.max(F.struct("sent_on", *measures)).alias("_latest"))
    placed = latest.join(counties.select("county_id", "state"), "county_id").select("county_id", "state", "date", *(f"_latest.{m}" for m in measures))
    changes = running_sums(placed, "county_id", "state", "date", measures).withColumnRenamed("state", "province_state")
    days = trend.select("province_state", "date", *measures, F.lit(True).alias("_listed")).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("province_state").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = {m: F.coalesce(F.sum(f"_new_{m}").over(so_far), F.lit(0)) for m in measures}
    sums = {m: F.when(known[m] > 0, F.sum(f"_added_{m}").over(so_far)) for m in measures}
    return days.select(
        "province_state", "date", *measures, "_listed", known["confirmed_cases"].alias("counties"),
        sums["confirmed_cases"].alias("county_cases"), sums["fatalities"].alias("county_fatalities"),
    ).where("_listed").drop("_listed").withColumns({
        "missing_cases": F.col("confirmed_cases") - F.col("county_cases"), "missing_fatalities": F.col("fatalities") - F.col("county_fatalities")})


def county_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How many of each state's cases and deaths its counties don't record, day by day."""
    trend = daily_trend(Analysis.from_root(spark, root).cases)
    return reconcile(trend, read_report_table(spark, root, "county_case_reports"), read_report_table(spark, root, "county_population"))
