"""Reports on travel distances: an index rebuilt from each place's own normal, and the
day on which a county's travel shifted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.functions.joins import together
from mobipanel.functions.predicates import require_not_null
from mobipanel.functions.rates import per_capita
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.policy_changes import restriction_periods
from mobipanel.sources.tables import read_report_table

# The days that count as normal, both included.
NORMAL_DAYS = (dt.date(2020, 2, 17), dt.date(2020, 3, 7))
# The restriction level under which people have to stay at home.
STAY_AT_HOME = "Stay at home"
# Splits and values that differ by less than this share are equal up to rounding.
_ROUNDING = 1e-9

TRAVEL_INDEX_REBUILD = f"""
WITH travel AS (
    SELECT * FROM travel_distance WHERE country_code = 'US' AND state IS NOT NULL
), normal AS (
    SELECT state, county, median(m50) AS normal_m50
    FROM (SELECT DISTINCT state, county, date, m50 FROM travel
          WHERE m50 IS NOT NULL AND date BETWEEN DATE '{NORMAL_DAYS[0]}' AND DATE '{NORMAL_DAYS[1]}')
    GROUP BY state, county
)
SELECT t.*, n.normal_m50, 100 * t.m50 / nullif(n.normal_m50, 0) AS rebuilt_index
FROM travel t LEFT JOIN normal n ON t.state = n.state AND t.county IS NOT DISTINCT FROM n.county
"""

TRAVEL_BREAK_DATES = f"""
WITH daily AS (
    SELECT state, county, date, avg(m50) AS value
    FROM (SELECT DISTINCT * FROM travel_distance
          WHERE country_code = 'US' AND state IS NOT NULL AND county IS NOT NULL AND m50 IS NOT NULL)
    GROUP BY ALL
), splits AS (
    SELECT b.state, b.county, b.date, avg(d.value) FILTER (d.date < b.date) AS m50_before, avg(d.value) FILTER (d.date >= b.date) AS m50_after,
        var_pop(d.value) FILTER (d.date < b.date) * count(*) FILTER (d.date < b.date)
            + var_pop(d.value) FILTER (d.date >= b.date) * count(*) FILTER (d.date >= b.date) AS apart,
        var_pop(d.value) * count(*) AS total
    FROM daily b JOIN daily d USING (state, county)
    GROUP BY b.state, b.county, b.date
), best AS (
    SELECT state, county, min(apart) AS least FROM splits GROUP BY ALL
), breaks AS (
    SELECT state, county, arg_min(struct_pack(d := date, b := m50_before, a := m50_after), date) AS s
    FROM splits JOIN best USING (state, county) WHERE apart <= least + {_ROUNDING} * total GROUP BY ALL
), counties AS (
    SELECT state, county, count(*) AS days, max(value) - min(value) > {_ROUNDING} * max(abs(value)) AS varies FROM daily GROUP BY ALL
), orders AS (
    SELECT state, min(start_date) AS order_date
    FROM (SELECT state, start_date, arg_max(current_restriction, change_id) AS code
          FROM policy_history WHERE start_date IS NOT NULL GROUP BY ALL)
    JOIN policy_codes ON key = code WHERE lower(current_restrictions) = lower('{STAY_AT_HOME}') GROUP BY state
)
SELECT state, county, days, CASE WHEN varies THEN s.d END AS break_date, CASE WHEN varies THEN s.b END AS m50_before,
    CASE WHEN varies THEN s.a END AS m50_after, order_date, (CASE WHEN varies THEN s.d END - order_date)::INTEGER AS days_after_order
FROM counties LEFT JOIN breaks USING (state, county) LEFT JOIN orders USING (state)
"""


def with_own_index(distance: DataFrame, normal_days: tuple[dt.date, dt.date] = NORMAL_DAYS) -> DataFrame:
    """Add each place's median distance on normal days and every row's percentage of it.

    A place is a state and county; a null county is the whole state.  Copies of a
    distance on one day count once.  Places without normal days get nulls.
    """
    usual = distance.where(F.col("date").between(*normal_days) & F.col("m50").isNotNull()).select("state", "county", "date", "m50").distinct()
    usual = usual.groupBy(F.col("state").alias("_state"), F.col("county").alias("_county")).agg(F.median("m50").alias("normal_m50"))
    same = (F.col("state") == F.col("_state")) & F.col("county").eqNullSafe(F.col("_county"))
    return distance.join(usual, same, "left").drop("_state", "_county").withColumn("rebuilt_index", per_capita(F.col("m50") * 100, "normal_m50"))


def travel_index_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned distance feed with an index that doesn't rely on the delivered one."""
    return with_own_index(Analysis.from_root(spark, root).distance)


def level_shifts(daily: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """Where each key's series splits best into an earlier and a later level.

    ``daily`` has one row per key and day.  The result has one row per key with its
    number of ``days``, the first day of the later part (``break_date``) and both
    parts' means (``before``, ``after``), null for a series that doesn't vary.

    The squared deviations within the parts are smallest where the parts' means differ
    most, weighted by the parts' sizes.  Running sums of the deviations from the mean
    of the series give that for every split at once.
    """
    series = Window.partitionBy(*keys)
    earlier = series.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    rows = daily.select(
        *keys, day, value, F.count(F.lit(1)).over(series).alias("_days"), F.avg(value).over(series).alias("_mean"),
        (F.max(value).over(series) - F.min(value).over(series) > _ROUNDING * F.max(F.abs(value)).over(series)).alias("_varies"))
    rows = rows.withColumns({"_before": F.count(F.lit(1)).over(earlier), "_sum": F.sum(F.col(value) - F.col("_mean")).over(earlier)})
    # The first day has no part before it; a series that doesn't vary has no break.
    rows = rows.withColumn("_gain", F.when(
        F.col("_varies") & (F.col("_before") > 0), F.col("_sum") * F.col("_sum") * F.col("_days") / (F.col("_before") * (F.col("_days") - F.col("_before")))))
    best = F.col("_gain") >= F.max("_gain").over(series) - _ROUNDING * F.sum((F.col(value) - F.col("_mean")) ** 2).over(series)
    split = F.struct(
        F.col(day).alias("break_date"), (F.col("_mean") + F.col("_sum") / F.col("_before")).alias("before"),
        (F.col("_mean") - F.col("_sum") / (F.col("_days") - F.col("_before"))).alias("after"))
    found = rows.withColumn("_split", F.when(best, split))
    return found.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.min("_split").alias("_split")).select(*keys, "days", "_split.*")


def travel_break_dates(spark: SparkSession, root: str) -> DataFrame:
    """When each county's travel shifted to a new level, against its state's first order to stay at home."""
    analysis = Analysis.from_root(spark, root)
    rows = together(require_not_null(analysis.distance, ["county", "m50"]), ["state", "county"]).distinct()
    daily = rows.groupBy("state", "county", "date").agg(F.avg("m50").alias("m50"))
    shifts = level_shifts(daily, ["state", "county"], "date", "m50")
    levels = restriction_periods(read_report_table(spark, root, "policy_history"), analysis.codes)
    orders = levels.where(F.lower("label") == STAY_AT_HOME.lower()).groupBy(F.col("state").alias("_state")).agg(F.min("start_date").alias("order_date"))
    return shifts.join(orders, F.col("state") == F.col("_state"), "left").select(
        "state", "county", "days", "break_date", F.col("before").alias("m50_before"), F.col("after").alias("m50_after"),
        "order_date", F.date_diff("break_date", "order_date").alias("days_after_order"))
