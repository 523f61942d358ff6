"""Daily development of cases: new counts, readable rates, their link with mobility and forecasts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobipanel.functions.rates import per_capita
from mobipanel.operators import features, regression
from mobipanel.operators.two_way import two_way_slopes
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.model import LABEL, CaseModels

# Days from a mobility value to the case rate that it is compared with.
CASE_LAGS = (0, 7, 14, 21)
# Days whose growth a forecast continues.
GROWTH_DAYS = 14

LAGGED_FEATURES = [*features.BASE_FEATURES, "prev_cases", "prev_fatalities"]

RATES_PER_100K = """
WITH religious AS (
    SELECT p.* FROM state_policy p JOIN policy_codes c ON p.religious_restrictions = c.key
), policy AS (
    SELECT r.state, r.current_population, c.current_restrictions
    FROM religious r JOIN policy_codes c ON r.current_restriction = c.key
)
SELECT c.province_state, c.date, c.confirmed_cases, c.fatalities, p.current_population, p.current_restrictions,
    c.confirmed_cases * 100000 / nullif(p.current_population, 0) AS cases_per_100k,
    c.fatalities * 100000 / nullif(p.current_population, 0) AS fatalities_per_100k
FROM (SELECT DISTINCT * FROM case_reports WHERE country_region = 'US') c
JOIN policy p ON c.province_state = p.state
WHERE p.current_population IS NOT NULL
"""

STATE_DAILY_TREND = """
WITH reports AS (
    SELECT province_state, date, arg_max(struct_pack(c := confirmed_cases, f := fatalities), id) AS r
    FROM case_reports WHERE country_region = 'US' AND province_state IS NOT NULL GROUP BY ALL
), days AS (
    SELECT province_state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports GROUP BY province_state
), filled AS (
    SELECT province_state, date,
        last_value(r.c IGNORE NULLS) OVER w AS confirmed_cases, last_value(r.f IGNORE NULLS) OVER w AS fatalities
    FROM days LEFT JOIN reports USING (province_state, date)
    WINDOW w AS (PARTITION BY province_state ORDER BY date)
), changes AS (
    SELECT *, confirmed_cases - lag(confirmed_cases) OVER w AS new_cases, fatalities - lag(fatalities) OVER w AS new_fatalities
    FROM filled WINDOW w AS (PARTITION BY province_state ORDER BY date)
)
SELECT *, avg(new_cases) OVER (PARTITION BY province_state ORDER BY date ROWS 6 PRECEDING) AS avg_new_cases FROM changes
"""

MOBILITY_CASE_CORRELATION = f"""
WITH trend AS ({STATE_DAILY_TREND}), rates AS (
    SELECT province_state AS state, date, avg_new_cases / nullif(current_population, 0) AS rate
    FROM trend JOIN state_policy ON province_state = state
), travel AS (
    SELECT DISTINCT * FROM travel_distance WHERE country_code = 'US' AND state IS NOT NULL AND county IS NULL
), rows AS (
    SELECT state, date, 'm50' AS measure, m50 AS value FROM travel
    UNION ALL SELECT state, date, 'm50_index', m50_index FROM travel
    UNION ALL SELECT location, date, mobility_type, mobility_change
        FROM (SELECT DISTINCT * FROM category_mobility WHERE location IS NOT NULL AND parent_loc = 'United States')
), mobility AS (
    SELECT state, date, measure, avg(value) AS value FROM rows GROUP BY ALL
), pairs AS (
    SELECT measure, lag_days, CASE WHEN rate IS NOT NULL THEN value END AS value, CASE WHEN value IS NOT NULL THEN rate END AS rate
    FROM mobility CROSS JOIN unnest([{", ".join(map(str, CASE_LAGS))}]) AS lags(lag_days)
    LEFT JOIN rates ON rates.state = mobility.state AND rates.date = mobility.date + lag_days
)
SELECT measure, lag_days::INTEGER AS lag_days, count(value) AS pairs,
    CASE WHEN min(value) < max(value) AND min(rate) < max(rate) THEN corr(value, rate) END AS correlation
FROM pairs GROUP BY ALL
"""

GROWTH_FORECAST_REPORT = f"""
WITH reports AS (
    SELECT province_state, date, arg_max(confirmed_cases, id) AS confirmed_cases
    FROM case_reports WHERE country_region = 'US' AND province_state IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT province_state, count(*) AS days, regr_intercept(ln(confirmed_cases), date - DATE '2020-04-22') AS level,
        CASE WHEN min(confirmed_cases) < max(confirmed_cases) THEN regr_slope(ln(confirmed_cases), date - DATE '2020-04-22') ELSE 0 END AS slope
    FROM reports WHERE confirmed_cases > 0 AND date >= DATE '2020-04-22' - {GROWTH_DAYS} AND date < DATE '2020-04-22' GROUP BY ALL
), policy AS (
    SELECT p.state, c.current_restrictions FROM state_policy p
    JOIN policy_codes r ON p.religious_restrictions = r.key JOIN policy_codes c ON p.current_restriction = c.key
), expected AS (
    SELECT r.*, CASE WHEN days > 1 THEN exp(level + slope * (date - DATE '2020-04-22')) END AS expected_cases,
        CASE WHEN days > 1 THEN ln(2) / nullif(slope, 0) END AS doubling_days
    FROM reports r LEFT JOIN lines USING (province_state) WHERE r.confirmed_cases > 0 AND date >= DATE '2020-04-22'
)
SELECT province_state, date, current_restrictions, confirmed_cases, expected_cases, confirmed_cases - expected_cases AS difference, doubling_days
FROM expected LEFT JOIN policy ON province_state = state
"""


def rates_per_100k(spark: SparkSession, root: str) -> DataFrame:
    """Case and fatality rates per 100,000 residents of every policy case row."""
    rows = Analysis.from_root(spark, root).policy_cases
    return rows.select(
        "province_state", "date", "confirmed_cases", "fatalities", "current_population", "current_restrictions",
        per_capita(F.col("confirmed_cases") * 100_000, "current_population").alias("cases_per_100k"),
        per_capita(F.col("fatalities") * 100_000, "current_population").alias("fatalities_per_100k"))


def daily_reports(cases: DataFrame) -> DataFrame:
    """One row per state and day with a report: of several, the one with the largest id (``_report``)."""
    return cases.where(F.col("province_state").isNotNull()).groupBy("province_state", "date").agg(
        F.max_by(F.struct("confirmed_cases", "fatalities"), "id").alias("_report"))


def daily_trend(cases: DataFrame) -> DataFrame:
    """New cases and fatalities per state and calendar day, with a seven-day mean.

    Days without a report keep the last running total.  Of several reports for
    one day the one with the largest id counts; corrections may be negative.
    """
    reports = daily_reports(cases)
    days = reports.groupBy("province_state").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    so_far = Window.partitionBy("province_state").orderBy("date")
    filled = days.join(reports, ["province_state", "date"], "left").select("province_state", "date", *[
        F.last(f"_report.{c}", ignorenulls=True).over(so_far).alias(c) for c in ("confirmed_cases", "fatalities")])
    changes = filled.withColumns({
        "new_cases": F.col("confirmed_cases") - F.lag("confirmed_cases").over(so_far),
        "new_fatalities": F.col("fatalities") - F.lag("fatalities").over(so_far)})
    return changes.withColumn("avg_new_cases", F.avg("new_cases").over(so_far.rowsBetween(-6, 0)))


def state_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The daily trend of each state in the cleaned case feed."""
    return daily_trend(Analysis.from_root(spark, root).cases)


def with_previous_day(observations: DataFrame, cases: DataFrame) -> DataFrame:
    """Add the counts reported for the state's day before (null without a report)."""
    before = cases.groupBy(F.col("province_state").alias("_state"), F.date_add("date", 1).alias("_day")).agg(
        F.max_by(F.struct("confirmed_cases", "fatalities"), "id").alias("_before"))
    joined = observations.join(before, (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_day")), "left")
    return joined.withColumns({"prev_cases": F.col("_before.confirmed_cases"), "prev_fatalities": F.col("_before.fatalities")}).drop("_state", "_day", "_before")


def lagged_case_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecast cases from mobility, restrictions and the day before's counts."""
    models = CaseModels.from_root(spark, root)
    settings = models.settings
    rows = with_previous_day(models.indexed, models.analysis.cases).select("date", LABEL, *LAGGED_FEATURES).dropna(subset=[LABEL, *LAGGED_FEATURES])
    rows = features.time_split(rows, "date", settings.split_date)
    rows = rows.checkpoint(eager=True)
    train = rows.where("split = 'train'")
    intercept, weights = 0.0, [0.0] * len(LAGGED_FEATURES)
    if not train.isEmpty():
        moments = regression.collect_moments(regression.moment_statistics(train, LAGGED_FEATURES, LABEL), len(LAGGED_FEATURES))
        intercept, weights = regression.solve_elastic_net(moments, settings.reg_param, settings.elastic_net_param)
    guess = sum((F.col(f) * float(w) for f, w in zip(LAGGED_FEATURES, weights, strict=True)), F.lit(float(intercept)))
    fit = regression.fit_metrics(rows.withColumn("prediction", guess), LABEL, keys=["split"])
    sizes = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.join(fit, "split")

    def of(name: str, column: str):
        return F.max(F.when(F.col("split") == name, F.col(column)))

    return found.groupBy().agg(
        F.coalesce(of("train", "rows"), F.lit(0)).alias("train_rows"), F.coalesce(of("test", "rows"), F.lit(0)).alias("test_rows"),
        of("train", "rmse").alias("train_rmse"), of("train", "r2").alias("train_r2"),
        of("test", "rmse").alias("test_rmse"), of("test", "r2").alias("test_r2"))


def mobility_measures(distance: DataFrame, community: DataFrame) -> DataFrame:
    """A state's mobility by day: ``state``, ``date``, ``measure`` and ``value``.

    The measures are ``m50``, ``m50_index`` and each mobility type, as means over the
    distinct rows of a state-day.  Measures without a value keep a row without a state.
    """
    travel = distance.distinct().select("state", "date", F.explode(F.create_map(
        F.lit("m50"), "m50", F.lit("m50_index"), F.col("m50_index").cast("double"))).alias("measure", "value"))
    types = community.distinct().select(F.col("location").alias("state"), "date", F.col("mobility_type").alias("measure"), F.col("mobility_change").alias("value"))
    always = distance.sparkSession.createDataFrame([(None, None, m, None) for m in ("m50", "m50_index")], "state STRING, date DATE, measure STRING, value DOUBLE")
    return travel.union(types).union(always).groupBy("state", "date", "measure").agg(F.avg("value").alias("value"))


def with_later_rates(measures: DataFrame, rates: DataFrame, lags: tuple[int, ...] = CASE_LAGS) -> DataFrame:
    """Add the same state's ``rate`` some days later to each mobility value, as ``_rate_<days>``.

    A state's later rates are brought to the day of the mobility value first, side by
    side, so every value meets all lags in one join.
    """
    later = rates.select("state", "rate", F.col("date").alias("_day"), F.explode(F.array(*map(F.lit, lags))).alias("_lag"))
    later = later.groupBy(F.col("state").alias("_state"), F.date_sub("_day", F.col("_lag")).alias("_date")).agg(
        *(F.max(F.when(F.col("_lag") == lag, F.col("rate"))).alias(f"_rate_{lag}") for lag in lags))
    return measures.join(later, (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_date")), "left").drop("_state", "_date")


def lagged_correlation(measures: DataFrame, rates: DataFrame, lags: tuple[int, ...] = CASE_LAGS) -> DataFrame:
    """Pearson's correlation of each measure with the same state's ``rate`` some days later.

    It is null with fewer than two pairs or if a side doesn't vary.
    """
    pairs = with_later_rates(measures, rates, lags)

    def result(lag: int) -> Column:
        rate = F.col(f"_rate_{lag}")
        value = F.when(rate.isNotNull(), F.col("value"))
        rate = F.when(F.col("value").isNotNull(), rate)
        # Rounding may give a constant a tiny spread, so its values decide whether it varies.
        varies = (F.min(value) < F.max(value)) & (F.min(rate) < F.max(rate))
        spread = F.when(varies, F.nullif(F.stddev_pop(value) * F.stddev_pop(rate), F.lit(0.0)))
        found = F.greatest(F.lit(-1.0), F.covar_pop(value, rate) / spread)
        found = F.when(spread.isNotNull(), F.least(F.lit(1.0), found))
        return F.struct(F.lit(lag).alias("lag_days"), F.count(value).alias("pairs"), found.alias("correlation"))

    return pairs.groupBy("measure").agg(F.array(*map(result, lags)).alias("_lags")).select("measure", F.inline("_lags"))


def _mobility_and_rates(analysis: Analysis) -> tuple[DataFrame, DataFrame]:
    """The states' mobility by day and measure, and their new cases per resident."""
    people = analysis.policy.select("state", "current_population")
    rates = daily_trend(analysis.cases).join(people, F.col("province_state") == F.col("state")).select(
        "state", "date", per_capita("avg_new_cases", "current_population").alias("rate"))
    return mobility_measures(analysis.whole_state_distance, analysis.state_community), rates


def mobility_case_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How each mobility measure goes with new cases per resident now and up to three weeks later."""
    return lagged_correlation(*_mobility_and_rates(Analysis.from_root(spark, root)))


def mobility_effect_model(spark: SparkSession, root: str) -> DataFrame:
    """How new cases follow mobility within states: the slope that remains once every state
    and every day has a constant of its own."""
    pairs = with_later_rates(*_mobility_and_rates(Analysis.from_root(spark, root)))
    fits = two_way_slopes(pairs, "measure", "state", "date", "value", {lag: f"_rate_{lag}" for lag in CASE_LAGS})
    return fits.select("measure", F.col("variant").alias("lag_days"), "pairs", "slope", "explained")


def growth_forecast(reports: DataFrame, start: dt.date, fit_days: int = GROWTH_DAYS) -> DataFrame:
    """What each state's cases would be from ``start`` on, had they grown as in the
    ``fit_days`` before.

    ``reports`` has ``province_state``, ``date`` and ``confirmed_cases``, once for each
    state and day.  Growth is a straight line through the logarithms; it takes two days
    with cases to fit one.
    """
    reports = reports.where("confirmed_cases > 0").withColumn("_day", F.date_diff("date", F.lit(start)).cast("double"))
    earlier = reports.where(F.col("_day").between(-fit_days, -1))
    log = F.ln("confirmed_cases")
    # Rounding may give equal counts a tiny slope, so the counts decide whether they grew.
    slope = F.when(F.min("confirmed_cases") == F.max("confirmed_cases"), 0.0).otherwise(F.regr_slope(log, F.col("_day")))
    lines = earlier.groupBy(F.col("province_state").alias("_state")).agg(
        F.when(F.count(F.lit(1)) > 1, slope).alias("_slope"), F.avg(log).alias("_level"), F.avg("_day").alias("_middle"))
    expected = F.exp(F.col("_level") + F.col("_slope") * (F.col("_day") - F.col("_middle")))
    later = reports.where("_day >= 0").join(lines, F.col("province_state") == F.col("_state"), "left")
    return later.select("province_state", "date", "confirmed_cases", expected.alias("expected_cases"), F.when(
        F.col("_slope") != 0, F.lit(math.log(2)) / F.col("_slope")).alias("doubling_days"))


def growth_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Each state's cases in the test period against a forecast from its earlier growth.

    Counts below the forecast (a negative ``difference``) are a sign that distancing works.
    """
    analysis = Analysis.from_root(spark, root)
    reports = daily_reports(analysis.cases).select("province_state", "date", "_report.confirmed_cases")
    levels = analysis.policy_decoded.select("state", "current_restrictions")
    forecast = growth_forecast(reports, analysis.settings.split_date)
    return forecast.join(levels, F.col("province_state") == F.col("state"), "left").select(
        "province_state", "date", "current_restrictions", "confirmed_cases", "expected_cases",
        (F.col("confirmed_cases") - F.col("expected_cases")).alias("difference"), "doubling_days")
