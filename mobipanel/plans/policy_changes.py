"""What happened under each policy, going by the day on which it came into force.

The panels give every day the state's last policy.  These reports follow the
history of changes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.functions.joins import bounded_broadcast
from mobipanel.functions.rates import per_capita
from mobipanel.operators.history import in_force, periods
from mobipanel.plans.analysis import Analysis
from mobipanel.plans.trends import STATE_DAILY_TREND, daily_trend
from mobipanel.sources.tables import read_report_table

# Days before and after a change that are compared.
EFFECT_DAYS = 14

_HISTORY_SQL = f"""
WITH trend AS ({STATE_DAILY_TREND}), travel AS (
    SELECT DISTINCT * FROM travel_distance WHERE country_code = 'US' AND state IS NOT NULL AND county IS NULL
), dated AS (
    SELECT state, start_date, arg_max(current_restriction, change_id) AS code
    FROM policy_history WHERE start_date IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT d.state, d.start_date, c.current_restrictions AS label,
        lead(d.start_date) OVER w AS until, lag(c.current_restrictions) OVER w AS label_before
    FROM dated d LEFT JOIN policy_codes c ON c.key = d.code
    WINDOW w AS (PARTITION BY d.state ORDER BY d.start_date)
)"""

POLICY_IN_FORCE_REPORT = f"""{_HISTORY_SQL}, days AS (
    SELECT province_state AS state, date, 1 AS trend_day, new_cases / nullif(current_population, 0) AS density, 0 AS travel_row, NULL AS m50_index
    FROM trend LEFT JOIN state_policy ON province_state = state
    UNION ALL SELECT state, date, 0, NULL, 1, m50_index FROM travel
)
SELECT c.label AS current_restrictions, sum(trend_day)::BIGINT AS state_days, avg(density) AS avg_new_cases_density,
    sum(travel_row)::BIGINT AS distance_rows, avg(m50_index) AS avg_m50_index
FROM days d LEFT JOIN changes c ON c.state = d.state AND d.date >= c.start_date AND (c.until IS NULL OR d.date < c.until)
GROUP BY c.label
"""

POLICY_CHANGE_EFFECT = f"""{_HISTORY_SQL}
SELECT state, start_date, label_before AS restriction_before, label AS restriction_after,
    (SELECT avg(new_cases) FROM trend t WHERE t.province_state = c.state AND t.date >= c.start_date - {EFFECT_DAYS} AND t.date < c.start_date) AS new_cases_before,
    (SELECT avg(new_cases) FROM trend t WHERE t.province_state = c.state AND t.date >= c.start_date AND t.date < c.start_date + {EFFECT_DAYS}) AS new_cases_after,
    (SELECT avg(m50_index) FROM travel t WHERE t.state = c.state AND t.date >= c.start_date - {EFFECT_DAYS} AND t.date < c.start_date) AS m50_index_before,
    (SELECT avg(m50_index) FROM travel t WHERE t.state = c.state AND t.date >= c.start_date AND t.date < c.start_date + {EFFECT_DAYS}) AS m50_index_after
FROM changes c
"""


def restriction_periods(history: DataFrame, codes: DataFrame) -> DataFrame:
    """When each state's restriction levels were in force: ``state``, ``start_date``,
    ``until``, ``label`` and ``label_before``.  Unknown codes have a null label."""
    labels = codes.select("key", F.col("current_restrictions").alias("label"))
    changes = periods(history, "state", "start_date", "change_id", ["current_restriction"])
    before = labels.withColumnsRenamed({"key": "_key_before", "label": "label_before"})
    named = changes.join(labels, F.col("current_restriction") == F.col("key"), "left").join(
        before, F.col("previous.current_restriction") == F.col("_key_before"), "left")
    return named.select("state", "start_date", "until", "label", "label_before")


def _restrictions(analysis: Analysis, root: str) -> DataFrame:
    return restriction_periods(read_report_table(analysis.spark, root, "policy_history"), analysis.codes)


def policy_in_force_report(spark: SparkSession, root: str) -> DataFrame:
    """New cases and travel under the restriction level in force on each day.

    One row per level.  Days before a state's first change, and changes with an
    unknown code, count under a null level.  Announced changes of later days have no
    effect.
    """
    analysis = Analysis.from_root(spark, root)
    people = analysis.policy.select(F.col("state").alias("_state"), "current_population")
    trend = daily_trend(analysis.cases).join(people, F.col("province_state") == F.col("_state"), "left").select(
        F.col("province_state").alias("state"), "date", F.lit(1).alias("_trend"), per_capita("new_cases", "current_population").alias("_density"))
    travel = analysis.whole_state_distance.distinct().select("state", "date", F.lit(1).alias("_travel"), "m50_index")
    changes = bounded_broadcast(_restrictions(analysis, root), analysis.settings.broadcast_max_rows)
    # Both feeds are matched to the history in one join.
    days = in_force(trend.unionByName(travel, allowMissingColumns=True), changes, "state", "date", "start_date", ["label"])
    return days.groupBy(F.col("label").alias("current_restrictions")).agg(
        F.count("_trend").alias("state_days"), F.avg("_density").alias("avg_new_cases_density"),
        F.count("_travel").alias("distance_rows"), F.avg("m50_index").alias("avg_m50_index"))


def around(changes: DataFrame, facts: DataFrame, measures: list[str], days: int) -> DataFrame:
    """Add the mean of each measure in the ``days`` before and from ``start_date`` on.

    ``facts`` has ``state``, ``date`` and the measures.  It is first reduced to sums per
    state and day; each change then looks up its days by equality, so changes that
    follow each other closely may use the same days.
    """
    sums = [f(m).alias(f"_{name}_{m}") for m in measures for name, f in (("sum", F.sum), ("count", F.count))]
    daily = facts.groupBy(F.col("state").alias("_state"), F.col("date").alias("_date")).agg(*sums)
    wanted = changes.withColumn("_offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
    found = wanted.join(daily, (F.col("state") == F.col("_state")) & (F.date_add("start_date", F.col("_offset")) == F.col("_date")), "left")

    def mean(measure: str, side: Column) -> Column:
        total, count = (F.sum(F.when(side, F.col(f"_{name}_{measure}"))) for name in ("sum", "count"))
        return F.when(count > 0, total / count)

    sides = {"before": F.col("_offset") < 0, "after": F.col("_offset") >= 0}
    return found.groupBy(*changes.columns).agg(*(mean(m, side).alias(f"{m}_{name}") for m in measures for name, side in sides.items()))


def policy_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """New cases and travel in the two weeks before and after each policy change."""
    analysis = Analysis.from_root(spark, root)
    changes = _restrictions(analysis, root).select(
        "state", "start_date", F.col("label_before").alias("restriction_before"), F.col("label").alias("restriction_after"))
    trend = daily_trend(analysis.cases).select(F.col("province_state").alias("state"), "date", "new_cases")
    travel = analysis.whole_state_distance.distinct().select("state", "date", "m50_index")
    return around(changes, trend.unionByName(travel, allowMissingColumns=True), ["new_cases", "m50_index"], EFFECT_DAYS)
