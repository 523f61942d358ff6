"""Data-quality checks and quick profiles of a delivery.

All counts are single aggregates over the feeds; existence checks are
left joins against distinct key sets (semi-join flags), so no row is ever
multiplied by copies on the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.functions.joins import together
from mobipanel.plans.analysis import Analysis
from mobipanel.settings import DEFAULT, Settings
from mobipanel.sources.tables import read_feeds

REPEATED_OBSERVATIONS = """
WITH rows AS (
    SELECT 'case_reports' AS "table", province_state AS state, NULL AS county, NULL AS mobility_type, date, confirmed_cases AS value,
        hash(country_region, confirmed_cases, fatalities) AS variant
    FROM (SELECT DISTINCT * FROM case_reports WHERE country_region = 'US')
    UNION ALL
    SELECT 'category_mobility', CASE WHEN parent_loc = 'United States' THEN location ELSE parent_loc END,
        CASE WHEN parent_loc <> 'United States' THEN location END, mobility_type, date, mobility_change, hash(loc_type, mobility_change)
    FROM category_mobility WHERE location IS NOT NULL AND parent_loc IS NOT NULL
    UNION ALL
    SELECT 'travel_distance', state, county, NULL, date, m50, hash(admin_level, fips, samples, m50, m50_index)
    FROM travel_distance WHERE country_code = 'US' AND state IS NOT NULL
)
SELECT "table", state, county, mobility_type, date, count(*) AS rows, count(DISTINCT variant) AS variants, min(value) AS lowest, max(value) AS highest
FROM rows GROUP BY ALL HAVING count(*) > 1
"""


def _unpivot(df: DataFrame, table: str, reasons: list[str]) -> DataFrame:
    """A one-row frame of per-reason counts -> one row per (table, reason)."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in reasons)
    return df.selectExpr(f"'{table}' AS table", f"stack({len(reasons)}, {pairs}) AS (reason, rows)")


def audit(feeds: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """Rows each cleaning rule removes, per feed and reason, each row counted once.

    cases: 'foreign' (country not exactly the US code, or null), then 'copy'
    (extra copies among the rest); category mobility: 'null_location', then
    'null_parent'; travel distance: 'foreign', then 'null_state'.
    """
    code = F.lit(settings.country_code)
    cases = feeds["case_reports"]
    foreign = cases.agg(F.count_if(~F.coalesce(F.col("country_region") == code, F.lit(False))).alias("foreign"))
    # Only rows that can be copies are shuffled; identical ones collapse before that.
    groups = cases.where(F.col("country_region") == code).groupBy(*cases.columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = groups.agg(F.sum(F.col("_n") - 1).alias("copy"))
    community = feeds["category_mobility"].agg(
        F.count_if(F.col("location").isNull()).alias("null_location"),
        F.count_if(F.col("location").isNotNull() & F.col("parent_loc").isNull()).alias("null_parent"),
    )
    us_code = F.coalesce(F.col("country_code") == code, F.lit(False))
    distance = feeds["travel_distance"].agg(
        F.count_if(~us_code).alias("foreign"),
        F.count_if(us_code & F.col("state").isNull()).alias("null_state"),
    )
    parts = [
        _unpivot(foreign, "case_reports", ["foreign"]),
        _unpivot(copies, "case_reports", ["copy"]),
        _unpivot(community, "category_mobility", ["null_location", "null_parent"]),
        _unpivot(distance, "travel_distance", ["foreign", "null_state"]),
    ]
    return reduce(DataFrame.unionByName, parts).select("table", "reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _flagged(df: DataFrame, keys: DataFrame, on: list[tuple[str, str]], flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: does a row with equal keys exist in ``keys``?"""
    k = keys.select(*[F.col(src).alias(f"_{flag}_{i}") for i, (src, _) in enumerate(on)]).distinct()
    k = k.withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(dst) == F.col(f"_{flag}_{i}") for i, (_, dst) in enumerate(on)])
    joined = df.join(k, cond, "left")
    return joined.drop(*[f"_{flag}_{i}" for i in range(len(on))]).withColumn(flag, F.coalesce(flag, F.lit(False)))


def coverage(analysis: Analysis) -> DataFrame:
    """Whole-state distance rows that lose or lack data on the way into the state panel."""
    d = analysis.whole_state_distance.select("state", "date")
    d = _flagged(d, analysis.state_community, [("location", "state"), ("date", "date")], "has_category")
    case_days = analysis.cases.groupBy(F.col("province_state").alias("_state"), F.col("date").alias("_day")).agg(
        F.bool_or(F.col("fatalities").isNull()).alias("_null_fatalities"))
    d = d.join(case_days, (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_day")), "left")
    # Counted per state first, so that one row per state meets the policy table.
    per_state = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("distance_rows"),
        F.count_if(~F.col("has_category")).alias("no_category"),
        F.count_if(F.col("_day").isNull()).alias("no_case"),
        F.count_if("_null_fatalities").alias("null_fatalities"),
    )
    with_pop = analysis.policy_decoded.where(F.col("current_population").isNotNull())
    per_state = _flagged(per_state, with_pop, [("state", "state")], "has_policy")
    per_state = per_state.withColumn("no_policy", F.when(F.col("has_policy"), 0).otherwise(F.col("distance_rows")))
    counts = ["distance_rows", "no_category", "no_case", "null_fatalities", "no_policy"]
    return per_state.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def unmatched_counties(analysis: Analysis) -> DataFrame:
    """Per state, county distance rows without a category row for the same county-day.

    Counted per county first and then per state, so the distinct-county count
    is a plain sum over small per-county rows instead of a distinct aggregate.
    """
    d = analysis.distance.where(F.col("county").isNotNull()).select("state", "county", "date")
    d = _flagged(d, analysis.community,
                 [("parent_loc", "state"), ("location", "county"), ("date", "date")], "matched")
    per_county = d.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~F.col("matched")).alias("_unmatched"),
    )
    return per_county.groupBy("state").agg(
        F.sum("_rows").alias("county_rows"),
        F.sum("_unmatched").alias("unmatched_rows"),
        F.count_if(F.col("_unmatched") > 0).alias("unmatched_counties"),
    )


def m50_quartiles(analysis: Analysis) -> DataFrame:
    """Approximate quartiles of county travel distance per state.

    ``percentile_approx`` merges per-task summaries, so a hot state costs no
    more than its share of tasks; each returned value is an actual m50 value
    whose rank is within n/accuracy of the exact rank.
    """
    rows = analysis.distance.where(F.col("county").isNotNull() & F.col("m50").isNotNull())
    q = F.percentile_approx("m50", [0.25, 0.5, 0.75], analysis.settings.quantile_accuracy)
    out = rows.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("state", "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def county_counts(analysis: Analysis) -> DataFrame:
    """Approximate distinct counties reporting mobility per state and category.

    Uses mergeable HLL sketches; while a group holds only a few hundred names
    the sketch stores them exactly, so small counts are exact.
    """
    rows = analysis.community.where(F.col("parent_loc") != analysis.settings.nation)
    sketch = F.hll_sketch_agg("location", analysis.settings.distinct_sketch_lg_k)
    out = rows.groupBy(F.col("parent_loc").alias("state"), "mobility_type").agg(sketch.alias("_sketch"))
    return out.select("state", "mobility_type", F.hll_sketch_estimate("_sketch").alias("counties"))


def repeated(
    df: DataFrame, observation: dict[str, Column], value: str, ignored: tuple[str, ...] = (), place: tuple[str, ...] = (),
) -> DataFrame:
    """Observations with more than one row: their ``rows``, how many ``variants`` of them
    differ (``ignored`` columns aside), and the range of ``value``.

    Rows are shuffled once, by the observation's columns in ``place`` (all by default);
    then equal rows are counted, and after that the variants of each observation.
    """
    others = [c for c in df.columns if c not in ignored and c not in observation]
    rows = together(df.select(*(column.alias(name) for name, column in observation.items()), *others), list(place or observation))
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    found = variants.groupBy(*observation).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("variants"), F.min(value).alias("lowest"), F.max(value).alias("highest"))
    return found.where("rows > 1")


# ---- queries --------------------------------------------------------------------------------------
def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed per feed and cleaning rule."""
    return audit(read_feeds(spark, root))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whole-state distance rows without category, case, fatalities or policy."""
    return coverage(Analysis.from_root(spark, root))


def unmatched_county_days(spark: SparkSession, root: str) -> DataFrame:
    """Per state, county distance rows that find no category mobility row."""
    return unmatched_counties(Analysis.from_root(spark, root))


def approx_m50_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of county travel distance per state."""
    return m50_quartiles(Analysis.from_root(spark, root))


def approx_county_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counties reporting mobility per state and category."""
    return county_counts(Analysis.from_root(spark, root))


def repeated_observations(spark: SparkSession, root: str) -> DataFrame:
    """Places and days that keep several rows after cleaning, for each of the three daily feeds."""
    analysis = Analysis.from_root(spark, root)
    none = F.lit(None).cast("string")
    is_state = F.col("parent_loc") == analysis.settings.nation
    located = {"state": F.when(is_state, F.col("location")).otherwise(F.col("parent_loc")), "county": F.when(~is_state, F.col("location"))}
    place = ("state", "county")
    parts = {
        "case_reports": repeated(analysis.cases, {"state": F.col("province_state"), "date": F.col("date")}, "confirmed_cases", ("id", "province_state")),
        "category_mobility": repeated(
            analysis.community, {**located, "mobility_type": F.col("mobility_type"), "date": F.col("date")}, "mobility_change", ("location", "parent_loc"), place),
        "travel_distance": repeated(analysis.distance, {c: F.col(c) for c in ("state", "county", "date")}, "m50", (), place),
    }
    columns = ("state", "county", "mobility_type", "date", "rows", "variants", "lowest", "highest")
    return reduce(DataFrame.unionByName, (
        part.select(F.lit(table).alias("table"), *(F.col(c) if c in part.columns else none.alias(c) for c in columns)) for table, part in parts.items()))
