"""Joins that build the decoded policy and the daily state and county panels.

All joins are equi-joins with plain equality, so null keys never match.
Copies on either side multiply rows: with ``k`` case rows for one state-day
a mobility row appears up to ``k**2`` times in a panel.

The policy and code tables are one row per state and per code, and the
case-side panel table one row per case row; callers broadcast them when a
row count of the feed that bounds them is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOBILITY_COLUMNS = ["mobility_type", "mobility_change", "m50", "m50_index"]

POLICY_COLUMNS = [
    "restriction_end_date_of_april28",
    "current_population",
    "religious_restrictions",
    "current_restrictions",
]


def decode_religious(policy: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the religious-gathering label to each state's policy.

    States whose code is null or not in the dictionary drop out.
    """
    labels = codes.select(
        F.col("key").alias("_religious_key"),
        F.col("religious_restrictions").alias("religious_rest"),
    )
    joined = policy.join(labels, F.col("religious_restrictions") == F.col("_religious_key"), "inner")
    return joined.select(
        "state",
        "religious_restrictions",
        "religious_rest",
        "stay_at_home_end_date_as_of_april_28",
        "current_population",
        "current_restriction",
    )


def decode_current(partial: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the current-restriction label and drop both codes."""
    labels = codes.select(
        F.col("key").alias("_current_key"),
        F.col("current_restrictions"),
    )
    joined = partial.join(labels, F.col("current_restriction") == F.col("_current_key"), "inner")
    return joined.select(
        "state",
        "religious_rest",
        "stay_at_home_end_date_as_of_april_28",
        "current_population",
        "current_restrictions",
    )


def project_policy(decoded: DataFrame) -> DataFrame:
    """The decoded policy under the panel's column names."""
    return decoded.select(
        "state",
        F.col("stay_at_home_end_date_as_of_april_28").alias("restriction_end_date_of_april28"),
        "current_population",
        F.col("religious_rest").alias("religious_restrictions"),
        "current_restrictions",
    )


def state_mobility(whole_state_distance: DataFrame, state_community: DataFrame) -> DataFrame:
    """Each whole-state distance row with that state's category rows of the day.

    A left join keeps distance rows with no category (null type and change).
    """
    c = state_community.select(
        F.col("location").alias("_location"),
        F.col("date").alias("_date"),
        "mobility_type",
        "mobility_change",
    )
    d = whole_state_distance.select("state", "date", "m50", "m50_index")
    cond = (F.col("state") == F.col("_location")) & (F.col("date") == F.col("_date"))
    joined = d.join(c, cond, "left")
    return joined.select("state", "date", "mobility_type", "mobility_change", "m50", "m50_index")


def _around_measures(rows: DataFrame) -> tuple[list[str], list[str]]:
    """The columns of ``rows`` that aren't mobility measures, and those that are."""
    return ([c for c in rows.columns if c not in MOBILITY_COLUMNS], [c for c in MOBILITY_COLUMNS if c in rows.columns])


def county_mobility(distance: DataFrame, community: DataFrame, attached: Sequence[str] = ()) -> DataFrame:
    """County distance rows paired with the same county's category rows of the day.

    ``attached`` names further columns of the distance rows to keep.

    Counties are identified by (state, county name); same-named counties of
    different states stay apart.  A county-day must be in both feeds.

    Both feeds grow with the data, so neither is marked for broadcast: Spark picks
    the join from their sizes, and shuffles them beyond its limit for broadcasts.
    They meet by county and month, and days are compared within it: one hot state
    spreads over many partitions, while a county's rows of a month stay together, so
    that they compress well and are summed up before a later shuffle.  A hot
    county-month is split by adaptive skew handling.
    """
    c = community.select(
        F.col("parent_loc").alias("_parent"),
        F.col("location").alias("_location"),
        F.col("date").alias("_date"),
        "mobility_type",
        "mobility_change",
    )
    d = distance.select("state", "county", "date", *attached, "m50", "m50_index")
    cond = (
        (F.col("state") == F.col("_parent"))
        & (F.col("county") == F.col("_location"))
        & (F.trunc("date", "month") == F.trunc("_date", "month"))
        # As a difference, Spark doesn't take the day for one more key to shuffle by.
        & (F.date_diff("date", "_date") == 0)
    )
    joined = c.join(d, cond, "inner")
    return joined.select("state", "county", "date", *attached, *MOBILITY_COLUMNS)


def policy_cases(cases: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each state's decoded policy on all of its case rows.

    Only policies with a recorded population take part (zero is kept).  The
    end date is not compared with the report date: one policy per state.
    """
    p = decoded.where(F.col("current_population").isNotNull()).withColumnRenamed("state", "_policy_state")
    joined = cases.join(p, F.col("province_state") == F.col("_policy_state"), "inner")
    return joined.select(
        "province_state",
        "date",
        "confirmed_cases",
        "fatalities",
        "religious_rest",
        "stay_at_home_end_date_as_of_april_28",
        "current_population",
        "current_restrictions",
    )


def attach_cases(mobility: DataFrame, cases: DataFrame, prefix: str = "") -> DataFrame:
    """Add the state's cumulative counts of the day to each mobility row.

    Rows without a case report keep null counts.  ``prefix`` names the
    counts, e.g. ``statewide_`` on county rows, where they are state totals.
    """
    k = cases.select(
        F.col("province_state").alias("_state"),
        F.col("date").alias("_date"),
        F.col("confirmed_cases").alias(f"{prefix}confirmed_cases"),
        F.col("fatalities").alias(f"{prefix}fatalities"),
    )
    cond = (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_date"))
    joined = mobility.join(k, cond, "left")
    keys, measures = _around_measures(mobility)
    return joined.select(*keys, f"{prefix}confirmed_cases", f"{prefix}fatalities", *measures)


def panel_from_cases(with_cases: DataFrame, policy_case_rows: DataFrame, prefix: str = "") -> DataFrame:
    """The literal panel join: counts matched to policy case rows on state,
    date and fatalities, with plain equality (null fatalities never match)."""
    b = policy_case_rows.select(
        F.col("province_state").alias("_state"),
        F.col("date").alias("_date"),
        F.col("fatalities").alias("_fatalities"),
        F.col("stay_at_home_end_date_as_of_april_28").alias("restriction_end_date_of_april28"),
        "current_population",
        F.col("religious_rest").alias("religious_restrictions"),
        "current_restrictions",
    )
    a = with_cases
    cond = (
        (F.col("state") == F.col("_state"))
        & (F.col("date") == F.col("_date"))
        & (F.col(f"{prefix}fatalities") == F.col("_fatalities"))
    )
    joined = a.join(b, cond, "inner")
    keys = [c for c in a.columns if c not in MOBILITY_COLUMNS]
    return joined.select(*keys, *POLICY_COLUMNS, *MOBILITY_COLUMNS)


def state_day_policy(cases: DataFrame, decoded: DataFrame, prefix: str = "") -> DataFrame:
    """What a panel needs from the case side, at case-row grain.

    The literal panel joins mobility rows to case rows ``a`` (state, date)
    and then to policy case rows ``b`` (state, date, fatalities).  Every
    ``b`` of a state carries that state's single policy, so the pair
    ``(a, b)`` contributes ``a``'s counts and the state's policy, once per
    case row of the same state-day with ``a``'s (non-null) fatalities.  This
    table holds one row per case row with a policy and that number as
    ``copies``; it has at most as many rows as the case feed, which is the
    size bound used to broadcast it.  The inner join on fatalities also drops
    every mobility row the left join kept without a case report, so the big
    mobility side meets one join instead of two.
    """
    fatal = F.col("fatalities")
    reported = cases.where(fatal.isNotNull())
    # A grouped count (combined map-side) rather than a window, so a state-day
    # holding a large share of the rows is pre-aggregated before the shuffle.
    copies = reported.groupBy(
        F.col("province_state").alias("_c_state"), F.col("date").alias("_c_date"),
        F.col("fatalities").alias("_c_fatalities"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    same_day = ((F.col("province_state") == F.col("_c_state")) & (F.col("date") == F.col("_c_date"))
                & (F.col("fatalities") == F.col("_c_fatalities")))
    counted = reported.join(copies, same_day, "inner")
    p = decoded.where(F.col("current_population").isNotNull()).select(
        F.col("state").alias("_policy_state"),
        F.col("stay_at_home_end_date_as_of_april_28").alias("restriction_end_date_of_april28"),
        "current_population",
        F.col("religious_rest").alias("religious_restrictions"),
        "current_restrictions",
    )
    joined = counted.join(p, F.col("province_state") == F.col("_policy_state"), "inner")
    return joined.select(
        F.col("province_state").alias("state"),
        "date",
        F.col("confirmed_cases").alias(f"{prefix}confirmed_cases"),
        F.col("fatalities").alias(f"{prefix}fatalities"),
        *POLICY_COLUMNS,
        "copies",
    )


def panel_with_copies(mobility: DataFrame, state_days: DataFrame, prefix: str = "") -> DataFrame:
    """The panel before repetition: each row carries ``copies``, the number of
    times it appears in the panel.  Aggregates weight by it instead of
    emitting every copy."""
    s = state_days.withColumnsRenamed({"state": "_state", "date": "_date"})
    cond = (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_date"))
    joined = mobility.join(s, cond, "inner")
    keys = [c for c in mobility.columns if c not in MOBILITY_COLUMNS]
    return joined.select(
        *keys, f"{prefix}confirmed_cases", f"{prefix}fatalities", *POLICY_COLUMNS, *MOBILITY_COLUMNS, "copies"
    )


def panel(mobility: DataFrame, state_days: DataFrame, prefix: str = "") -> DataFrame:
    """A daily panel: mobility rows joined to ``state_day_policy`` rows on
    (state, date), each result row repeated ``copies`` times."""
    s = state_days.withColumnsRenamed({"state": "_state", "date": "_date"})
    cond = (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_date"))
    joined = mobility.join(s, cond, "inner")
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    keys, measures = _around_measures(mobility)
    return repeated.select(*keys, f"{prefix}confirmed_cases", f"{prefix}fatalities", *POLICY_COLUMNS, *measures)
