"""The analysis as one lazily built graph of DataFrames.

``Analysis`` holds the five raw feeds and exposes every derived table as a
property.  Nothing runs until a caller acts on a result, and each property is
built once per ``Analysis`` so shared sub-plans (cleaned cases, decoded
policy) are the same DataFrame objects in every result that uses them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobipanel.functions.predicates import after, exclude_equal, keep_equal
from mobipanel.functions.rates import per_capita, with_rates
from mobipanel.operators import aggregates, cleaning, panels
from mobipanel.settings import DEFAULT, Settings
from mobipanel.sources.storage import new_run_folder, store_and_reread
from mobipanel.sources.tables import read_feeds

RATE_COLUMNS = {"cases_density": "confirmed_cases", "fatality_density": "fatalities"}


class Analysis:
    def __init__(
        self,
        spark: SparkSession,
        feeds: dict[str, DataFrame],
        settings: Settings = DEFAULT,
        cleaned: bool = False,
    ):
        """``feeds`` maps feed names to DataFrames; ``cleaned`` says they were
        already cleaned (e.g. read back from a stored clean layer)."""
        self.spark = spark
        self.feeds = feeds
        self.settings = settings
        self.cleaned = cleaned
        self._joins_kept = False

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT,
                  cleaned: bool = False) -> Analysis:
        """Read the five feeds stored as ``<root>/<feed>.parquet``."""
        return cls(spark, read_feeds(spark, root), settings, cleaned)

    def keep_mobility_joins(self) -> None:
        """Compute the joins of the two big feeds once and store them; all
        results built afterwards read these copies."""
        folder = new_run_folder(self.spark, "joins")
        self.state_mobility = store_and_reread(self.state_mobility, f"{folder}/state_mobility")
        self.county_mobility = store_and_reread(self.county_mobility, f"{folder}/county_mobility")
        self._joins_kept = True

    # ---- cleaned feeds -------------------------------------------------
    @cached_property
    def cases(self) -> DataFrame:
        if self.cleaned:
            return self.feeds["case_reports"]
        return cleaning.clean_cases(self.feeds["case_reports"], self.settings)

    @cached_property
    def community(self) -> DataFrame:
        if self.cleaned:
            return self.feeds["category_mobility"]
        return cleaning.clean_community(self.feeds["category_mobility"])

    @cached_property
    def distance(self) -> DataFrame:
        if self.cleaned:
            return self.feeds["travel_distance"]
        return cleaning.clean_distance(self.feeds["travel_distance"], self.settings)

    @cached_property
    def policy(self) -> DataFrame:
        return self.feeds["state_policy"]

    @cached_property
    def feed_rows(self) -> dict[str, int]:
        """Row counts of the small feeds, from one job over Parquet metadata.

        They bound every table this analysis broadcasts: the code dictionary,
        the decoded policy (at most one row per policy row) and the case-side
        panel table (at most one row per case row).
        """
        names = ["case_reports", "state_policy", "policy_codes"]
        parts = [self.feeds[n].groupBy().agg(F.lit(n).alias("feed"), F.count(F.lit(1)).alias("rows"))
                 for n in names]
        return {r["feed"]: r["rows"] for r in reduce(DataFrame.unionByName, parts).collect()}

    def _broadcast_within(self, df: DataFrame, bound_feed: str) -> DataFrame:
        """Broadcast ``df`` if the feed bounding its size is small enough."""
        if self.feed_rows[bound_feed] <= self.settings.broadcast_max_rows:
            return F.broadcast(df)
        return df

    @cached_property
    def codes(self) -> DataFrame:
        return self._broadcast_within(self.feeds["policy_codes"], "policy_codes")

    # ---- levels ----------------------------------------------------------
    @cached_property
    def state_community(self) -> DataFrame:
        return cleaning.level_by_parent(self.community, self.settings.nation)

    @cached_property
    def whole_state_distance(self) -> DataFrame:
        return cleaning.level_by_null(self.distance)

    # ---- decoded policy ----------------------------------------------------
    @cached_property
    def policy_partial(self) -> DataFrame:
        return panels.decode_religious(self.policy, self.codes)

    @cached_property
    def policy_decoded(self) -> DataFrame:
        """One row per state at most (state is unique in the policy feed)."""
        decoded = panels.decode_current(self.policy_partial, self.codes)
        return self._broadcast_within(decoded, "state_policy")

    @cached_property
    def policy_projected(self) -> DataFrame:
        return panels.project_policy(self.policy_decoded)

    # ---- mobility joins ------------------------------------------------------
    @cached_property
    def state_mobility(self) -> DataFrame:
        return panels.state_mobility(self.whole_state_distance, self.state_community)

    @cached_property
    def county_mobility(self) -> DataFrame:
        return panels.county_mobility(self.distance, self.community)

    def _county_rows(self, attach: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The county mobility rows with the columns that ``attach`` adds by state and date.

        They are added to the distance rows, before these meet their several category
        rows each: fewer rows are looked up, and without a broadcast only the smaller feed
        is shuffled for it.  Kept joins are used as they are.
        """
        if self._joins_kept:
            return attach(self.county_mobility)
        days = self.distance.where(F.col("county").isNotNull()).select("state", "county", "date", "m50", "m50_index")
        rows = attach(days)
        return panels.county_mobility(rows, self.community, [c for c in rows.columns if c not in days.columns])

    # ---- case joins --------------------------------------------------------------
    @cached_property
    def policy_cases(self) -> DataFrame:
        return panels.policy_cases(self.cases, self.policy_decoded)

    @cached_property
    def cases_for_join(self) -> DataFrame:
        """Cleaned cases, broadcast when the case feed is small enough."""
        return self._broadcast_within(self.cases, "case_reports")

    @cached_property
    def state_cases(self) -> DataFrame:
        return panels.attach_cases(self.state_mobility, self.cases_for_join)

    @cached_property
    def county_cases(self) -> DataFrame:
        return self._county_rows(lambda rows: panels.attach_cases(rows, self.cases_for_join, prefix="statewide_"))

    def _state_days(self, prefix: str) -> DataFrame:
        days = panels.state_day_policy(self.cases, self.policy_decoded, prefix)
        return self._broadcast_within(days, "case_reports")

    @cached_property
    def state_panel(self) -> DataFrame:
        return panels.panel(self.state_mobility, self._state_days(""))

    @cached_property
    def county_panel(self) -> DataFrame:
        days = self._state_days("statewide_")
        return self._county_rows(lambda rows: panels.panel(rows, days, prefix="statewide_"))

    # ---- rates ---------------------------------------------------------------------
    @cached_property
    def policy_rates(self) -> DataFrame:
        return with_rates(self.policy_cases, RATE_COLUMNS, "current_population")

    @cached_property
    def county_rates(self) -> DataFrame:
        p = self.county_panel
        return p.select(
            "state", "county", "date", "restriction_end_date_of_april28", "religious_restrictions",
            "current_restrictions", *panels.MOBILITY_COLUMNS,
            per_capita("statewide_confirmed_cases", "current_population").alias("cases_density"),
            per_capita("statewide_fatalities", "current_population").alias("fatality_density"),
        )

    @cached_property
    def state_rates(self) -> DataFrame:
        p = self.state_panel
        return p.select(
            "state", "date", "restriction_end_date_of_april28", "religious_restrictions",
            "current_restrictions", *panels.MOBILITY_COLUMNS,
            per_capita("confirmed_cases", "current_population").alias("cases_density"),
            per_capita("fatalities", "current_population").alias("fatality_density"),
        )

    # ---- snapshot and exclusions ----------------------------------------------------------
    @cached_property
    def after_cutoff(self) -> DataFrame:
        return after(self.policy_rates, "date", self.settings.snapshot_after)

    @cached_property
    def without_outlier(self) -> DataFrame:
        return exclude_equal(self.county_rates, "county", self.settings.outlier_county)

    # ---- grouped means -------------------------------------------------------------------------
    @cached_property
    def policy_averages(self) -> DataFrame:
        return aggregates.group_means(
            self.policy_rates,
            ["current_restrictions"],
            {
                "average_cases": "cases_density",
                "average_fatalities": "fatality_density",
                "avg_num_cases": "confirmed_cases",
                "avg_num_fatalities": "fatalities",
            },
        )

    @cached_property
    def policy_snapshot(self) -> DataFrame:
        return aggregates.group_means(
            self.after_cutoff,
            ["current_restrictions"],
            {
                "cases_density": "cases_density",
                "fatalities_density": "fatality_density",
                "num_cases": "confirmed_cases",
                "num_fatalities": "fatalities",
            },
        )

    @cached_property
    def rated_state_days(self) -> DataFrame:
        """The broadcast case-side table of the county panel with its rates,
        computed once per state-day row instead of once per panel row."""
        days = self._state_days("statewide_")
        return days.select(
            F.col("state").alias("_state"), F.col("date").alias("_day"), "current_restrictions", "copies",
            per_capita("statewide_confirmed_cases", "current_population").alias("cases_density"),
            per_capita("statewide_fatalities", "current_population").alias("fatality_density"),
        )

    _county_category_order = ["state", "county", "mobility_change", "mobility_type", "average_cases",
                              "average_fatalities", "current_restrictions"]

    @staticmethod
    def _county_category_spec() -> tuple[list[str], dict[str, str]]:
        return (
            ["state", "county", "mobility_type", "current_restrictions"],
            {
                "mobility_change": "mobility_change",
                "average_cases": "cases_density",
                "average_fatalities": "fatality_density",
            },
        )

    @cached_property
    def county_category_means(self) -> DataFrame:
        """Per county, category and level: means of the mobility change and
        the state rates over the county panel's rows (outlier included).

        Computed from the panel before repetition, each row weighted by its
        number of copies, so the k-squared copies of a re-sent state-day are
        never emitted.  (Reducing the distance feed first saves no rows: it is
        already at county-day grain; measured slower.)
        """
        same_day = (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_day"))
        rows = self._county_rows(lambda rows: rows.join(self.rated_state_days, same_day, "inner").drop("_state", "_day"))
        keys, measures = self._county_category_spec()
        return aggregates.weighted_means(rows, keys, measures, weight="copies", order=self._county_category_order)

    @cached_property
    def county_category_means_from_rows(self) -> DataFrame:
        """The same means computed literally over every county panel row."""
        keys, measures = self._county_category_spec()
        return aggregates.group_means(self.county_rates, keys, measures, order=self._county_category_order)

    @cached_property
    def state_category_means(self) -> DataFrame:
        return aggregates.group_means(
            self.county_category_means,
            ["state", "current_restrictions"],
            {
                "state_avg_mobility_change": "mobility_change",
                "state_avg_cases": "average_cases",
                "state_avg_fatalities": "average_fatalities",
            },
            order=["state", "state_avg_mobility_change", "state_avg_cases", "state_avg_fatalities",
                   "current_restrictions"],
        )

    @cached_property
    def county_distance_means(self) -> DataFrame:
        """Per county and level: means of m50, its index and the state rates
        over the county panel's rows, outlier county removed.

        The panel repeats each distance row once per category row of its
        county-day and once per matching case-side row, and these means only
        need how often.  So the category feed is first reduced to a count per
        county-day (a map-side partial aggregate: about one row per county-day
        instead of one per category), joined to the distance rows, joined to
        the broadcast case-side table, and averaged with weights.  This equals
        ``county_distance_means_from_rows`` without building the panel.  Kept joins
        already have a row per category, and need no second join.
        """
        outlier = self.settings.outlier_county
        per_day = (
            self.community.where(F.col("location") != outlier)
            .groupBy(F.col("parent_loc").alias("_parent"), F.col("location").alias("_location"),
                     F.col("date").alias("_date"))
            .agg(F.count(F.lit(1)).alias("_categories"))
        )
        d = exclude_equal(self.distance, "county", outlier).select("state", "county", "date", "m50", "m50_index")
        cond = ((F.col("state") == F.col("_parent")) & (F.col("county") == F.col("_location"))
                & (F.col("date") == F.col("_date")))
        county_days = d.join(per_day, cond, "inner")
        if self._joins_kept:
            county_days = exclude_equal(self.county_mobility, "county", outlier).withColumn("_categories", F.lit(1))
        days = self.rated_state_days
        rows = county_days.join(days, (F.col("state") == F.col("_state")) & (F.col("date") == F.col("_day")),
                                "inner")
        rows = rows.select(
            "state", "county", "current_restrictions", "m50", "m50_index", "cases_density", "fatality_density",
            (F.col("_categories") * F.col("copies")).alias("_weight"),
        )
        return aggregates.weighted_means(rows, *self._county_distance_spec(), weight="_weight",
                                         order=self._county_distance_order)

    _county_distance_order = ["state", "county", "avg_m50", "avg_m50_index", "average_cases",
                              "average_fatalities", "current_restrictions"]

    @staticmethod
    def _county_distance_spec() -> tuple[list[str], dict[str, str]]:
        return (
            ["state", "county", "current_restrictions"],
            {
                "avg_m50": "m50",
                "avg_m50_index": "m50_index",
                "average_cases": "cases_density",
                "average_fatalities": "fatality_density",
            },
        )

    @cached_property
    def county_distance_means_from_rows(self) -> DataFrame:
        """The same means computed literally over every county panel row."""
        keys, measures = self._county_distance_spec()
        return aggregates.group_means(self.without_outlier, keys, measures, order=self._county_distance_order)

    @cached_property
    def state_distance_means(self) -> DataFrame:
        return aggregates.group_means(
            self.county_distance_means,
            ["state", "current_restrictions"],
            {
                "state_avg_m50": "avg_m50",
                "state_avg_m50_index": "avg_m50_index",
                "state_avg_cases": "average_cases",
                "state_avg_fatalities": "average_fatalities",
            },
            order=["state", "state_avg_m50", "state_avg_m50_index", "state_avg_cases",
                   "state_avg_fatalities", "current_restrictions"],
        )

    @cached_property
    def state_drilldown(self) -> DataFrame:
        return keep_equal(self.county_distance_means, "state", self.settings.drilldown_state)

    # ---- model input --------------------------------------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        """Distinct state-day observations of the state panel with both rates:
        undoes the per-category fan-out of the state mobility join."""
        # Distinct rows do not need the panel's copies, so none are emitted.
        p = panels.panel_with_copies(self.state_mobility, self._state_days(""))
        return p.select(
            "state", "date", "restriction_end_date_of_april28", "religious_restrictions",
            "current_restrictions", "m50", "m50_index",
            F.col("confirmed_cases").alias("cases"),
            "fatalities",
            per_capita("confirmed_cases", "current_population").alias("cases_density"),
            per_capita("fatalities", "current_population").alias("fatality_density"),
        ).distinct()
