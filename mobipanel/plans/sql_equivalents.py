"""Plain-SQL statements of what the table-shaped queries return.

Each constant is one self-contained statement over the feeds registered as
views under their own names (``case_reports``, ``category_mobility``,
``travel_distance``, ``state_policy``, ``policy_codes``, ``case_lines``).
They are written for DuckDB, independently of the DataFrame code, and the
test suite runs both engines on the same tables and compares the results.
Division by a zero population is written with ``NULLIF`` and every ordering
names ``NULLS FIRST``, because DuckDB's defaults differ from Spark's.
"""

from __future__ import annotations

# ---- shared building blocks (CTE bodies) ------------------------------------------------
_BASE = """
cases_clean AS (
  SELECT DISTINCT * FROM case_reports WHERE country_region = 'US'
),
community_clean AS (
  SELECT * FROM category_mobility WHERE location IS NOT NULL AND parent_loc IS NOT NULL
),
distance_clean AS (
  SELECT * FROM travel_distance WHERE country_code = 'US' AND state IS NOT NULL
),
policy_partial AS (
  SELECT p.state, p.religious_restrictions, k.religious_restrictions AS religious_rest,
         p.stay_at_home_end_date_as_of_april_28, p.current_population, p.current_restriction
  FROM state_policy p JOIN policy_codes k ON p.religious_restrictions = k.key
),
policy_decoded AS (
  SELECT pp.state, pp.religious_rest, pp.stay_at_home_end_date_as_of_april_28,
         pp.current_population, k.current_restrictions
  FROM policy_partial pp JOIN policy_codes k ON pp.current_restriction = k.key
),
state_mob AS (
  SELECT d.state, d.date, c.mobility_type, c.mobility_change, d.m50, d.m50_index
  FROM distance_clean d
  LEFT JOIN (SELECT * FROM community_clean WHERE parent_loc = 'United States') c
    ON c.location = d.state AND c.date = d.date
  WHERE d.county IS NULL
),
county_mob AS (
  SELECT d.state, d.county, d.date, c.mobility_type, c.mobility_change, d.m50, d.m50_index
  FROM distance_clean d JOIN community_clean c
    ON c.date = d.date AND c.location = d.county AND c.parent_loc = d.state
),
policy_cases AS (
  SELECT k.province_state, k.date, k.confirmed_cases, k.fatalities, p.religious_rest,
         p.stay_at_home_end_date_as_of_april_28, p.current_population, p.current_restrictions
  FROM cases_clean k JOIN policy_decoded p ON k.province_state = p.state
  WHERE p.current_population IS NOT NULL
),
state_cases AS (
  SELECT m.state, m.date, k.confirmed_cases, k.fatalities,
         m.mobility_type, m.mobility_change, m.m50, m.m50_index
  FROM state_mob m LEFT JOIN cases_clean k ON k.province_state = m.state AND k.date = m.date
),
county_cases AS (
  SELECT m.state, m.county, m.date, k.confirmed_cases AS statewide_confirmed_cases,
         k.fatalities AS statewide_fatalities,
         m.mobility_type, m.mobility_change, m.m50, m.m50_index
  FROM county_mob m LEFT JOIN cases_clean k ON k.province_state = m.state AND k.date = m.date
),
state_panel AS (
  SELECT a.state, a.date, a.confirmed_cases, a.fatalities,
         b.stay_at_home_end_date_as_of_april_28 AS restriction_end_date_of_april28,
         b.current_population, b.religious_rest AS religious_restrictions, b.current_restrictions,
         a.mobility_type, a.mobility_change, a.m50, a.m50_index
  FROM state_cases a JOIN policy_cases b
    ON a.state = b.province_state AND a.date = b.date AND a.fatalities = b.fatalities
),
county_panel AS (
  SELECT a.state, a.county, a.date, a.statewide_confirmed_cases, a.statewide_fatalities,
         b.stay_at_home_end_date_as_of_april_28 AS restriction_end_date_of_april28,
         b.current_population, b.religious_rest AS religious_restrictions, b.current_restrictions,
         a.mobility_type, a.mobility_change, a.m50, a.m50_index
  FROM county_cases a JOIN policy_cases b
    ON a.state = b.province_state AND a.date = b.date AND a.statewide_fatalities = b.fatalities
),
policy_rates AS (
  SELECT *, confirmed_cases / NULLIF(current_population, 0) AS cases_density,
         fatalities / NULLIF(current_population, 0) AS fatality_density
  FROM policy_cases
),
county_rates AS (
  SELECT state, county, date, restriction_end_date_of_april28, religious_restrictions,
         current_restrictions, mobility_type, mobility_change, m50, m50_index,
         statewide_confirmed_cases / NULLIF(current_population, 0) AS cases_density,
         statewide_fatalities / NULLIF(current_population, 0) AS fatality_density
  FROM county_panel
),
state_rates AS (
  SELECT state, date, restriction_end_date_of_april28, religious_restrictions,
         current_restrictions, mobility_type, mobility_change, m50, m50_index,
         confirmed_cases / NULLIF(current_population, 0) AS cases_density,
         fatalities / NULLIF(current_population, 0) AS fatality_density
  FROM state_panel
),
after_cutoff AS (
  SELECT * FROM policy_rates WHERE date > DATE '2020-04-27'
),
policy_averages AS (
  SELECT current_restrictions, avg(cases_density) AS average_cases,
         avg(fatality_density) AS average_fatalities, avg(confirmed_cases) AS avg_num_cases,
         avg(fatalities) AS avg_num_fatalities
  FROM policy_rates GROUP BY current_restrictions
),
policy_snapshot AS (
  SELECT current_restrictions, avg(cases_density) AS cases_density,
         avg(fatality_density) AS fatalities_density, avg(confirmed_cases) AS num_cases,
         avg(fatalities) AS num_fatalities
  FROM after_cutoff GROUP BY current_restrictions
),
county_category_means AS (
  SELECT state, county, avg(mobility_change) AS mobility_change, mobility_type,
         avg(cases_density) AS average_cases, avg(fatality_density) AS average_fatalities,
         current_restrictions
  FROM county_rates GROUP BY state, county, mobility_type, current_restrictions
),
state_category_means AS (
  SELECT state, avg(mobility_change) AS state_avg_mobility_change,
         avg(average_cases) AS state_avg_cases, avg(average_fatalities) AS state_avg_fatalities,
         current_restrictions
  FROM county_category_means GROUP BY state, current_restrictions
),
without_outlier AS (
  SELECT * FROM county_rates WHERE county <> 'Pocahontas County'
),
county_distance_means AS (
  SELECT state, county, avg(m50) AS avg_m50, avg(m50_index) AS avg_m50_index,
         avg(cases_density) AS average_cases, avg(fatality_density) AS average_fatalities,
         current_restrictions
  FROM without_outlier GROUP BY state, county, current_restrictions
),
state_distance_means AS (
  SELECT state, avg(avg_m50) AS state_avg_m50, avg(avg_m50_index) AS state_avg_m50_index,
         avg(average_cases) AS state_avg_cases, avg(average_fatalities) AS state_avg_fatalities,
         current_restrictions
  FROM county_distance_means GROUP BY state, current_restrictions
),
observations AS (
  SELECT DISTINCT state, date, restriction_end_date_of_april28, religious_restrictions,
         current_restrictions, m50, m50_index, confirmed_cases AS cases, fatalities,
         confirmed_cases / NULLIF(current_population, 0) AS cases_density,
         fatalities / NULLIF(current_population, 0) AS fatality_density
  FROM state_panel
),
religious_index AS (
  SELECT religious_restrictions,
         (row_number() OVER (ORDER BY n DESC, religious_restrictions) - 1)::DOUBLE AS label_religious_rest,
         n AS rows
  FROM (SELECT religious_restrictions, count(*) AS n FROM observations GROUP BY religious_restrictions)
),
current_index AS (
  SELECT current_restrictions,
         (row_number() OVER (ORDER BY n DESC, current_restrictions) - 1)::DOUBLE AS label_curr_rest,
         n AS rows
  FROM (SELECT current_restrictions, count(*) AS n FROM observations GROUP BY current_restrictions)
),
features AS (
  SELECT o.state, o.date, o.restriction_end_date_of_april28, o.m50, o.m50_index, o.cases,
         o.fatalities, o.cases_density, r.label_religious_rest, c.label_curr_rest
  FROM observations o
  JOIN religious_index r ON o.religious_restrictions = r.religious_restrictions
  JOIN current_index c ON o.current_restrictions = c.current_restrictions
),
split_features AS (
  SELECT *, CASE WHEN date < DATE '2020-04-22' THEN 'train' ELSE 'test' END AS split
  FROM features WHERE date IS NOT NULL
)
"""


def _with(body: str) -> str:
    return f"WITH {_BASE.strip()}\n{body.strip()}\n"


# ---- cleaning and levels ----------------------------------------------------------------------
FILTER_COUNTRY = "SELECT * FROM case_reports WHERE country_region = 'US'"
DISTINCT_CASES = "SELECT DISTINCT * FROM case_reports"
CLEAN_COMMUNITY = _with("SELECT * FROM community_clean")
CLEAN_DISTANCE = _with("SELECT * FROM distance_clean")
LEVEL_BY_PARENT = _with("SELECT * FROM community_clean WHERE parent_loc = 'United States'")
LEVEL_BY_NULL = _with("SELECT * FROM distance_clean WHERE county IS NULL")

# ---- policy and joins ---------------------------------------------------------------------------
DECODE_RELIGIOUS = _with("SELECT * FROM policy_partial")
DECODE_CURRENT = _with("SELECT * FROM policy_decoded")
PROJECT_RENAME = _with(
    "SELECT state, stay_at_home_end_date_as_of_april_28 AS restriction_end_date_of_april28, "
    "current_population, religious_rest AS religious_restrictions, current_restrictions FROM policy_decoded"
)
STATE_MOBILITY = _with("SELECT * FROM state_mob")
COUNTY_MOBILITY = _with("SELECT * FROM county_mob")
POLICY_CASES = _with("SELECT * FROM policy_cases")
STATE_CASES = _with("SELECT * FROM state_cases")
COUNTY_CASES = _with("SELECT * FROM county_cases")
STATE_PANEL = _with("SELECT * FROM state_panel")
COUNTY_PANEL = _with("SELECT * FROM county_panel")

# ---- rates, snapshot, exclusions --------------------------------------------------------------------
POLICY_RATES = _with("SELECT * FROM policy_rates")
COUNTY_RATES = _with("SELECT * FROM county_rates")
STATE_RATES = _with("SELECT * FROM state_rates")
AFTER_CUTOFF = _with("SELECT * FROM after_cutoff")
EXCLUDE_OUTLIER = _with("SELECT * FROM without_outlier")
DISTINCT_OBSERVATIONS = _with("SELECT * FROM observations")

# ---- grouped means -------------------------------------------------------------------------------------
POLICY_AVERAGES = _with("SELECT * FROM policy_averages")
POLICY_SNAPSHOT = _with("SELECT * FROM policy_snapshot")
COUNTY_CATEGORY_MEANS = _with("SELECT * FROM county_category_means")
STATE_CATEGORY_MEANS = _with("SELECT * FROM state_category_means")
COUNTY_DISTANCE_MEANS = _with("SELECT * FROM county_distance_means")
STATE_DISTANCE_MEANS = _with("SELECT * FROM state_distance_means")
STATE_DRILLDOWN = _with("SELECT * FROM county_distance_means WHERE state = 'West Virginia'")

# ---- rankings and reports -----------------------------------------------------------------------------------
ORDERED_PANEL = _with(
    "SELECT row_number() OVER (ORDER BY state NULLS FIRST, date NULLS FIRST, mobility_type NULLS FIRST, "
    "mobility_change NULLS FIRST, confirmed_cases NULLS FIRST, fatalities NULLS FIRST, m50 NULLS FIRST, "
    "m50_index NULLS FIRST) AS position, * FROM state_panel"
)
ORDERED_COUNTY_PANEL = _with(
    "SELECT row_number() OVER (ORDER BY state NULLS FIRST, date NULLS FIRST, county NULLS FIRST, "
    "mobility_type NULLS FIRST, mobility_change NULLS FIRST, statewide_confirmed_cases NULLS FIRST, "
    "statewide_fatalities NULLS FIRST, m50 NULLS FIRST, m50_index NULLS FIRST) AS position, * FROM county_panel"
)
RANK_POLICIES = _with(
    "SELECT *, row_number() OVER (ORDER BY average_cases NULLS FIRST, current_restrictions NULLS FIRST)::INTEGER "
    "AS case_rank, row_number() OVER (ORDER BY average_fatalities NULLS FIRST, current_restrictions NULLS FIRST)"
    "::INTEGER AS fatality_rank FROM policy_averages"
)
RANK_POLICY_SNAPSHOT = _with(
    "SELECT *, row_number() OVER (ORDER BY num_cases NULLS FIRST, current_restrictions NULLS FIRST)::INTEGER "
    "AS case_rank, row_number() OVER (ORDER BY num_fatalities NULLS FIRST, current_restrictions NULLS FIRST)"
    "::INTEGER AS fatality_rank FROM policy_snapshot"
)
RANK_STATE_DENSITY = _with(
    "SELECT row_number() OVER (ORDER BY cases_density NULLS FIRST, province_state NULLS FIRST, "
    "confirmed_cases NULLS FIRST, fatalities NULLS FIRST) AS position, province_state, cases_density, "
    "fatality_density, current_restrictions, confirmed_cases, fatalities FROM after_cutoff"
)
RANK_STATE_MOBILITY = _with(
    "SELECT *, row_number() OVER (ORDER BY state_avg_mobility_change NULLS FIRST, state NULLS FIRST, "
    "current_restrictions NULLS FIRST)::INTEGER AS mobility_rank, row_number() OVER (ORDER BY state_avg_cases "
    "NULLS FIRST, state NULLS FIRST, current_restrictions NULLS FIRST)::INTEGER AS cases_rank "
    "FROM state_category_means"
)
RANK_STATE_DISTANCE = _with(
    "SELECT *, row_number() OVER (ORDER BY state_avg_m50_index NULLS FIRST, state NULLS FIRST, "
    "current_restrictions NULLS FIRST)::INTEGER AS index_rank, row_number() OVER (ORDER BY state_avg_cases "
    "NULLS FIRST, state NULLS FIRST, current_restrictions NULLS FIRST)::INTEGER AS cases_rank "
    "FROM state_distance_means"
)
LOWEST_K = _with(
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY state_avg_m50_index NULLS FIRST, state NULLS FIRST, "
    "current_restrictions NULLS FIRST)::INTEGER AS position, * FROM state_distance_means) WHERE position <= 3"
)
POLICY_RATE_REPORT = _with(
    "SELECT * FROM policy_averages ORDER BY average_cases NULLS FIRST, current_restrictions NULLS FIRST"
)
STATE_MOBILITY_REPORT = _with(
    "SELECT * FROM state_category_means ORDER BY state_avg_mobility_change NULLS FIRST, state NULLS FIRST, "
    "current_restrictions NULLS FIRST"
)
STATE_DISTANCE_REPORT = _with(
    "SELECT * FROM state_distance_means ORDER BY state_avg_m50_index NULLS FIRST, state NULLS FIRST, "
    "current_restrictions NULLS FIRST"
)

# ---- model input ------------------------------------------------------------------------------------------------
INDEX_RELIGIOUS = _with("SELECT * FROM religious_index")
INDEX_CURRENT = _with("SELECT * FROM current_index")
DROP_COLUMNS = _with("SELECT * FROM features")
MATERIALIZE_FEATURES = DROP_COLUMNS
TIME_SPLIT = _with("SELECT * FROM split_features")
SPLIT_COUNTS = _with(
    "SELECT count(*) FILTER (WHERE date >= DATE '2020-04-22') AS test_rows, count(*) AS total_rows, "
    "count(*) FILTER (WHERE date < DATE '2020-04-22') AS train_rows FROM features"
)
DESCRIBE_LABEL = _with(
    "SELECT count(cases) AS count, avg(cases) AS mean, stddev_samp(cases) AS stddev, "
    "min(cases) AS min, max(cases) AS max FROM split_features WHERE split = 'train'"
)
ASSEMBLE_BASE = _with(
    "SELECT split, [m50, m50_index::DOUBLE, label_religious_rest, label_curr_rest] AS features, cases "
    "FROM split_features WHERE m50 IS NOT NULL AND NOT isnan(m50) AND m50_index IS NOT NULL "
    "AND label_religious_rest IS NOT NULL AND label_curr_rest IS NOT NULL"
)
ASSEMBLE_EXTENDED = _with(
    "SELECT split, [m50, m50_index::DOUBLE, label_religious_rest, label_curr_rest, cases, fatalities] "
    "AS features, cases FROM split_features WHERE m50 IS NOT NULL AND NOT isnan(m50) "
    "AND m50_index IS NOT NULL AND label_religious_rest IS NOT NULL AND label_curr_rest IS NOT NULL "
    "AND cases IS NOT NULL AND NOT isnan(cases) AND fatalities IS NOT NULL AND NOT isnan(fatalities)"
)

# ---- data quality ----------------------------------------------------------------------------------------------------
CLEANING_AUDIT = """
WITH us_cases AS (SELECT * FROM case_reports WHERE country_region = 'US')
SELECT 'case_reports' AS "table", 'foreign' AS reason,
       (SELECT count(*) FROM case_reports) - (SELECT count(*) FROM us_cases) AS rows
UNION ALL SELECT 'case_reports', 'copy',
       (SELECT count(*) FROM us_cases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM us_cases))
UNION ALL SELECT 'category_mobility', 'null_location',
       (SELECT count(*) FROM category_mobility WHERE location IS NULL)
UNION ALL SELECT 'category_mobility', 'null_parent',
       (SELECT count(*) FROM category_mobility WHERE location IS NOT NULL AND parent_loc IS NULL)
UNION ALL SELECT 'travel_distance', 'foreign',
       (SELECT count(*) FROM travel_distance WHERE country_code IS DISTINCT FROM 'US')
UNION ALL SELECT 'travel_distance', 'null_state',
       (SELECT count(*) FROM travel_distance WHERE country_code = 'US' AND state IS NULL)
"""

PANEL_COVERAGE = _with("""
SELECT count(*) AS distance_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM community_clean c WHERE c.parent_loc = 'United States'
                    AND c.location = d.state AND c.date = d.date)) AS no_category,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cases_clean k
                    WHERE k.province_state = d.state AND k.date = d.date)) AS no_case,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cases_clean k WHERE k.province_state = d.state
                    AND k.date = d.date AND k.fatalities IS NULL)) AS null_fatalities,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM policy_decoded p WHERE p.state = d.state
                    AND p.current_population IS NOT NULL)) AS no_policy
FROM distance_clean d WHERE d.county IS NULL
""")

UNMATCHED_COUNTY_DAYS = _with("""
SELECT state, count(*) AS county_rows, count(*) FILTER (WHERE unmatched) AS unmatched_rows,
       count(DISTINCT county) FILTER (WHERE unmatched) AS unmatched_counties
FROM (
  SELECT d.state, d.county, NOT EXISTS (SELECT 1 FROM community_clean c WHERE c.date = d.date
           AND c.location = d.county AND c.parent_loc = d.state) AS unmatched
  FROM distance_clean d WHERE d.county IS NOT NULL
) GROUP BY state
""")

# ---- stored and re-read tables --------------------------------------------------------------------------------------------
PARQUET_RAW = "SELECT * FROM case_reports"
PARQUET_SCAN = "SELECT * FROM travel_distance"
PARQUET_CLEAN = _with("SELECT * FROM cases_clean")
CSV_CASES = "SELECT * FROM case_reports"
CSV_COMMUNITY = "SELECT * FROM category_mobility"
CSV_DISTANCE = "SELECT * FROM travel_distance"
CSV_POLICY = "SELECT * FROM state_policy"
CSV_CODES = "SELECT * FROM policy_codes"
BUILD_STATE_PANEL = STATE_PANEL
BUILD_COUNTY_PANEL = COUNTY_PANEL
STREAM_CLEAN_CASES = PARQUET_CLEAN
STREAM_COUNTY_MOBILITY = COUNTY_MOBILITY
STREAM_POLICY_AVERAGES = POLICY_AVERAGES

INGEST_FEEDS = """
SELECT 'case_reports' AS "table", count(*) AS rows FROM case_reports
UNION ALL SELECT 'category_mobility', count(*) FROM category_mobility
UNION ALL SELECT 'travel_distance', count(*) FROM travel_distance
UNION ALL SELECT 'state_policy', count(*) FROM state_policy
UNION ALL SELECT 'policy_codes', count(*) FROM policy_codes
"""

CLEAN_FEEDS = _with("""
SELECT 'case_reports' AS "table", (SELECT count(*) FROM case_reports) AS rows_in,
       (SELECT count(*) FROM cases_clean) AS rows_out
UNION ALL SELECT 'category_mobility', (SELECT count(*) FROM category_mobility),
       (SELECT count(*) FROM community_clean)
UNION ALL SELECT 'travel_distance', (SELECT count(*) FROM travel_distance),
       (SELECT count(*) FROM distance_clean)
UNION ALL SELECT 'state_policy', (SELECT count(*) FROM state_policy), (SELECT count(*) FROM state_policy)
UNION ALL SELECT 'policy_codes', (SELECT count(*) FROM policy_codes), (SELECT count(*) FROM policy_codes)
""")

# ---- published views: rows a query on each name returns -----------------------------------------
_VIEW_SOURCES = {
    "cases": "cases_clean",
    "community_mobility": "community_clean",
    "dl_mobility": "distance_clean",
    "social_distancing": "state_policy",
    "key_social_distancing": "policy_codes",
    "policy_decoded": "policy_decoded",
    "state_mobility": "state_mob",
    "county_mobility": "county_mob",
    "policy_cases": "policy_cases",
    "state_cases": "state_cases",
    "county_cases": "county_cases",
    "state_panel": "state_panel",
    "county_panel": "county_panel",
    "policy_rates": "policy_rates",
    "county_rates": "county_rates",
    "state_rates": "state_rates",
    "policy_averages": "policy_averages",
    "policy_snapshot": "policy_snapshot",
    "county_category_means": "county_category_means",
    "state_category_means": "state_category_means",
    "county_distance_means": "county_distance_means",
    "state_distance_means": "state_distance_means",
    "observations": "observations",
    "features": "features",
}

SQL_VIEWS = _with("\nUNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS rows FROM {source}" for name, source in _VIEW_SOURCES.items()
))
