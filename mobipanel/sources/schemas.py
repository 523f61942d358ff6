"""Declared schemas of the five feeds, the raw case text and the reports' own tables.

Feeds bind by position, so the order of fields matters.  Every field is
nullable; nothing here is a key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
}


def _struct(ddl: str) -> StructType:
    """A flat, all-nullable struct from ``name TYPE, ...`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

CASE_REPORTS = _struct(
    "id BIGINT, province_state STRING, country_region STRING, date DATE, "
    "confirmed_cases DOUBLE, fatalities DOUBLE"
)

CATEGORY_MOBILITY = _struct(
    "location STRING, loc_type STRING, parent_loc STRING, mobility_type STRING, "
    "date DATE, mobility_change DOUBLE"
)

TRAVEL_DISTANCE = _struct(
    "date DATE, country_code STRING, admin_level INT, state STRING, county STRING, "
    "fips STRING, samples INT, m50 DOUBLE, m50_index INT"
)

STATE_POLICY = _struct(
    "state STRING, religious_restrictions INT, stay_at_home_end_date_as_of_april_28 DATE, "
    "current_restriction INT, current_population INT"
)

POLICY_CODES = _struct(
    "key INT, religious_restrictions STRING, current_restrictions STRING"
)

CASE_LINES = _struct("line_no BIGINT, line STRING")

POLICY_HISTORY = _struct(
    "change_id BIGINT, state STRING, start_date DATE, religious_restrictions INT, "
    "current_restriction INT"
)

COUNTY_POPULATION = _struct("county_id BIGINT, state STRING, county STRING, population INT")

COUNTY_CASE_REPORTS = _struct(
    "county_id BIGINT, date DATE, confirmed_cases DOUBLE, fatalities DOUBLE, sent_on DATE"
)

FEEDS: dict[str, StructType] = {
    "case_reports": CASE_REPORTS,
    "category_mobility": CATEGORY_MOBILITY,
    "travel_distance": TRAVEL_DISTANCE,
    "state_policy": STATE_POLICY,
    "policy_codes": POLICY_CODES,
}

# Tables beside the daily feeds that single reports read.
REPORT_TABLES: dict[str, StructType] = {
    "policy_history": POLICY_HISTORY,
    "county_population": COUNTY_POPULATION,
    "county_case_reports": COUNTY_CASE_REPORTS,
}
