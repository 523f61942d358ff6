"""A small hand-built set of feeds whose results are worked out by hand.

States A, B, C, D and one foreign country; an empty value is None.  D has an
unknown religious code, so it has no decoded policy.  All names and numbers
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mobipanel.sources import schemas

D21, D28 = dt.date(2020, 4, 21), dt.date(2020, 4, 28)

CASES = [
    (1, "A", "US", D21, 10.0, 1.0),
    (2, "A", "US", D28, 30.0, 3.0),
    (2, "A", "US", D28, 30.0, 3.0),  # exact copy
    (3, "B", "US", D21, 20.0, None),
    (4, "B", "US", D28, 40.0, 4.0),
    (5, "C", "US", D28, 25.0, 0.0),
    (6, "D", "US", D28, 7.0, 0.0),
    (7, None, "Elsewhere", D28, 99.0, 9.0),
]

COMMUNITY = [
    ("A", "state", "United States", "Parks", D28, -10.0),
    ("A", "state", "United States", "Workplace", D28, -30.0),
    ("X County", "county", "A", "Parks", D21, -10.0),
    ("X County", "county", "A", "Parks", D28, -20.0),
    ("X County", "county", "A", "Workplace", D28, -60.0),
    ("Y County", "county", "A", "Parks", D28, -25.0),
    ("Pocahontas County", "county", "A", "Parks", D28, 0.0),
    ("X County", "county", "B", "Parks", D21, -50.0),
    ("X County", "county", "B", "Parks", D28, -40.0),
    ("United States", "country", None, "Parks", D28, -5.0),
]

DISTANCE = [
    (D21, "US", 1, "A", None, "01", 100, 4.0, 50),
    (D28, "US", 1, "A", None, "01", 100, 2.0, 25),
    (D21, "US", 1, "B", None, "02", 100, 6.0, 75),
    (D28, "US", 1, "B", None, "02", 100, 5.0, 60),
    (D21, "US", 1, "C", None, "03", 100, 7.0, 90),
    (D21, "US", 2, "A", "X County", "01001", 10, 4.0, 40),
    (D28, "US", 2, "A", "X County", "01001", 10, 1.0, 10),
    (D28, "US", 2, "A", "Y County", "01002", 10, 6.0, 60),
    (D28, "US", 2, "A", "Pocahontas County", "01003", 10, 90.0, 11070),
    (D21, "US", 2, "B", "X County", "02001", 10, 8.0, 80),
    (D28, "US", 2, "B", "X County", "02001", 10, 3.0, 30),
    (D28, "US", 2, "B", "Z County", "02002", 10, 9.0, 95),
    (D28, "US", 0, None, None, None, 999, 3.0, 40),
    (D28, "XX", 1, "A", None, "01", 100, 9.0, 99),
]

POLICY = [
    ("A", 2, dt.date(2020, 5, 15), 1, 1000),
    ("B", 1, None, 1, 4000),
    ("C", 1, dt.date(2020, 4, 30), 2, 500),
    ("D", 9, None, 1, 100),
]

CODES = [
    (1, "open", "stay at home"),
    (2, "limited", "safer at home"),
    (3, None, "no restrictions"),
]

ROWS = {
    "case_reports": CASES,
    "category_mobility": COMMUNITY,
    "travel_distance": DISTANCE,
    "state_policy": POLICY,
    "policy_codes": CODES,
}


def feeds(spark, **changes):
    """The fixture as DataFrames; ``changes`` replaces a feed's rows."""
    rows = dict(ROWS, **changes)
    return {name: spark.createDataFrame(rows[name], schemas.FEEDS[name]) for name in schemas.FEEDS}
