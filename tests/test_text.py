"""Delivered text: line parsing against Python's csv module, and CSV round trips."""

import csv
import datetime as dt
import io
import os
import re


from mobipanel.sources import schemas
from mobipanel.sources.tables import read_case_lines, read_feed
from mobipanel.sources.text import parse_lines, read_csv, write_csv

# Lines made up for the test: quoted commas, doubled quotes, short and long
# rows, a comment-like line, a blank line, bad numbers and dates, spaces.
LINES = [
    "Id,Province_State,Country_Region,Date,ConfirmedCases,Fatalities",
    "1,Alpha,US,2020-04-01,10.0,1.0",
    '2,"Beta, North",US ,2020-04-02,20,',
    "12.0,Gamma,US,4/30/2020,5,0",
    "4,Delta,US,2020-04-03",
    "5,Epsilon,US,2020-04-04,7,1,extra,fields",
    "# a comment line",
    "",
    '6,"Say ""hi""",us,2020-04-05,x,2',
    " 7 ,  Zeta  ,US,2020-04-06,1e3,-0.0",
]


def expected_rows(lines):
    """Independent reading: csv module for splitting, strict type rules."""
    def as_long(v):
        return int(v) if re.fullmatch(r"[+-]?\d+", v) else None

    def as_double(v):
        try:
            return float(v)
        except ValueError:
            return None

    def as_date(v):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None

    out = []
    for line in lines[1:]:
        fields = next(csv.reader(io.StringIO(line)), []) if line else []
        fields = (fields + [""] * 6)[:6]
        f = [None if v == "" else v for v in fields]
        out.append((
            as_long(f[0]) if f[0] is not None else None,
            f[1], f[2],
            as_date(f[3]) if f[3] is not None else None,
            as_double(f[4]) if f[4] is not None else None,
            as_double(f[5]) if f[5] is not None else None,
        ))
    return out


def test_parse_lines_matches_csv_module(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no BIGINT, line STRING").repartition(3)
    got = parse_lines(lines, schemas.CASE_REPORTS).collect()
    want = expected_rows(LINES)
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_header_is_lowest_line_number_not_first_row(spark):
    rows = [(10, LINES[1]), (3, LINES[0]), (7, LINES[2])]
    lines = spark.createDataFrame(rows, "line_no BIGINT, line STRING")
    got = parse_lines(lines, schemas.CASE_REPORTS).collect()
    assert sorted(r.id for r in got) == [1, 2]


def test_case_lines_parse_in_full(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    lines = read_case_lines(spark, root)
    parsed = parse_lines(lines, schemas.CASE_REPORTS)
    assert parsed.count() == lines.count() - 1
    assert parsed.columns == [f.name for f in schemas.CASE_REPORTS.fields]


TRICKY = [
    ("Ñandú County", "county", "Tamarack", "Retail & recreation", dt.date(2020, 3, 1), -3.0),
    ("Comma, Place", "county", "State ", "Parks", dt.date(2020, 3, 2), None),
    ('Quote "Q" Town', None, "A", "Parks", dt.date(2020, 3, 3), 1.5),
    ("  padded  ", "county", "A", "Parks", None, 2.0),
    ("Nan Place", "county", "A", "Parks", dt.date(2020, 3, 4), float("nan")),
    ("Ñandú County", "county", "Tamarack", "Retail & recreation", dt.date(2020, 3, 1), -3.0),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    df = spark.createDataFrame(TRICKY, schemas.CATEGORY_MOBILITY)
    path = os.path.join(scratch_dir, "community")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.CATEGORY_MOBILITY)
    assert back.schema == schemas.CATEGORY_MOBILITY
    def norm(rows):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)

    assert norm(back.collect()) == norm(df.collect())


def test_csv_binds_by_position_and_nulls_bad_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "distance.csv")
    with open(path, "w") as fh:
        fh.write("when,cc,lvl,st,cty,code,n,dist,idx\n")  # header names are ignored
        fh.write("2020-04-01,US,2,A,X County,01001,10,4.5,12.0\n")
        fh.write("4/30/2020,US,1,A,,01,100,2.0,25\n")
    rows = read_csv(spark, path, schemas.TRAVEL_DISTANCE).orderBy("admin_level").collect()
    assert rows[0].date is None and rows[0].m50_index == 25 and rows[0].fips == "01"
    assert rows[1].m50_index is None and rows[1].fips == "01001" and rows[1].m50 == 4.5


def test_feed_round_trip_on_sample(spark, data_dir, scratch_dir):
    feed = read_feed(spark, os.path.join(data_dir, "odd"), "state_policy")
    path = os.path.join(scratch_dir, "policy")
    write_csv(feed, path)
    back = read_csv(spark, path, schemas.STATE_POLICY)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_written_text_is_compressed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows")
    write_csv(spark.range(100_000).selectExpr("'a county of a long name' AS location", "'Parks' AS mobility_type"), path)
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < 100_000
