"""Feeds delivered as comma-separated text.

Fields bind by position to a declared schema and the header's names are
ignored.  A value that does not parse as its type becomes null and the row is
kept.  Text is kept exactly: no trimming, no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Reader options shared by files and single lines: RFC 4180 quoting (a
# doubled quote inside quotes is a literal quote), empty field = null, no
# whitespace trimming, ISO dates, bad values nulled.
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Writer options that keep text exact on a round trip.  Text repeats names and
# days in every row, so it is stored compressed.
CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    header: bool = True,
    date_format: str = "yyyy-MM-dd",
    multiline: bool = False,
) -> DataFrame:
    """Read delivered text files with a declared schema, binding by position.

    ``multiline`` is only needed when quoted fields hold line breaks; it stops
    Spark from splitting a large file across tasks, so it is off by default.
    """
    options = dict(CSV_READ_OPTIONS, dateFormat=date_format)
    options["header"] = "true" if header else "false"
    options["enforceSchema"] = "true"
    options["multiLine"] = "true" if multiline else "false"
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as text with a header, nulls as empty fields."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def parse_csv_line(line: Column, schema: StructType, date_format: str = "yyyy-MM-dd") -> Column:
    """Parse one delivered line into a struct of the declared fields.

    Missing trailing fields are null and extra fields are dropped.  A decimal
    field must be written in digits, with an exponent if any; other spellings
    that a JVM would take for a number, such as ``12d`` or ``0x1p3``, are null.
    """
    options = dict(CSV_READ_OPTIONS, dateFormat=date_format)
    decimals = {f.name for f in schema.fields if isinstance(f.dataType, DoubleType)}
    read_as = StructType([StructField(f.name, StringType() if f.name in decimals else f.dataType) for f in schema.fields])
    fields = F.from_csv(line, read_as.simpleString(), options)
    return F.struct(*[
        (F.when(fields[f.name].rlike(DECIMAL), fields[f.name].try_cast("double")) if f.name in decimals else fields[f.name]).alias(f.name)
        for f in schema.fields])


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    *,
    order_col: str = "line_no",
    text_col: str = "line",
    date_format: str = "yyyy-MM-dd",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Turn a table of delivered lines into typed rows, after the columns to ``keep``.

    The line with the lowest ``order_col`` is the header and gives no row; all
    others give exactly one row, comment-like and blank lines included.  The
    header position is found with a scalar subquery, so no line passes through
    the driver.
    """
    first = lines.select(F.min(order_col)).scalar()
    parsed = parse_csv_line(F.col(text_col), schema, date_format).alias("_row")
    return lines.where(F.col(order_col) > first).select(*keep, parsed).select(*keep, "_row.*")
