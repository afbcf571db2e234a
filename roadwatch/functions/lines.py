"""Judging and typing raw feed lines.

A line is valid when, after removing one trailing carriage return, it splits at
commas into at least eight fields and each of the first eight is an optional
sign followed by ASCII digits whose value fits a signed 32-bit integer.  Later
fields are ignored whatever they hold.  The pattern does the shape check (a cast
alone would accept padding), ``try_cast`` the range check.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS

# Eight signed decimal integers separated by commas, then optionally a comma and
# anything at all.  \z is the absolute end (Java's $ would also match before a
# trailing carriage return).
LINE_PATTERN = r"^[+-]?[0-9]+(?:,[+-]?[0-9]+){7}(?:,[\s\S]*)?\z"


def line_body(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    # Cheaper than a regular expression for every line.
    return F.when(F.endswith(col, F.lit("\r")), F.substr(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def with_typed_fields(df: DataFrame, line: str = "line", accepted: str = "accepted") -> DataFrame:
    """Add ``accepted`` and the eight typed report columns to a DataFrame of raw lines.

    The typed columns are null unless the line is accepted.  The fields come from a generator of one row, below which the
    optimizer moves no filter, so that each line is split and cast once whatever is filtered later.
    """
    n = len(REPORT_FIELDS)
    staged = df.select("*", line_body(line).alias("_body"))
    parts = F.when(F.col("_body").rlike(LINE_PATTERN), F.split(F.col("_body"), ",", n + 1))
    staged = staged.select(*df.columns, parts.alias("_parts"))
    fields = F.struct(*[F.get(F.col("_parts"), i).try_cast("int").alias(name) for i, name in enumerate(REPORT_FIELDS)])
    staged = staged.select(*df.columns, F.inline(F.array(fields)))
    ok = reduce(and_, [F.col(name).isNotNull() for name in REPORT_FIELDS])
    return staged.select(*df.columns, ok.alias(accepted), *[F.when(ok, F.col(name)).alias(name) for name in REPORT_FIELDS])
