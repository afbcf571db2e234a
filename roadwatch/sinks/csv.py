"""Report CSV output: comma-separated, CRLF line ends, no header.

Rows are rendered to text lines with column expressions and written with the
text source, whose line separator may be two characters (the CSV source allows
one).  Numbers are written as Spark casts them to strings: integers in plain
decimal, doubles without an exponent and with at least one decimal digit (61 is
written ``61.0``).
Nulls become empty fields; a text value holding a comma, quote or line break
is quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.sinks import files

CRLF = "\r\n"


def _field(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        col = F.when(col.rlike('[",\r\n]'), quoted).otherwise(col)
    elif isinstance(df.schema[name].dataType, T.DoubleType):
        # A double in plain decimal digits, as its shortest form has them; NaN and infinities keep their names.
        plain = F.regexp_replace(F.col(name).try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0*$", "$1")
        col = F.when(col.cast("string").contains("E"), F.coalesce(plain, col.cast("string"))).otherwise(col.cast("string"))
    return F.coalesce(col.cast("string"), F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row, fields in column order, without the line end."""
    return df.select(F.concat_ws(",", *[_field(df, c) for c in df.columns]).alias("value"))


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files into folder ``path``, replacing earlier output."""
    csv_lines(df).write.mode("overwrite").option("lineSep", CRLF).text(path)


def write_report_single_file(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as exactly one CSV file ``<folder>/<name>``, replacing an earlier file of
    that name and leaving other files in ``folder`` alone.  Returns the file path.

    The rows are gathered into one writer task after a shuffle (the scan and all
    upstream work stay parallel); the single part file is then renamed into place.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_{name}.{uuid.uuid4().hex}.tmp"
    csv_lines(df).repartition(1).write.option("lineSep", CRLF).text(staging)
    target = f"{folder.rstrip('/')}/{name}"
    written = files.part_files(spark, staging)
    if written:
        files.move_replacing(spark, written[0], target)
    else:
        files.create_empty(spark, f"{staging}/empty")
        files.move_replacing(spark, f"{staging}/empty", target)
    files.remove_own_folder(spark, staging)
    return target


def read_report_lines(spark, path: str) -> DataFrame:
    """The lines of a written report (file or folder), without their CRLF ends."""
    return spark.read.option("lineSep", CRLF).text(path).withColumnRenamed("value", "line")
