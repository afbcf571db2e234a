"""Operators over the raw feed: typing, quarantine, lateness and duplicate files.

The feed is a set of delivered files (``feed_files``: file_id, file_name,
arrived_at, ...) and their lines (``feed_lines``: line_id, file_id, line_no,
line).  Lines are judged by ``roadwatch.functions.lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.lines import with_typed_fields
from roadwatch.functions.scan import max_before
from roadwatch.functions.time import event_time
from roadwatch.schema import REPORT_FIELDS

DEFAULT_LATENESS_S = 600


def ingest_with_quarantine(lines: DataFrame) -> DataFrame:
    """One row per feed line: line_id, file_id, line_no, accepted and the eight typed
    fields (null unless accepted).  Nothing is dropped or deduplicated."""
    return with_typed_fields(lines.select("line_id", "file_id", "line_no", "line")).select(
        "line_id", "file_id", "line_no", "accepted", *REPORT_FIELDS
    )


def ingest_position_reports(lines: DataFrame) -> DataFrame:
    """Type a whole feed into position reports, failing the run on the first invalid line.

    Every output column is guarded by ``raise_error`` on invalid lines, so column
    pruning cannot skip the check; the error names the line (its ids, when the
    input has them, and its text).
    """
    ids = [c for c in ("line_id", "file_id", "line_no", "file_name") if c in lines.columns]
    judged = with_typed_fields(lines)
    label = F.concat_ws(
        " ",
        F.lit("invalid feed line"),
        *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ids],
        F.concat(F.lit("text="), F.to_json(F.array("line"))),
    )
    # The filter keeps the check even when a consumer reads no column (a count).
    checked = judged.where(F.when(F.col("accepted"), F.lit(True)).otherwise(F.raise_error(label)))
    return checked.select(
        *[F.when(F.col("accepted"), F.col(c)).otherwise(F.raise_error(label).cast("int")).alias(c) for c in REPORT_FIELDS]
    )


def feed_file_ingest_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: file_id, file_name, arrived_at, n_lines, n_valid, n_invalid and the
    smallest and largest time_s of its valid lines (null without valid lines)."""
    judged = ingest_with_quarantine(lines)
    per_file = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_valid"),
        F.min("time_s").alias("min_time_s"),
        F.max("time_s").alias("max_time_s"),
    )
    joined = files.select("file_id", "file_name", "arrived_at").join(per_file, "file_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id", "file_name", "arrived_at",
        n_lines.alias("n_lines"), n_valid.alias("n_valid"), (n_lines - n_valid).alias("n_invalid"),
        "min_time_s", "max_time_s",
    )


def file_event_time_progress(judged: DataFrame, files: DataFrame, partitions: int) -> DataFrame:
    """Per delivered file: file_id and ``seen_max``, the largest valid time_s among all files
    that arrived before it (order: arrived_at, then file_id); null for the first file."""
    per_file = judged.where(F.col("accepted")).groupBy("file_id").agg(F.max("time_s").alias("file_max"))
    ordered = files.select("file_id", "arrived_at").join(per_file, "file_id", "left")
    return max_before(ordered, ["arrived_at", "file_id"], "file_max", "seen_max", partitions).select(
        "file_id", "seen_max"
    )


def _judged_with_progress(lines: DataFrame, files: DataFrame, partitions: int) -> DataFrame:
    judged = ingest_with_quarantine(lines).where(F.col("accepted"))
    progress = file_event_time_progress(judged, files, partitions)
    return judged.join(progress, "file_id", "left")


def late_feed_lines(lines: DataFrame, files: DataFrame, delay_s: int = DEFAULT_LATENESS_S,
                    partitions: int = 8) -> DataFrame:
    """Valid lines that a stream with lateness allowance ``delay_s`` drops.

    A line is late when its time_s is at most M - delay_s, M being the largest
    valid time_s of all files that arrived before its own.  line_id, file_id,
    time_s, vid and behind_s = M - time_s.
    """
    marked = _judged_with_progress(lines, files, partitions)
    late = marked.where(F.col("time_s") <= F.col("seen_max").cast("bigint") - F.lit(delay_s))
    return late.select(
        "line_id", "file_id", "time_s", "vid",
        (F.col("seen_max").cast("bigint") - F.col("time_s")).alias("behind_s"),
    )


def watermarked_reports(lines: DataFrame, files: DataFrame, delay_s: int = DEFAULT_LATENESS_S,
                        partitions: int = 8) -> DataFrame:
    """Valid lines that are not late (see ``late_feed_lines``), stamped with their event time:
    line_id, the eight fields and event_time."""
    marked = _judged_with_progress(lines, files, partitions)
    on_time = marked.where(
        F.col("seen_max").isNull() | (F.col("time_s") > F.col("seen_max").cast("bigint") - F.lit(delay_s))
    )
    return on_time.select("line_id", *REPORT_FIELDS, event_time("time_s").alias("event_time"))


def duplicate_feed_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file line for line (order: arrived_at, then file_id).

    file_id, file_name, first_file_id (the earliest file with that content) and
    n_lines.  Files are grouped by a content signature (line count, byte count and
    two position-aware 64-bit hashes), so no file's lines are ever collected;
    each candidate is then compared line by line with its group's first file, so
    a file is reported only when its lines are equal.  A repeat could be missed
    only if two different contents agreed in all parts of the signature.
    """
    signature = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line")).alias("_bytes"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("_h2"),
    )
    sig_cols = ["n_lines", "_bytes", "_h1", "_h2"]
    signed = signature.join(files.select("file_id", "file_name", "arrived_at"), "file_id")
    firsts = signed.groupBy(*sig_cols).agg(
        F.min(F.struct("arrived_at", "file_id")).getField("file_id").alias("first_file_id")
    )
    candidates = signed.join(firsts, sig_cols).where(F.col("file_id") != F.col("first_file_id"))
    pairs = candidates.select("file_id", "first_file_id")
    mine = lines.join(pairs, "file_id").select("file_id", "first_file_id", "line_no", "line")
    theirs = lines.join(pairs.select(F.col("first_file_id").alias("file_id")).distinct(), "file_id", "left_semi")
    theirs = theirs.select(F.col("file_id").alias("first_file_id"), "line_no", F.col("line").alias("first_line"))
    compared = mine.join(theirs, ["first_file_id", "line_no"], "left").groupBy("file_id").agg(
        F.sum(F.when(F.col("line").eqNullSafe(F.col("first_line")), 0).otherwise(1)).alias("_diff")
    )
    same = compared.where(F.col("_diff") == 0).select("file_id")
    return candidates.join(same, "file_id").select(
        "file_id", "file_name", "first_file_id", F.col("n_lines").cast("bigint")
    )


def rejected_feed_lines(lines: DataFrame) -> DataFrame:
    """Every invalid line of ``lines`` (file_name, line_no, line) with the first of its eight fields that fails.

    Lines have no line end, as ``read_feed_text`` returns them.  bad_field counts from 1; value is the field as received, null
    if the line ends before it.
    """
    n = len(REPORT_FIELDS)
    # A generator of one row, into which the optimizer moves no filter, so that each line is split once.
    parts = F.struct(F.split("line", ",", n + 1).alias("fields"))
    fields = lines.select("file_name", "line_no", "line", F.inline(F.array(parts)))

    def fails(i: int) -> Column:
        field = F.get("fields", F.lit(i))
        return ~F.coalesce(field.rlike(r"\A[+-]?[0-9]+\z") & field.try_cast("int").isNotNull(), F.lit(False))

    found = fields.withColumn("bad_field", F.coalesce(*[F.when(fails(i), F.lit(i + 1)) for i in range(n)]))
    found = found.where(F.col("bad_field").isNotNull())
    return found.select("file_name", "line_no", "line", "bad_field", F.get("fields", F.col("bad_field") - 1).alias("value"))


# Reference SQL (DuckDB, over views named feed_lines and feed_files), used by the tests.
# The judged lines: one trailing carriage return removed, eight signed decimal
# fields first, each within the 32-bit range.
JUDGED_LINES_SQL = r"""
WITH bodies AS (
  SELECT line_id, file_id, line_no, regexp_replace(line, '\r$', '') AS body FROM feed_lines
), fields AS (
  SELECT line_id, file_id, line_no,
         regexp_full_match(body, '(?s)[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?') AS shaped,
         TRY_CAST(split_part(body, ',', 1) AS INTEGER) AS f1, TRY_CAST(split_part(body, ',', 2) AS INTEGER) AS f2,
         TRY_CAST(split_part(body, ',', 3) AS INTEGER) AS f3, TRY_CAST(split_part(body, ',', 4) AS INTEGER) AS f4,
         TRY_CAST(split_part(body, ',', 5) AS INTEGER) AS f5, TRY_CAST(split_part(body, ',', 6) AS INTEGER) AS f6,
         TRY_CAST(split_part(body, ',', 7) AS INTEGER) AS f7, TRY_CAST(split_part(body, ',', 8) AS INTEGER) AS f8
  FROM bodies
), judged AS (
  SELECT line_id, file_id, line_no,
         coalesce(shaped AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL
                  AND f5 IS NOT NULL AND f6 IS NOT NULL AND f7 IS NOT NULL AND f8 IS NOT NULL, false) AS accepted,
         f1, f2, f3, f4, f5, f6, f7, f8
  FROM fields
), typed AS (
  SELECT line_id, file_id, line_no, accepted,
         CASE WHEN accepted THEN f1 END AS time_s, CASE WHEN accepted THEN f2 END AS vid,
         CASE WHEN accepted THEN f3 END AS spd, CASE WHEN accepted THEN f4 END AS xway,
         CASE WHEN accepted THEN f5 END AS lane, CASE WHEN accepted THEN f6 END AS dir,
         CASE WHEN accepted THEN f7 END AS seg, CASE WHEN accepted THEN f8 END AS pos
  FROM judged
)
"""

INGEST_WITH_QUARANTINE_SQL = JUDGED_LINES_SQL + """
SELECT line_id, file_id, line_no, accepted, time_s, vid, spd, xway, lane, dir, seg, pos FROM typed
"""

FEED_FILE_INGEST_SUMMARY_SQL = JUDGED_LINES_SQL + """
, per_file AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE accepted) AS n_valid,
         min(time_s) AS min_time_s, max(time_s) AS max_time_s
  FROM typed GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.arrived_at, coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_valid, 0) AS n_valid,
       coalesce(p.n_lines, 0) - coalesce(p.n_valid, 0) AS n_invalid, p.min_time_s, p.max_time_s
FROM feed_files f LEFT JOIN per_file p USING (file_id)
"""

# M per file: the largest valid time of all files that arrived before it.
_PROGRESS_SQL = JUDGED_LINES_SQL + """
, per_file AS (
  SELECT f.file_id, f.arrived_at, max(t.time_s) AS file_max
  FROM feed_files f LEFT JOIN typed t ON t.file_id = f.file_id AND t.accepted
  GROUP BY f.file_id, f.arrived_at
), progress AS (
  SELECT file_id, max(file_max) OVER (ORDER BY arrived_at, file_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM per_file
), marked AS (
  SELECT t.*, p.seen_max FROM typed t LEFT JOIN progress p USING (file_id) WHERE t.accepted
)
"""

LATE_FEED_LINES_SQL = _PROGRESS_SQL + """
SELECT line_id, file_id, time_s, vid, CAST(seen_max AS BIGINT) - time_s AS behind_s
FROM marked WHERE time_s <= seen_max - 600
"""

WATERMARKED_REPORTS_SQL = _PROGRESS_SQL + """
SELECT line_id, time_s, vid, spd, xway, lane, dir, seg, pos, to_timestamp(time_s) AS event_time
FROM marked WHERE seen_max IS NULL OR time_s > seen_max - 600
"""

DUPLICATE_FEED_FILES_SQL = """
WITH contents AS (
  SELECT file_id, list(line ORDER BY line_no) AS body, count(*) AS n_lines FROM feed_lines GROUP BY file_id
), ranked AS (
  SELECT c.file_id, f.file_name, c.n_lines,
         first(c.file_id) OVER (PARTITION BY c.body ORDER BY f.arrived_at, c.file_id) AS first_file_id
  FROM contents c JOIN feed_files f USING (file_id)
)
SELECT file_id, file_name, first_file_id, n_lines FROM ranked WHERE file_id <> first_file_id
"""

REJECTED_FEED_LINES_SQL = r"""
WITH bodies AS (
  SELECT f.file_name, l.line_no, regexp_replace(l.line, '\r$', '') AS line FROM feed_lines l JOIN feed_files f USING (file_id)
), split AS (SELECT *, string_split(line, ',') AS fields FROM bodies), judged AS (
  SELECT *, list_filter(range(1, 9), lambda i: NOT coalesce(regexp_full_match(fields[i], '[+-]?[0-9]+') AND TRY_CAST(fields[i] AS INT) IS NOT NULL, false))[1] AS bad
  FROM split
)
SELECT file_name, line_no, line, CAST(bad AS INT) AS bad_field, fields[bad] AS value FROM judged WHERE bad IS NOT NULL
"""
