"""Whole batch jobs: from a typed table or a raw feed to the three CSV reports.

One read of the input serves all three reports: the typed rows are persisted
(only the columns and rows the reports use) and each report is a separate write.
Each report is a folder of CSV part files named ``speedfines.csv``,
``avgspeedfines.csv`` and ``accidents.csv`` inside the output folder, or a
single file of that name with ``single_file=True``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.feed import INGEST_WITH_QUARANTINE_SQL, ingest_position_reports, ingest_with_quarantine
from roadwatch.operators.radar import SPEED_FINES_SQL, speed_fines
from roadwatch.operators.stops import ACCIDENTS_SQL, accidents
from roadwatch.operators.zone import AVG_SPEED_FINES_SQL, avg_speed_fines
from roadwatch.functions.lines import with_typed_fields
from roadwatch.schema import REPORT_FIELDS, REPORT_NAMES, SPEED_LIMIT_MPH, ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.sinks import files
from roadwatch.sinks.csv import read_report_lines, write_report_csv, write_report_single_file
from roadwatch.sinks.tables import TYPED_FEED_COLUMNS, arrival_day, merge_typed_lines

REPORT_COLUMNS_USED = ["time_s", "vid", "spd", "xway", "dir", "seg", "pos"]


def _judged_with_text(lines: DataFrame) -> DataFrame:
    """Judged feed lines; rejected ones keep their text, for the quarantine."""
    judged = with_typed_fields(lines.select("line_id", "file_id", "line_no", "line"))
    return judged.withColumn("line", F.when(~F.col("accepted"), F.col("line")))


def _reported_rows(reports: DataFrame) -> DataFrame:
    """The columns and rows that some report uses: fast, standing or in the control zone."""
    used = (F.col("spd") > SPEED_LIMIT_MPH) | (F.col("spd") == 0) | F.col("seg").between(ZONE_FIRST_SEG, ZONE_LAST_SEG)
    return reports.select(*REPORT_COLUMNS_USED).where(used)


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "report string, n_rows bigint")


def write_reports(reports: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Write the three reports of ``reports`` and return (report, n_rows) read back from the output."""
    spark = reports.sparkSession
    out = output_dir.rstrip("/")
    outputs = {
        "speedfines": speed_fines(reports),
        "avgspeedfines": avg_speed_fines(reports),
        "accidents": accidents(reports),
    }
    rows = []
    for name in REPORT_NAMES:
        target = f"{out}/{name}.csv"
        if single_file:
            write_report_single_file(outputs[name], out, f"{name}.csv")
        else:
            write_report_csv(outputs[name], target)
        rows.append((name, read_report_lines(spark, target).count()))
    return _counts(spark, rows)


def telematics_reports_batch(reports: DataFrame, output_dir: str, single_file: bool = False,
                             shared_read: bool = True) -> DataFrame:
    """The three reports from a typed reports table.

    With ``shared_read`` one read serves all three: the seven report columns are
    persisted (memory, spilling to disk; lost blocks are recomputed from the
    source).  Without it each report scans the columnar source itself, which on
    very large tables costs less than holding a copy.
    """
    shared = _reported_rows(reports)
    if shared_read:
        shared = shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_reports(shared, output_dir, single_file)
    finally:
        if shared_read:
            shared.unpersist()


def telematics_feed_batch(lines: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """The project's whole job: type every feed line and write the three reports.

    The feed is typed once and persisted; materializing it runs the line check,
    so an invalid line fails the job before any report is written.
    """
    typed = _reported_rows(ingest_position_reports(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed.count()
        return write_reports(typed, output_dir, single_file)
    finally:
        typed.unpersist()


def telematics_feed_batch_quarantine(lines: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """The whole job made tolerant: invalid lines go to ``<output_dir>/quarantine`` (Parquet:
    line_id, file_id, line_no, line) and the reports come from the valid lines.
    Returns the three report counts and ('rejected', number of invalid lines)."""
    spark = lines.sparkSession
    judged = _judged_with_text(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = f"{output_dir.rstrip('/')}/quarantine"
        judged.where(~F.col("accepted")).select("line_id", "file_id", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(quarantine)
        counts = write_reports(_reported_rows(judged.where(F.col("accepted"))), output_dir, single_file)
        rejected = _counts(spark, [("rejected", spark.read.parquet(quarantine).count())])
        return counts.unionByName(rejected)
    finally:
        judged.unpersist()


def ingest_to_tables(lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Judge every feed line once, write valid lines to a typed table and invalid ones, with
    their line_id, file_id, line_no and text, to a quarantine table (both Parquet,
    replacing earlier content).  Returns the judged rows read back from the two tables."""
    spark = lines.sparkSession
    judged = _judged_with_text(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged.where(F.col("accepted")).drop("accepted", "line").write.mode("overwrite").parquet(typed_path)
        judged.where(~F.col("accepted")).select("line_id", "file_id", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        judged.unpersist()
    typed = spark.read.parquet(typed_path).withColumn("accepted", F.lit(True))
    rejected = spark.read.parquet(quarantine_path).drop("line").withColumn("accepted", F.lit(False))
    columns = ["line_id", "file_id", "line_no", "accepted", *REPORT_FIELDS]
    return typed.unionByName(rejected, allowMissingColumns=True).select(*columns)


def incremental_feed_upsert(lines: DataFrame, runs: list[DataFrame], table_path: str) -> DataFrame:
    """Merge the valid lines of each run's files into the typed table at ``table_path``.

    ``runs`` holds one DataFrame of delivered files (file_id, arrived_at) per run,
    in run order; runs may overlap.  Returns the final table: file_id, line_no and
    the eight typed fields.
    """
    spark = lines.sparkSession
    judged = ingest_with_quarantine(lines).where(F.col("accepted"))
    for run_files in runs:
        chosen = run_files.select("file_id", arrival_day().alias("arrival_day")).dropDuplicates(["file_id"])
        batch = judged.join(chosen, "file_id")
        merge_typed_lines(batch.select("arrival_day", *TYPED_FEED_COLUMNS), table_path)
    if not files.exists(spark, table_path):
        return judged.select(*TYPED_FEED_COLUMNS).limit(0)
    return spark.read.parquet(table_path).select(*TYPED_FEED_COLUMNS)


# Reference SQL (DuckDB, over views named after the tables), used by the tests.
INCREMENTAL_FEED_UPSERT_SQL = (
    "SELECT file_id, line_no, time_s, vid, spd, xway, lane, dir, seg, pos "
    f"FROM ({INGEST_WITH_QUARANTINE_SQL}) WHERE accepted"
)

TELEMATICS_REPORTS_BATCH_SQL = f"""
SELECT 'speedfines' AS report, count(*) AS n_rows FROM ({SPEED_FINES_SQL})
UNION ALL SELECT 'avgspeedfines', count(*) FROM ({AVG_SPEED_FINES_SQL})
UNION ALL SELECT 'accidents', count(*) FROM ({ACCIDENTS_SQL})
"""

_VALID_REPORTS = (
    "SELECT time_s, vid, spd, xway, lane, dir, seg, pos "
    f"FROM ({INGEST_WITH_QUARANTINE_SQL}) WHERE accepted"
)

TELEMATICS_FEED_BATCH_QUARANTINE_SQL = f"""
WITH position_reports AS ({_VALID_REPORTS})
SELECT * FROM ({TELEMATICS_REPORTS_BATCH_SQL})
UNION ALL SELECT 'rejected', count(*) FROM ({INGEST_WITH_QUARANTINE_SQL}) WHERE NOT accepted
"""
