"""Reading raw feed files: text files of report lines in a folder tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_path(spark: SparkSession, folder: str) -> str:
    """The path part (no scheme or authority) of ``folder`` once qualified."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def relative_name(uri: Column, root: str) -> Column:
    """The path of a file below ``root`` from its URI, percent-decoded with '+' kept; its name if it is ``root`` itself."""
    path = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), F.replace(path, F.lit("+"), F.lit("%2B")), F.lit("UTF-8"))
    below = F.substring(path, len(root) + 2, 1 << 30)
    return F.when(below == "", F.element_at(F.split(path, "/"), -1)).otherwise(below)


def without_carriage_return(line: str) -> Column:
    return F.regexp_replace(F.col(line), r"\r\z", "")


def read_feed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: file_name (path relative to ``folder``),
    line_no (1-based) and line (text between line feeds, one trailing carriage
    return removed; blank lines kept, nothing trimmed or parsed).

    Large files are read in splits, a task each.  A line's number is its place in its split after the lines of the
    file's earlier splits, which a first pass counts.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        # Consecutive within a split; only distances between them are used.
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("uri", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(
        "uri",
        "block",
        (F.col("first") - F.coalesce(before, F.lit(0)) - 1).alias("zero"),
        relative_name(F.col("uri"), _root_path(spark, folder)).alias("file_name"),
    )
    return lines.join(blocks, ["uri", "block"]).select(
        "file_name",
        (F.col("at") - F.col("zero")).cast("int").alias("line_no"),
        without_carriage_return("line").alias("line"),
    )


def feed_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The lines of text files landing in ``folder`` as a stream, in the columns of a landed feed.

    file_name and file_id are the path relative to ``folder``, arrived_at is the time the file was last changed; line_no
    counts from 1.  Lines keep a trailing carriage return; line_id is null.  A file is one delivery and is read whole, so
    that its lines have their numbers.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
        .select(
            relative_name(F.col("_metadata.file_path"), _root_path(spark, folder)).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            # A last line feed ends a line and starts none.
            F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1).alias("lines"),
            (F.col("value") == "").alias("empty"),
        )
    )
    return files.where("not empty").select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("file_name").alias("file_id"),
        F.posexplode("lines").alias("at", "line"),
        "file_name",
        "arrived_at",
    ).withColumn("line_no", F.col("at") + 1).drop("at")
