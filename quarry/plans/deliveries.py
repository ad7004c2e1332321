"""From delivered text files to the raw tables that all other jobs read.

Files lie in one folder for each table, or are single files:

    bookings/*      one tab-separated booking a line
    pickups/*       CSV lines of time, latitude, longitude and base, cut at every comma
    posts/*         CSV lines of date and text
    mail/spam/*     one mail a line
    mail/ham/*
    corpus/**       whole text files
    movies.csv      catalog lines
    stopwords.txt   one stop word a line

What is missing is skipped.  Lines get ascending numbers in the order of file names and places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import last_path_segment
from quarry.operators.ranking import global_rank
from quarry.sources.loads import number_lines
from quarry.sources.sinks import sink_overwrite
from quarry.sources.tables import table_path
from quarry.sources.text import scan_whole_files


def numbered_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``line_id, path, file_name, line_no, line``.

    ``line_id`` holds the place of the file among all files in its upper half and ``line_no`` in
    its lower half, so it is unique and ascends with both.
    """
    lines, counts = number_lines(spark, path)
    files = global_rank(counts, ["path"], "file_no").select(F.col("path").alias("of_path"), "file_no")
    line_id = F.shiftleft((F.col("file_no") - 1).cast("long"), 32) + F.col("line_no")
    return lines.join(files, F.col("path") == F.col("of_path")).select(
        line_id.alias("line_id"), "path", F.url_decode(last_path_segment("path")).alias("file_name"), "line_no", "line")


def booking_lines(spark: SparkSession, path: str) -> DataFrame:
    return numbered_file_lines(spark, path).select("line_id", "file_name", "line")


def pickup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Pickup fields by position; those that a short line lacks are null."""
    fields = F.split("line", ",", -1)
    return numbered_file_lines(spark, path).select(
        "line_id", "file_name", *[F.get(fields, i).alias(c) for i, c in enumerate(["pickup_at", "lat", "lon", "base"])])


def mail_lines(spark: SparkSession, path: str) -> DataFrame:
    """Mails with the name of their folder, the class that they are filed under."""
    lines = numbered_file_lines(spark, f"{path}/*")
    return lines.select(F.col("line_id").alias("mail_id"), F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("folder"),
                        F.col("line").alias("text"))


def single_file_lines(spark: SparkSession, path: str) -> DataFrame:
    return number_lines(spark, path)[0].select("line_no", "line")


def corpus_files(spark: SparkSession, path: str) -> DataFrame:
    return scan_whole_files(spark, f"{path}/*")


#: Where the files of each table lie, and what reads them.
DELIVERIES = {
    "booking_lines": ("bookings", booking_lines),
    "pickups": ("pickups", pickup_lines),
    "post_lines": ("posts", booking_lines),
    "mail_lines": ("mail", mail_lines),
    "corpus_files": ("corpus", corpus_files),
    "movie_lines": ("movies.csv", single_file_lines),
    "stop_list": ("stopwords.txt", single_file_lines),
}


def run_import_files(spark: SparkSession, files_dir: str, data_dir: str) -> list[str]:
    """Write the raw tables of all delivered files, replacing earlier ones; returns their names."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    written = []
    for table, (name, reader) in DELIVERIES.items():
        folder = paths(f"{files_dir.rstrip('/')}/{name}")
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            sink_overwrite(reader(spark, f"{files_dir.rstrip('/')}/{name}"), table_path(data_dir, table))
            written.append(table)
    return written
