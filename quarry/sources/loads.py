"""Loads of delivered text files: numbered lines, kept as versions of one table.

A table's folder holds one folder for each load.  A load counts as complete once its report is
written, which happens last; readers take the latest complete one.  A load that fails midway
therefore leaves the earlier table as it was, and it is read until the next one is complete.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of text files with their 0-based place: ``path, line_no, line``; and ``path, lines``.

    A line ends at a line feed, a carriage return or both together.  Files are read in splits.
    A first pass counts the lines of each split; a line's number is its place within its split
    plus the lines of earlier splits of its file, so it doesn't depend on how files are split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    numbered = lines.join(offsets, ["path", "split"]).select(
        "path", (F.col("place") + F.col("offset")).alias("line_no"), "line")
    return numbered, splits.groupBy("path").agg(F.sum("lines").alias("lines"))


def _complete_loads(spark: SparkSession, table_dir: str) -> tuple[list[int], int]:
    """Numbers of the complete loads in ascending order, and the next free number."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return [], 1
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    loads = sorted(int(name[5:]) for name in names if re.fullmatch(r"load=\d+", name))
    report = lambda n: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/load={n}/report/_SUCCESS")
    return [n for n in loads if files.exists(report(n))], max(loads, default=0) + 1


def save_load(rows: DataFrame, report: DataFrame, table_dir: str, lines: str = "lines") -> int:
    """Write a new version of a table and, once all its rows are there, the report; returns its number.

    The rows are counted while they are written.  If their number isn't the sum of the report's
    column ``lines``, the load stays incomplete and an error is raised.
    """
    number = _complete_loads(rows.sparkSession, table_dir)[1]
    written = Observation("written")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{table_dir}/load={number}/rows")
    report = report.persist()
    try:
        expected = report.agg(F.coalesce(F.sum(lines), F.lit(0))).first()[0]
        if written.get["rows"] != expected:
            raise RuntimeError(f"load {number} of {table_dir} wrote {written.get['rows']} rows instead of {expected}")
        report.write.parquet(f"{table_dir}/load={number}/report")
    finally:
        report.unpersist()
    return number


def read_load(spark: SparkSession, table_dir: str, part: str = "rows") -> DataFrame:
    """The rows of the latest complete load, or its report with ``part="report"``."""
    complete, _ = _complete_loads(spark, table_dir)
    if not complete:
        raise FileNotFoundError(f"no complete load under {table_dir}")
    return spark.read.parquet(f"{table_dir}/load={complete[-1]}/{part}")
