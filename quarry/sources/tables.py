"""The raw inputs as parquet tables: one file or folder per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight raw inputs the jobs read, in the order reports list them.
RAW_TABLES = [
    "pickups",
    "booking_lines",
    "ratings",
    "movie_lines",
    "stop_list",
    "corpus_files",
    "mail_lines",
    "post_lines",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table.  Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
