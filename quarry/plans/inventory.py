"""Row counts of every raw input in one report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import RAW_TABLES, read_table


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """One row per table: its name and its number of rows, repeats included.

    Each count reads no column data (parquet row counts come from metadata).
    """
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


# DuckDB SQL stating the same results, over the raw tables.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)
