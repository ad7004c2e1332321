"""Profiles: summary statistics, histograms and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_STATS = ["count", "mean", "stddev_pop", "stddev_samp", "min", "max"]


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, both deviations, min and max of each column, typed.

    All statistics come from one aggregate; the result has one row per
    column (``column_name`` first).
    """
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_pop(x).alias(f"{c}__stddev_pop"), F.stddev_samp(x).alias(f"{c}__stddev_samp"),
                 F.min(x).cast("double").alias(f"{c}__min"), F.max(x).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{c}__{s}").alias(s) for s in SUMMARY_STATS]) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def select_statistic(summary: DataFrame, name: str) -> DataFrame:
    """One statistic for each column of a ``describe_numeric`` result."""
    return summary.select("column_name", name)


def field_count_profile(df: DataFrame, fields_col: str = "fields") -> DataFrame:
    """How many lines have each number of fields."""
    return (df.groupBy(F.size(fields_col).cast("int").alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines")))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The set of values of one column across all partitions."""
    return df.select(col).distinct()


def approx_distinct(df: DataFrame, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts, one output column per input column.

    ``rsd`` is the relative standard deviation; sketches merge map-side so
    memory stays bounded whatever the cardinality.
    """
    return df.agg(*[F.approx_count_distinct(F.col(src), rsd).cast("double").alias(out)
                    for out, src in cols.items()])


def approx_quantiles(df: DataFrame, cols: list[str], qs: list[float],
                     accuracy: int = 100000) -> DataFrame:
    """Greenwald-Khanna percentiles: one ``(column_name, q, value)`` row each.

    All columns are summarised in one aggregate (one scan); the rank error is
    at most ``1/accuracy`` of the row count.
    """
    wide = df.agg(*[F.percentile_approx(F.col(c), qs, accuracy).alias(c) for c in cols])
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values")) for c in cols]
    per_col = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.values")
    exploded = per_col.select("column_name", F.posexplode("values").alias("i", "value"))
    return exploded.select("column_name", F.element_at(qarr, F.col("i") + 1).alias("q"),
                           F.col("value").cast("double").alias("value"))
