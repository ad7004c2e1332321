"""Ride pickups: raw CSV fields to a clean pickup table, profiles and clusters.

The raw input is ``pickups(line_id, file_name, pickup_at, lat, lon, base)``:
one row per physical CSV line, split on commas and not cast.  Headers recur
inside files, fields may be wrapped in quotes, and re-delivered lines repeat
an earlier ``line_id`` exactly.

Cleaning rules: remove every double quote; a row whose time reads
``date/time`` (any case) is a header; an empty time is allowed (null), any
other time must be a real ``M/d/yyyy H:m:s`` wall-clock time read in UTC;
latitude and longitude, trimmed of spaces, must be plain decimals.  Copies
of a ``line_id`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.functions.strings import is_plain_decimal, strip_quotes
from quarry.functions.timestamps import parse_mdy_time
from quarry.operators.clustering import (
    distinct_points,
    first_points,
    kmeans_assign,
    kmeans_fit,
    kmeans_lloyd,
    sorted_centres,
)
from quarry.operators.profiling import approx_quantiles, describe_numeric
from quarry.operators.ranking import global_rank, head_rows
from quarry.operators.relational import with_once
from quarry.operators.sampling import assign_parts
from quarry.sources.sinks import sink_csv, sink_overwrite
from quarry.sources.tables import read_table

SPLIT_SEED = 5043
TRAIN_SHARE = 0.7
K = 20
MAX_ITER = 20
COORDS = ["lat", "lon"]
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw pickup rows of a data folder, spread over the cores for parsing."""
    return read_table(spark, data_dir, "pickups")


def classify_pickups(raw: DataFrame) -> DataFrame:
    """Per row: cleaned fields, the parsed time and validity flags.

    Narrow (no shuffle); adds ``is_header``, ``time_empty``, ``time_bad``,
    ``coords_ok`` and ``valid``.  The time is parsed once per row, also for
    the filters that later use it.
    """
    t = strip_quotes("pickup_at")
    la = F.trim(strip_quotes("lat"))
    lo = F.trim(strip_quotes("lon"))
    df = raw.select(
        "line_id", "file_name", F.col("pickup_at").alias("raw_time"),
        t.alias("t"), la.alias("la"), lo.alias("lo"), strip_quotes("base").alias("base"))
    df = with_once(df, "pickup_at", parse_mdy_time(F.col("t")))
    time_empty = F.col("t").isNull() | (F.col("t") == "")
    coords_ok = F.coalesce(is_plain_decimal("la") & is_plain_decimal("lo"), F.lit(False))
    is_header = F.coalesce(F.lower("t") == "date/time", F.lit(False))
    return (df.withColumn("is_header", is_header)
            .withColumn("time_empty", time_empty)
            .withColumn("time_bad", ~time_empty & F.col("pickup_at").isNull())
            .withColumn("coords_ok", coords_ok)
            .withColumn("valid", ~F.col("is_header") & ~F.col("time_bad") & F.col("coords_ok")))


def typed_pickups(classified: DataFrame) -> DataFrame:
    """Valid rows, one per ``line_id``, typed.

    Rows sharing a ``line_id`` are exact copies, so validity is decided per
    row first and copies collapse with ``distinct`` over the typed columns: a
    hash aggregate with map-side merging (``dropDuplicates`` would keep the
    first of each string column, which needs a sort-based aggregate).
    """
    valid = classified.where("valid").select(
        "line_id", "file_name", "pickup_at",
        F.col("la").cast("double").alias("lat"), F.col("lo").cast("double").alias("lon"), "base")
    return valid.distinct()


def valid_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_pickups(classify_pickups(_raw(spark, data_dir)))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``part``: train when md5 of ``5043:<line_id>`` falls below 0.7."""
    return assign_parts(df, ["line_id"], [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"], SPLIT_SEED)


def split_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(valid_pickups(spark, data_dir))


def parse_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, de-duplicated pickup table."""
    return valid_pickups(spark, data_dir)


def pickup_quarantine(classified: DataFrame) -> DataFrame:
    """Invalid non-header rows, one per ``line_id``, with the first failing rule."""
    reason = (F.when(F.col("time_bad"), F.lit("bad_time"))
              .when(~F.col("coords_ok"), F.lit("bad_coordinates")))
    bad = classified.where(~F.col("is_header") & ~F.col("valid"))
    return bad.select("line_id", "file_name", "raw_time", "la", "lo", "base", reason.alias("reason")).distinct()


def run_parse_pickups(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``pickups_clean`` and ``pickups_quarantine``, replacing earlier output."""
    classified = classify_pickups(_raw(spark, data_dir)).persist()
    try:
        sink_overwrite(typed_pickups(classified), f"{out_dir}/pickups_clean")
        sink_overwrite(pickup_quarantine(classified), f"{out_dir}/pickups_quarantine")
    finally:
        classified.unpersist()


def pickup_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header rows wherever they occur, one per ``line_id``."""
    raw = _raw(spark, data_dir).select("line_id", "file_name", "pickup_at")
    header = F.lower(strip_quotes("pickup_at")) == "date/time"
    return raw.where(header).select("line_id", "file_name").distinct()


def invalid_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time text is present but not a real date and time."""
    c = classify_pickups(_raw(spark, data_dir))
    bad = c.where(~F.col("is_header") & F.col("time_bad"))
    return bad.select("line_id", F.col("raw_time").alias("pickup_at")).distinct()


def pickup_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts: rows, copies, headers, empty and bad times, bad
    coordinates and valid rows (the last four over distinct non-header lines).

    Copies are exact, so grouping by the line and its flags gives one row
    per line_id together with its number of copies (a hash aggregate); one
    small per-file aggregate follows.
    """
    c = classify_pickups(_raw(spark, data_dir))
    per_line = c.groupBy("line_id", "file_name", "is_header", "time_empty", "time_bad", "coords_ok", "valid").agg(
        F.count(F.lit(1)).alias("n"))
    body = ~F.col("is_header")
    return per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.count_if(F.col("is_header")).alias("headers"),
        F.count_if(body & F.col("time_empty")).alias("empty_times"),
        F.count_if(body & F.col("time_bad")).alias("bad_times"),
        F.count_if(body & ~F.col("coords_ok")).alias("bad_coords"),
        F.count_if(F.col("valid")).alias("valid"))


def pickup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 valid pickups in line order."""
    return head_rows(valid_pickups(spark, data_dir), ["line_id"], 20).select(
        "line_id", "pickup_at", "lat", "lon", "base")


def pickup_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup's part, train or test (70/30, seed 5043)."""
    return split_pickups(spark, data_dir).select("line_id", "part")


def pickup_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pickup's unscaled ``[lat, lon]`` feature list."""
    return valid_pickups(spark, data_dir).select("line_id", F.array("lat", "lon").alias("features"))


def training_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_pickups(spark, data_dir).where(F.col("part") == "train")


def pickup_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, both deviations, min and max of lat and lon over training rows."""
    return describe_numeric(training_pickups(spark, data_dir), COORDS)


def pickup_train_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude of the training rows."""
    return training_pickups(spark, data_dir).agg(F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"))


def pickups_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per base (quotes removed, case and spaces kept), ranked."""
    counts = valid_pickups(spark, data_dir).groupBy("base").agg(F.count(F.lit(1)).alias("pickups"))
    return global_rank(counts, [F.col("pickups").desc(), F.col("base").asc()]).select("base", "pickups", "rank")


def approx_pickup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of lat and lon."""
    return approx_quantiles(valid_pickups(spark, data_dir), COORDS, QUANTILES)


# ---- clustering ---------------------------------------------------------------

def fixed_centres(valid: DataFrame, k: int = K) -> list[tuple[float, float]]:
    """The first ``k`` distinct (lat, lon) points in line order."""
    return first_points(distinct_points(valid, COORDS, "line_id"), COORDS, k)


def _centre_table(spark: SparkSession, centres, names=("lat", "lon")) -> DataFrame:
    schema = StructType([StructField("cluster", IntegerType(), False),
                         StructField(names[0], DoubleType(), False), StructField(names[1], DoubleType(), False)])
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(centres)], schema)


def _fixed_start_fit(points: DataFrame) -> list[tuple[float, ...]]:
    """Final centres of Lloyd's k-means from the first distinct points in line order."""
    return kmeans_lloyd(points, first_points(points, COORDS, K), COORDS, MAX_ITER, 1e-4, weight_col="n")[0]


def pickup_kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd's k-means (k=20) on training rows from the first 20 distinct
    training points; final centres with their training sizes."""
    points = distinct_points(training_pickups(spark, data_dir), COORDS, "line_id").persist()
    try:
        centres = _fixed_start_fit(points)
        sizes = kmeans_assign(points, centres, COORDS, distance_col=None).groupBy("cluster").agg(
            F.sum("n").alias("size")).collect()
    finally:
        points.unpersist()
    by_cluster = {r["cluster"]: r["size"] for r in sizes}
    schema = StructType([StructField("cluster", IntegerType(), False), StructField("lat", DoubleType(), False),
                         StructField("lon", DoubleType(), False), StructField("size", LongType(), False)])
    rows = [(i, float(a), float(b), int(by_cluster.get(i, 0))) for i, (a, b) in enumerate(centres)]
    return spark.createDataFrame(rows, schema)


def pickup_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when rides are wanted: pickups per cluster, weekday (1 is Monday) and hour.

    The clusters are those of ``pickup_kmeans_fixed_start``.  All valid pickups with a time
    count, training and test rows alike.  Weekday and hour are those of the clock time in the
    files, whatever the session's time zone.
    """
    split = split_pickups(spark, data_dir).select("line_id", "pickup_at", *COORDS, "part").persist()
    points = distinct_points(split.where(F.col("part") == "train"), COORDS, "line_id").persist()
    hours = F.floor(F.unix_seconds("pickup_at") / 3600)
    try:
        centres = _fixed_start_fit(points)
        timed = split.where(F.col("pickup_at").isNotNull())
        counts = kmeans_assign(timed, centres, COORDS, distance_col=None).groupBy(
            "cluster", (F.pmod(F.floor(hours / 24) + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
            F.pmod(hours, F.lit(24)).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("pickups")).collect()
    finally:
        points.unpersist()
        split.unpersist()
    # at most one row for each cluster and hour of the week
    rows = [(r["cluster"], r["weekday"], r["hour"], *centres[r["cluster"]], r["pickups"]) for r in counts]
    return spark.createDataFrame(rows, "cluster int, weekday int, hour int, lat double, lon double, pickups long")


def assigned_test_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pickups with their nearest fixed centre and the distance to it."""
    split = split_pickups(spark, data_dir)
    centres = fixed_centres(split)
    return kmeans_assign(split.where(F.col("part") == "test"), centres, COORDS)


def pickup_assign_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return assigned_test_pickups(spark, data_dir).select("line_id", "cluster", "distance")


def pickup_cluster_sizes_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pickups per fixed centre; clusters without test rows are absent."""
    return assigned_test_pickups(spark, data_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("pickups"))


def pickup_scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored test rows with the feature vector flattened to ``f0``, ``f1``."""
    return assigned_test_pickups(spark, data_dir).select(
        "line_id", "pickup_at", "lat", "lon", "base",
        F.col("lat").alias("f0"), F.col("lon").alias("f1"), "cluster")


def run_pickup_scored_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the scored test rows as CSV with a header, replacing earlier output."""
    df = pickup_scored_export(spark, data_dir)
    sink_csv(df, out_dir)
    return df


def _cluster_job(spark: SparkSession, data_dir: str, fit_on: str) -> tuple[DataFrame, list]:
    split = split_pickups(spark, data_dir).select("line_id", "part", *COORDS).persist()
    try:
        fit_rows = split if fit_on == "all" else split.where(F.col("part") == "train")
        model = kmeans_fit(fit_rows, K, SPLIT_SEED, MAX_ITER, cols=COORDS)
        centres = sorted_centres(model)
        sizes = {r["cluster"]: r["n"] for r in kmeans_assign(
            split.where(F.col("part") == "test"), centres, COORDS, distance_col=None)
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        split.unpersist()
    schema = StructType([StructField("cluster", IntegerType(), False),
                         StructField("center_lat", DoubleType(), False),
                         StructField("center_lon", DoubleType(), False),
                         StructField("test_size", LongType(), False)])
    rows = [(i, c[0], c[1], int(sizes.get(i, 0))) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, schema), centres


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k=20, k-means|| seeding, seed 5043) fitted on training pickups;
    clusters numbered by ascending centre, with test pickups per cluster."""
    return _cluster_job(spark, data_dir, "train")[0]


def pickup_clusters_fit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``pickup_clusters`` but fitted on every valid pickup, test rows included."""
    return _cluster_job(spark, data_dir, "all")[0]


def run_pickup_clusters(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The clustering job with its outputs: training summary, centres and scored test rows."""
    summary = pickup_training_summary(spark, data_dir)
    sink_overwrite(summary, f"{out_dir}/training_summary")
    clusters, centres = _cluster_job(spark, data_dir, "train")
    sink_overwrite(clusters, f"{out_dir}/centres")
    test = split_pickups(spark, data_dir).where(F.col("part") == "test")
    scored = kmeans_assign(test, centres, COORDS).select(
        "line_id", "pickup_at", "lat", "lon", "base", "cluster", "distance")
    sink_overwrite(scored, f"{out_dir}/scored_test")
    return clusters


# DuckDB SQL stating the same results, over the raw ``pickups`` table.
_PICKUPS_SQL = r"""
WITH raw AS (
  SELECT line_id, file_name, pickup_at AS raw_time, replace(pickup_at, '"', '') AS t,
         trim(replace(lat, '"', ''), ' ') AS la, trim(replace(lon, '"', ''), ' ') AS lo,
         replace(base, '"', '') AS base
  FROM pickups),
c AS (
  SELECT *, coalesce(lower(t) = 'date/time', false) AS is_header,
         (t IS NULL OR t = '') AS time_empty,
         CASE WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$')
              THEN try_strptime(t, '%m/%d/%Y %H:%M:%S') END AS ts,
         coalesce(regexp_matches(la, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                  AND regexp_matches(lo, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false) AS coords_ok
  FROM raw),
c2 AS (SELECT *, NOT time_empty AND ts IS NULL AS time_bad FROM c),
c3 AS (SELECT *, NOT is_header AND NOT time_bad AND coords_ok AS valid FROM c2),
d AS (SELECT DISTINCT ON (line_id) * FROM c3 ORDER BY line_id),
v AS (SELECT line_id, file_name, ts AS pickup_at, CAST(la AS DOUBLE) AS lat, CAST(lo AS DOUBLE) AS lon, base
      FROM d WHERE valid),
s AS (SELECT *, CASE WHEN ('0x' || substr(md5('5043:' || line_id), 1, 8))::UBIGINT / 4294967296.0 < 0.7
                     THEN 'train' ELSE 'test' END AS part FROM v)
"""

PARSE_PICKUPS_SQL = _PICKUPS_SQL + "SELECT line_id, file_name, pickup_at, lat, lon, base FROM v"

PICKUP_HEADER_ROWS_SQL = _PICKUPS_SQL + "SELECT DISTINCT line_id, file_name FROM c3 WHERE is_header"

INVALID_PICKUP_TIMES_SQL = _PICKUPS_SQL + """
SELECT line_id, raw_time AS pickup_at FROM d WHERE NOT is_header AND time_bad
"""

PICKUP_VALIDATION_REPORT_SQL = _PICKUPS_SQL + """
, files AS (SELECT file_name, count(*) AS rows, count(*) - count(DISTINCT line_id) AS copies FROM pickups GROUP BY 1)
SELECT f.file_name, f.rows, f.copies,
       count(*) FILTER (WHERE is_header) AS headers,
       count(*) FILTER (WHERE NOT is_header AND time_empty) AS empty_times,
       count(*) FILTER (WHERE NOT is_header AND time_bad) AS bad_times,
       count(*) FILTER (WHERE NOT is_header AND NOT coords_ok) AS bad_coords,
       count(*) FILTER (WHERE valid) AS valid
FROM d JOIN files f USING (file_name) GROUP BY f.file_name, f.rows, f.copies
"""

PICKUP_PREVIEW_SQL = _PICKUPS_SQL + "SELECT line_id, pickup_at, lat, lon, base FROM v ORDER BY line_id LIMIT 20"

PICKUP_SPLIT_SQL = _PICKUPS_SQL + "SELECT line_id, part FROM s"

PICKUP_FEATURE_VECTORS_SQL = _PICKUPS_SQL + "SELECT line_id, [lat, lon] AS features FROM v"

PICKUP_TRAINING_SUMMARY_SQL = _PICKUPS_SQL + """
SELECT 'lat' AS column_name, count(lat) AS count, avg(lat) AS mean, stddev_pop(lat) AS stddev_pop,
       stddev_samp(lat) AS stddev_samp, min(lat) AS min, max(lat) AS max FROM s WHERE part = 'train'
UNION ALL
SELECT 'lon', count(lon), avg(lon), stddev_pop(lon), stddev_samp(lon), min(lon), max(lon) FROM s WHERE part = 'train'
"""

PICKUP_TRAIN_MEANS_SQL = _PICKUPS_SQL + """
SELECT avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM s WHERE part = 'train'
"""

PICKUPS_PER_BASE_SQL = _PICKUPS_SQL + """
SELECT base, pickups, CAST(row_number() OVER (ORDER BY pickups DESC, base) AS INTEGER) AS rank
FROM (SELECT base, count(*) AS pickups FROM v GROUP BY base)
"""

_FIXED_CENTRES_SQL = """
, firsts AS (SELECT lat, lon, min(line_id) AS first_id FROM v GROUP BY lat, lon),
centres AS (SELECT CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS cluster, lat AS clat, lon AS clon
            FROM (SELECT * FROM firsts ORDER BY first_id LIMIT 20)),
dists AS (SELECT s.*, c.cluster, sqrt((s.lat - c.clat) ^ 2 + (s.lon - c.clon) ^ 2) AS distance,
                 (s.lat - c.clat) ^ 2 + (s.lon - c.clon) ^ 2 AS d2
          FROM s, centres c WHERE s.part = 'test'),
nearest AS (SELECT DISTINCT ON (line_id) * FROM dists ORDER BY line_id, d2, cluster)
"""

PICKUP_ASSIGN_FIXED_CENTRES_SQL = _PICKUPS_SQL + _FIXED_CENTRES_SQL + """
SELECT line_id, cluster, distance FROM nearest
"""

PICKUP_CLUSTER_SIZES_FIXED_SQL = _PICKUPS_SQL + _FIXED_CENTRES_SQL + """
SELECT cluster, count(*) AS pickups FROM nearest GROUP BY cluster
"""

PICKUP_SCORED_EXPORT_SQL = _PICKUPS_SQL + _FIXED_CENTRES_SQL + """
SELECT line_id, pickup_at, lat, lon, base, lat AS f0, lon AS f1, cluster FROM nearest
"""

PICKUP_CLUSTER_COUNTS_ALL_VALID_SQL = _PICKUPS_SQL + """
, firsts AS (SELECT lat, lon, min(line_id) AS first_id FROM v GROUP BY lat, lon),
centres AS (SELECT CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS cluster, lat AS clat, lon AS clon
            FROM (SELECT * FROM firsts ORDER BY first_id LIMIT 20)),
nearest AS (SELECT DISTINCT ON (line_id) line_id, cluster
            FROM (SELECT v.line_id, c.cluster, (v.lat - c.clat) ^ 2 + (v.lon - c.clon) ^ 2 AS d2 FROM v, centres c)
            ORDER BY line_id, d2, cluster)
SELECT cluster, count(*) AS pickups FROM nearest GROUP BY cluster
"""
