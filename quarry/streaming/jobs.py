"""The streaming jobs: running counts, a live index, scoring and an upserted table.

Each ``run_*`` function processes whatever has arrived in its source folder
and stops; calling it again later picks up only new files.  Each query
function of ``(spark, data_dir)`` runs the job over the data folder and
returns the kept table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.operators.classification import logreg_predict
from quarry.operators.clustering import kmeans_assign
from quarry.operators.features import token_buckets
from quarry.operators.relational import latest_by
from quarry.operators.text import inverted_index, remove_stopwords, term_counts, tokenize_words
from quarry.plans import bookings, mail, pickups, ratings
from quarry.plans.corpus import stopwords
from quarry.streaming.common import (
    FILES_PER_BATCH,
    SNAPSHOT_EVERY,
    batch_writer,
    job_dir,
    kept_table,
    latest_per_key,
    logged_batch_writer,
    read_if_written,
    run_available,
    table_stream,
)

# ---- booking destination counts -------------------------------------------------

COUNT_SCHEMA = StructType([StructField("tolocation", StringType()), StructField("bookings", LongType())])


def _latest_counts(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["tolocation"], ["bookings"])


def destination_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept bookings-per-destination table."""
    return kept_table(spark, state_dir, "counts", COUNT_SCHEMA, _latest_counts)


def run_destination_counts(spark: SparkSession, data_dir: str, state_dir: str,
                           snapshot_every: int = SNAPSHOT_EVERY,
                           files_per_batch: int = FILES_PER_BATCH) -> None:
    """Running bookings per destination of complete records, emitted in update mode."""
    lines = table_stream(spark, data_dir, "booking_lines", files_per_batch)
    complete = bookings.booking_fields(lines).where(F.size("fields") == bookings.COMPLETE_FIELDS)
    counts = complete.groupBy(F.get(F.col("fields"), 2).alias("tolocation")).agg(
        F.count(F.lit(1)).alias("bookings"))
    sink = logged_batch_writer(spark, state_dir, "counts", COUNT_SCHEMA, _latest_counts, snapshot_every)
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{state_dir}/checkpoint")


def stream_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per destination kept current as booking files arrive."""
    state = job_dir(spark, "destination_counts", data_dir)
    run_destination_counts(spark, data_dir, state)
    return destination_counts_table(spark, state)


# ---- pickup cluster counts -------------------------------------------------------

CLUSTER_SCHEMA = StructType([StructField("cluster", IntegerType()), StructField("pickups", LongType())])


def _latest_cluster_counts(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["cluster"], ["pickups"])


def pickup_cluster_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept pickups-per-cluster table."""
    return kept_table(spark, state_dir, "counts", CLUSTER_SCHEMA, _latest_cluster_counts)


def run_pickup_cluster_counts(spark: SparkSession, data_dir: str, state_dir: str,
                              centres: list[tuple[float, float]], snapshot_every: int = SNAPSHOT_EVERY,
                              files_per_batch: int = FILES_PER_BATCH) -> None:
    """Valid pickups per nearest fixed centre.  Seen line ids are kept in the
    streaming state, so re-delivered copies and restarts never count twice."""
    raw = table_stream(spark, data_dir, "pickups", files_per_batch)
    valid = pickups.classify_pickups(raw).where("valid").select(
        "line_id", F.col("la").cast("double").alias("lat"), F.col("lo").cast("double").alias("lon"))
    unique = valid.dropDuplicates(["line_id"])
    assigned = kmeans_assign(unique, centres, pickups.COORDS, distance_col=None)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("pickups"))
    sink = logged_batch_writer(spark, state_dir, "counts", CLUSTER_SCHEMA, _latest_cluster_counts, snapshot_every)
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{state_dir}/checkpoint")


def _saved_centres(spark: SparkSession, data_dir: str, state_dir: str) -> list[tuple[float, float]]:
    """The fixed centres, computed once and kept beside the job's state so a
    restart scores against the same model."""
    path = f"{state_dir}/centres"
    saved = read_if_written(spark, path)
    if saved is not None:
        return [(r["lat"], r["lon"]) for r in saved.orderBy("cluster").collect()]
    centres = pickups.fixed_centres(pickups.valid_pickups(spark, data_dir))
    frame = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(centres)],
                                  "cluster int, lat double, lon double")
    frame.write.parquet(path)
    return centres


def stream_pickup_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per fixed cluster, kept current as ride files arrive."""
    state = job_dir(spark, "pickup_cluster_counts", data_dir)
    centres = _saved_centres(spark, data_dir, state)
    run_pickup_cluster_counts(spark, data_dir, state, centres)
    return pickup_cluster_counts_table(spark, state)


# ---- corpus index ---------------------------------------------------------------

POSTING_SCHEMA = StructType([StructField("path", StringType()), StructField("term", StringType()),
                             StructField("n", LongType())])


def _postings(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def corpus_postings_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept flat (path, term, n) postings."""
    return kept_table(spark, state_dir, "postings", POSTING_SCHEMA, _postings)


def run_corpus_index(spark: SparkSession, data_dir: str, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append the (path, term, n) postings of newly arrived files, stop words removed.

    Paths already indexed are remembered in the streaming state, so a file
    delivered again is not counted twice.
    """
    files = table_stream(spark, data_dir, "corpus_files", files_per_batch).dropDuplicates(["path"])
    words = stopwords(spark, data_dir)
    sink = logged_batch_writer(spark, state_dir, "postings", POSTING_SCHEMA, _postings, snapshot_every)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        counts = remove_stopwords(term_counts(tokenize_words(batch)), words)
        sink(counts.select("path", "term", "n"), batch_id)

    run_available(files.writeStream.foreachBatch(index_batch), f"{state_dir}/checkpoint")


def stream_corpus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index (stop words removed) kept current as corpus files arrive."""
    state = job_dir(spark, "corpus_index", data_dir)
    run_corpus_index(spark, data_dir, state)
    return inverted_index(corpus_postings_table(spark, state)).select("term", "postings", "files")


# ---- spam scoring ---------------------------------------------------------------

def _saved_weights(spark: SparkSession, data_dir: str, state_dir: str) -> np.ndarray:
    """The gradient-step spam model, trained once and kept beside the job's state."""
    path = f"{state_dir}/model"
    saved = read_if_written(spark, path)
    if saved is not None:
        return np.array([r["weight"] for r in saved.orderBy("bucket").collect()])
    weights, _ = mail.train_gd_model(spark, data_dir)
    frame = spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "bucket int, weight double")
    frame.write.parquet(path)
    return weights


def run_spam_scoring(spark: SparkSession, data_dir: str, state_dir: str, weights) -> None:
    """Score arriving mails and append (mail_id, prediction) through the
    exactly-once file sink."""
    mails = table_stream(spark, data_dir, "mail_lines").select("mail_id", "text")
    scored = logreg_predict(token_buckets(mails, "text", mail.NUM_FEATURES), weights)
    writer = (scored.select("mail_id", "prediction").writeStream.format("parquet")
              .option("path", f"{state_dir}/scores").outputMode("append"))
    run_available(writer, f"{state_dir}/checkpoint")


def stream_spam_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving mail scored with the trained spam weights."""
    state = job_dir(spark, "spam_scoring", data_dir)
    weights = _saved_weights(spark, data_dir, state)
    run_spam_scoring(spark, data_dir, state, weights)
    return spark.read.parquet(f"{state}/scores").select("mail_id", "prediction")


# ---- ratings upsert -------------------------------------------------------------

RATING_SCHEMA = StructType([StructField("user_id", LongType()), StructField("movie_id", LongType()),
                            StructField("rating", DoubleType()), StructField("rated_at", LongType())])


def _current(df: DataFrame) -> DataFrame:
    return latest_by(df, ratings.PAIR, ["rated_at", "rating"], ["rating", "rated_at"])


def run_ratings_merge(spark: SparkSession, data_dir: str, state_dir: str, snapshot_every: int = SNAPSHOT_EVERY,
                      files_per_batch: int = FILES_PER_BATCH) -> None:
    """Merge rating batches into the current-ratings table.

    Each batch writes its rejected rows to the quarantine and its per-pair
    winners to the change log.  The current table is the winner over the log
    by (rated_at, rating), an order-free rule, so late rows never overwrite
    newer ones and a replayed batch changes nothing.
    """
    stream = table_stream(spark, data_dir, "ratings", files_per_batch)
    quarantine = f"{state_dir}/quarantine"
    changes = logged_batch_writer(spark, state_dir, "changes", RATING_SCHEMA, _current, snapshot_every)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        checked = ratings.rating_checks(batch).persist()
        try:
            batch_writer(quarantine)(checked.where(F.col("reason").isNotNull()), batch_id)
            changes(_current(checked.where(F.col("reason").isNull())), batch_id)
        finally:
            checked.unpersist()

    run_available(stream.writeStream.foreachBatch(merge_batch), f"{state_dir}/checkpoint")


def current_ratings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-ratings table: the latest rating per pair over the newest
    snapshot and the change batches after it."""
    return kept_table(spark, state_dir, "changes", RATING_SCHEMA, _current)


def ratings_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating batches merged into the current-ratings table as they arrive."""
    state = job_dir(spark, "ratings_merge", data_dir)
    run_ratings_merge(spark, data_dir, state)
    return current_ratings(spark, state)


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its checkpoint and outputs for a data folder."""
    return job_dir(spark, job, data_dir)
