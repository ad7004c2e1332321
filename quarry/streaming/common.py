"""Stream sources, idempotent per-batch sinks and readers of the kept tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.session import shared_dir

# Bump when a job's state or output layout changes, so old checkpoints are not reused.
STATE_VERSION = "v3"

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The arriving files of one raw table in a landing folder.

    Files and folders named ``<table>*.parquet`` belong to the table
    (``<table>.parquet`` and later deliveries such as ``<table>-0002.parquet``);
    the schema is taken from what is already there.
    """
    path = f"{data_dir.rstrip('/')}/{table}*.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable state and output folder of one job over one source, named as given."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, "quarry-streams", STATE_VERSION, job, tag)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (restartable later)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each batch to ``batch_id=<n>``.

    The batch folder is overwritten, so a batch replayed after a failure
    replaces its own earlier attempt instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All batches written by ``batch_writer``, with ``batch_id`` (empty when none yet)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])
    try:
        return spark.read.schema(full).parquet(out_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For running aggregates emitted in update mode: each key's values from
    its latest batch."""
    packed = F.struct(F.col("batch_id"), *[F.col(v) for v in values])
    best = batches.groupBy(*keys).agg(F.max(packed).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{v}").alias(v) for v in values])


# A kept table folds every this many batches into a snapshot, so readers
# never scan more than that many batch folders past the newest snapshot.
SNAPSHOT_EVERY = 50


def _latest_snapshot(spark: SparkSession, state_dir: str, name: str) -> int | None:
    """Batch id of the newest complete snapshot (its marker is written last)."""
    try:
        marks = spark.read.schema("upto int").json(f"{state_dir}/{name}_snapshot_marks")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return marks.agg(F.max("upto")).first()[0]


def kept_table(spark: SparkSession, state_dir: str, name: str, schema: StructType, reduce) -> DataFrame:
    """The table a stream keeps: the newest snapshot plus later batches, reduced.

    ``reduce`` turns rows carrying ``batch_id`` into the kept rows; snapshot
    rows count as written at the snapshot's batch.
    """
    batches = read_batches(spark, f"{state_dir}/{name}", schema)
    latest = _latest_snapshot(spark, state_dir, name)
    if latest is None:
        return reduce(batches)
    snapshot = (spark.read.schema(schema).parquet(f"{state_dir}/{name}_snapshots/upto={latest}")
                .withColumn("batch_id", F.lit(latest)))
    return reduce(snapshot.unionByName(batches.where(F.col("batch_id") > latest)))


def maybe_snapshot(spark: SparkSession, state_dir: str, name: str, schema: StructType, reduce,
                   batch_id: int, every: int = SNAPSHOT_EVERY) -> None:
    """After every ``every`` batches, fold the kept table into a snapshot.

    The snapshot folder is overwritten if the batch is replayed, and its
    marker is written only once the snapshot is complete.
    """
    if every <= 0 or (batch_id + 1) % every:
        return
    kept = kept_table(spark, state_dir, name, schema, reduce)
    kept.write.mode("overwrite").parquet(f"{state_dir}/{name}_snapshots/upto={batch_id}")
    (spark.createDataFrame([(batch_id,)], "upto int").write.mode("overwrite")
     .json(f"{state_dir}/{name}_snapshot_marks/upto={batch_id}"))


def logged_batch_writer(spark: SparkSession, state_dir: str, name: str, schema: StructType, reduce,
                        every: int = SNAPSHOT_EVERY):
    """``batch_writer`` into ``<state_dir>/<name>`` that also takes snapshots."""
    write = batch_writer(f"{state_dir}/{name}")

    def write_and_fold(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        maybe_snapshot(spark, state_dir, name, schema, reduce, batch_id, every)

    return write_and_fold
