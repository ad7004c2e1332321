"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles hot keys; the session clock is UTC so
    wall-clock text parses the same everywhere.  On a cluster the master and
    resources come from ``spark-submit``; ``master`` is for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is read from ``spark.checkpoint.dir``, so the same job finds
    its earlier state after a restart.  Only a local-mode session may leave it
    unset: driver and executors then share a disk, and the context's checkpoint
    folder or a fresh temporary one will do.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    base = base or sc.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and iterative ML fits can cut lineage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder, unique to this run, under the shared location."""
    return shared_dir(spark, "quarry-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared location and read it back.

    The plan that made it isn't run again, a lost executor loses nothing, and the planner
    knows the table's real size: it broadcasts a small one and splits hot keys of a large one.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RunTables:
    """Tables that one run writes under the shared location and removes when it is done with them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, as ``stored`` does."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        for name in names:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
