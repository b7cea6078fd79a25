"""Session settings and the shared storage folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions; the UI stays off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join reuse a hash partitioning on a subset of its keys: the
    # zero-filled grid is partitioned by item and keeps that placement through
    # the join to the monthly measures. Safe here because every such subset
    # (an item) bounds its group by months x shops.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "retailcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh folder of its own, which is then
    registered as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder does not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="retailcast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the storage root for one run of a job."""
    root = storage_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_passing: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``materialize`` writes inside this block are deleted at its end, so
    no frame that reads them may leave it. Blocks may be nested."""
    paths: list[str] = []
    token = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in paths:
            delete_written(spark, path)


def delete_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "stage"):
    """Write the frame as Parquet to a fresh folder under the storage root and
    read it back: the lineage is cut, the rows are computed once, and a lost
    executor re-reads the table instead of recomputing its inputs."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    if _passing.get() is not None:
        _passing.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
