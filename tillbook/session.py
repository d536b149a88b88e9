"""Helpers for Spark sessions, shared scratch storage and lineage truncation."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No job adds classes at runtime, and the class lookups slow down every codegen stage.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark renders the full query plan for its listeners after every adaptive execution step.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Results do not depend on any of its settings."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply defaults for unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder.

    Within a streaming micro-batch, paths go under ``batches/<query id>/<batch id>``. Nothing reads
    that folder once the batch is published, so it can be cleaned up while the stream is running.
    """
    sc = spark.sparkContext
    parent = get_shared_folder(spark)
    if batch_id := sc.getLocalProperty("streaming.sql.batchId"):
        parent += f"/batches/{sc.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, so they survive executor loss.

    Spark has size statistics for a Parquet table but not for a checkpoint, so it can broadcast a
    small one instead of shuffling the other side of a join. It can also prune unused columns.
    """
    path = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    futures = start(spark, actions)
    wait(futures)
    return [future.result() for future in futures]


def start(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[Future[T]]:
    """Submit actions like ``run_concurrently``, but return their futures without blocking."""
    pool = ThreadPoolExecutor(max_workers=32)
    futures = [
        pool.submit(inheritable_thread_target(spark)(action)) for action in actions
    ]
    pool.shutdown(wait=False)
    return futures


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition input from a few files across all cores before expensive per-row work.

    Spark divides such files into one split per core, but a single row group may hold all their
    rows. Input with at least one file per core, or too large for one split per core, is not
    shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or not 0 < (num_files := len(rows.inputFiles())) < num_cores:
        return rows
    # The remainder at the end of each file may add one extra split.
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() <= num_cores + num_files
        else rows
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are serialized with the tasks that run them.

    Executors then need numpy and pyarrow, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
