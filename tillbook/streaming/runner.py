"""Helpers for running streaming queries with exactly-once batch semantics."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillbook.functions.dates import epoch_micros
from tillbook.session import new_scratch_folder, session_defaults
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import Table

S = TypeVar("S", bound=Snapshot)

# State that never expires must be stored on disk rather than on the executors' heaps.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream, oldest file first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def replay_as_stream(
    spark: SparkSession, table: Table, path: str, batches: int
) -> DataFrame:
    """Replay a stored table as an unordered stream of about ``batches`` batches, for a backfill.

    The rows are copied to scratch space, in files no larger than one batch. To stream a folder
    in place, use ``read_file_stream``.
    """
    df = table.read(spark, path)
    landing_folder = new_scratch_folder(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        landing_folder
    )
    num_files = (
        table.read(spark, landing_folder)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    return read_file_stream(
        spark, table, landing_folder, math.ceil(num_files / batches)
    )


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split rows into consecutive time ranges of similar row count, for an ordered backfill."""
    time_micros = F.expr(epoch_micros(time_col))
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = sorted(
        set(df.select(F.percentile_approx(time_micros, quantiles)).first()[0] or ())
    )
    return [
        df.where((time_micros > start) & (time_micros <= end))
        for start, end in pairwise([-(2**62), *boundaries, 2**62])
    ]


def replay_in_order(
    table: Table, df: DataFrame, time_col: str, num_splits: int
) -> Iterator[DataFrame]:
    """Append time ranges to a landing folder in order, yielding the folder's stream after each."""
    landing_folder = new_scratch_folder(df.sparkSession, "landing")
    for split_df in split_by_time(df, time_col, num_splits):
        split_df.write.mode("append").parquet(landing_folder)
        yield read_file_stream(df.sparkSession, table, landing_folder)


def run_available_batches(
    stream: DataFrame,
    state: S,
    process_batch: Callable[[S, DataFrame], S],
    name: str,
    output_mode: str = "append",
    report: Callable[[S, list[StreamingQueryProgress]], S] | None = None,
) -> S:
    """Apply each currently available batch to ``state`` and publish it, then stop.

    A batch's id is published with its changes, which makes writes idempotent. If a run stops after
    publishing but before Spark commits its checkpoint, the replayed batch is detected and skipped.

    Args:
        process_batch: stages one batch's changes.
        name: separates this stream's checkpoint from those of others writing to the same folder.
        report: stages Spark's progress metrics for completed batches, even if a later one fails.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = state.latest()
        last_batch_key = (
            f"last_batch.{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if batch_id > snapshot.notes.get(last_batch_key, -1):
            process_batch(snapshot, batch).stage(
                notes={last_batch_key: batch_id}
            ).publish()
        else:
            # Spark only commits the batch's state store updates when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{state.writable_folder}/_progress/{name}")
        .trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with session_defaults(spark, ROCKSDB_STATE_CONF):
        query, finished = writer.start(), {}
    try:
        _await_batches(query, finished)
    finally:
        if report and finished:
            report(state.latest(), list(finished.values())).publish()
    return state.latest()


def upsert_aggregate(aggregated: DataFrame, table: Table, folder: str) -> DataFrame:
    """Upsert each batch's updated rows from a streaming aggregation into a stored table."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        return snapshot.stage(merge={table: batch})

    state = Snapshot.open(aggregated.sparkSession, folder)
    return run_available_batches(
        aggregated, state, process_batch, table.name, output_mode="update"
    ).read(table)


def _await_batches(
    query: StreamingQuery, finished: dict[int, StreamingQueryProgress]
) -> None:
    """Await termination, polling progress into ``finished`` as Spark keeps only recent updates."""
    is_terminated = False
    while not is_terminated:
        try:
            is_terminated = query.awaitTermination(5)
        finally:
            completed = (
                progress
                for progress in query.recentProgress
                if "addBatch" in progress.durationMs
            )
            finished.update((progress.batchId, progress) for progress in completed)
