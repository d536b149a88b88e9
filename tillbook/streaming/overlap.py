"""Deduplication of overlapping polls, using a watermark to keep state bounded."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillbook.functions.dates import epoch_micros
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lacking
from tillbook.session import materialize
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import Table
from tillbook.streaming.dedup import first_in_task
from tillbook.streaming.feed import DISTINCT_RECORD, hash_record_bodies
from tillbook.streaming.runner import run_available_batches

EMITTED_RECORD = Table("passed_record", DISTINCT_RECORD.columns)
# Records behind the watermark, whose duplicates may have been evicted from state. They are not
# emitted, but are stored here so that they are not lost.
LATE_RECORD = Table("late_record", DISTINCT_RECORD.columns)
# The number of state rows (key and body hash) retained and evicted by each batch.
STATE_METRICS = Table(
    "memory_use",
    dict.fromkeys(["batch_id", "held", "forgotten"], "bigint"),
    key=("batch_id",),
)

_DEDUP_KEY = list(DISTINCT_RECORD.key)


def deduplicate_within_watermark(
    responses: DataFrame, folder: str, window: timedelta = timedelta(hours=48)
) -> Snapshot:
    """Append each record to ``passed_record`` unless a duplicate within ``window`` was emitted.

    Duplicates have the same key and body. The watermark uses ``ingest_ts``, never the timestamps in
    a body, with a delay of ``window``. An entry is evicted once the watermark is ``window`` past it,
    so state holds about two windows of hashes. ``feed.deduplicate_responses`` never evicts state.
    """
    window_seconds = -(-window // timedelta(seconds=1))
    if window_seconds < 1:
        raise ValueError("the window must be positive")
    records = hash_record_bodies(responses).withColumn(
        "fetched", F.expr(epoch_micros("ingest_ts"))
    )
    deduplicated = (
        records.withColumn("period", F.expr(f"fetched div {window_seconds * 10**6}"))
        .transform(first_in_task, [*_DEDUP_KEY, "period"])
        .withColumn("event_time", F.timestamp_micros("fetched"))
        .withWatermark("event_time", f"{window_seconds} seconds")
        .dropDuplicatesWithinWatermark(_DEDUP_KEY)
        .select(*records.columns, F.lit(True).alias("is_passed"))
    )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        batch = materialize(batch)
        watermark = snapshot.notes.get("horizon", 0)
        emitted = batch.where("is_passed")
        late = lacking(
            batch.where(F.col("fetched") <= watermark), emitted, _DEDUP_KEY
        ).distinct()
        max_event_time = batch.agg(F.max("fetched")).first()[0] or 0
        return snapshot.stage(
            append={EMITTED_RECORD: emitted},
            merge={LATE_RECORD: late},
            notes={"horizon": max(watermark, max_event_time - window_seconds * 10**6)},
        )

    def stage_metrics(
        snapshot: Snapshot, batches: list[StreamingQueryProgress]
    ) -> Snapshot:
        metrics = [
            (progress.batchId, operator.numRowsTotal, operator.numRowsRemoved)
            for progress in batches
            for operator in progress.stateOperators
        ]
        return snapshot.stage(
            merge={
                STATE_METRICS: snapshot.spark.createDataFrame(
                    metrics, STATE_METRICS.schema
                )
            }
        )

    state = Snapshot.open(responses.sparkSession, folder)
    return run_available_batches(
        union_all(deduplicated, records),
        state,
        process_batch,
        EMITTED_RECORD.name,
        report=stage_metrics,
    )
