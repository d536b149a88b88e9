"""Plans that backfill each stream from a stored table, in several micro-batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillbook.feed.bindings import summarize_bindings
from tillbook.plans.close import RUN_TIME, read_landed_responses, working_ledger
from tillbook.session import new_scratch_folder
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import FEED_RESPONSE, PAYMENT, STOCK_MOVE, Table
from tillbook.streaming import backlog, feed, moves, order_actions, overlap, payments
from tillbook.streaming.runner import replay_in_order, replay_as_stream

NUM_BATCHES = 3


def storefront_sync_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Replay the feed in batches in fetch order, restarting the import after each batch.

    Returns a summary of every key that is bound after the last batch.
    """
    initial_ledger = ledger = working_ledger(spark, data_folder)
    for stream in _replay_feed_in_order(spark, data_folder):
        ledger = feed.sync_stream(stream, ledger, RUN_TIME)
    return summarize_bindings(initial_ledger, ledger)


def replay_dedup_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate the responses and return the distinct body hashes for each key."""
    deduplicated = feed.deduplicate_responses(
        _replay_table(spark, data_folder, FEED_RESPONSE), _new_output_folder(spark)
    )
    return deduplicated.select(*feed.DISTINCT_RECORD.key)


def overlap_dedup_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the records emitted after deduplicating within a 48-hour watermark."""
    output_folder = _new_output_folder(spark)
    *_, snapshot = (
        overlap.deduplicate_within_watermark(stream, output_folder)
        for stream in _replay_feed_in_order(spark, data_folder)
    )
    return snapshot.read(overlap.EMITTED_RECORD).selectExpr(
        "id AS response_id",
        "backend_id",
        "entity",
        "external_id",
        "ingest_ts",
        "body_sha256",
    )


def order_action_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the action for each order record: import, cancel or no change."""
    ledger = Ledger.open(spark, data_folder)
    output_folder = _new_output_folder(spark)
    streams = _replay_feed_in_order(spark, data_folder)
    *_, action_log = (
        order_actions.log_order_actions(stream, ledger, output_folder)
        for stream in streams
    )
    return action_log


def item_upsert_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the items and return the latest fetched state of each."""
    return feed.upsert_items(
        _replay_table(spark, data_folder, FEED_RESPONSE), _new_output_folder(spark)
    )


def order_lifecycle_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the status of each shop order: waiting, live or cancelled."""
    return feed.track_order_status(
        _replay_table(spark, data_folder, FEED_RESPONSE), _new_output_folder(spark)
    )


def feed_health_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return hourly response and failure counts per shop and entity."""
    return feed.track_feed_health(
        _replay_table(spark, data_folder, FEED_RESPONSE), _new_output_folder(spark)
    )


def fetch_backlog_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the listed, failed or required keys that are still waiting to be fetched."""
    stream = _replay_table(spark, data_folder, FEED_RESPONSE)
    return backlog.track_backlog(
        stream, Ledger.open(spark, data_folder), _new_output_folder(spark)
    )


def invoice_residual_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each customer invoice's outstanding balance after all payments have arrived."""
    stream = _replay_table(spark, data_folder, PAYMENT)
    return payments.track_residuals(
        stream, Ledger.open(spark, data_folder), _new_output_folder(spark)
    )


def return_matching_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match customer returns to their original shipments within a 30-day window."""
    return moves.match_returns(
        _replay_table(spark, data_folder, STOCK_MOVE), _new_output_folder(spark)
    )


def store_shipments_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute rolling seven-day shipped and returned quantities per store."""
    return moves.track_store_shipments(
        _replay_table(spark, data_folder, STOCK_MOVE), _new_output_folder(spark)
    )


def _replay_feed_in_order(spark: SparkSession, data_folder: str) -> Iterator[DataFrame]:
    responses = read_landed_responses(spark, data_folder)
    return replay_in_order(FEED_RESPONSE, responses, "ingest_ts", NUM_BATCHES)


def _replay_table(spark: SparkSession, data_folder: str, table: Table) -> DataFrame:
    return replay_as_stream(spark, table, table.path_in(data_folder), NUM_BATCHES)


def _new_output_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "stream")
