"""Streaming queries over the shops' landed feed responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import IS_NEWER_THAN_APPLIED
from tillbook.feed.orders import aggregate_order_states
from tillbook.feed.records import (
    KEY,
    ENTITY_SCHEMAS,
    validate_records,
    get_latest_valid_records,
    get_new_rejected_records,
)
from tillbook.functions.columns import sum_array
from tillbook.functions.money import PRICE
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.groups import union_all
from tillbook.session import materialize
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import FEED_RESPONSE, ID, QUARANTINE, TEXT, TIME, Table
from tillbook.streaming.dedup import deduplicate_stream
from tillbook.streaming.runner import upsert_aggregate, run_available_batches
from tillbook.sync.catalog import ITEM_FIELDS
from tillbook.sync.run import sync_feed

IS_KNOWN_ENTITY = f"entity IN {tuple(ENTITY_SCHEMAS)}"

DISTINCT_RECORD = Table(
    "distinct_record",
    FEED_RESPONSE.columns | {"body_sha256": TEXT},
    key=("backend_id", "entity", "external_id", "body_sha256"),
)
CURRENT_ITEM = Table(
    "current_item",
    {
        "backend_id": ID,
        "external_id": TEXT,
        "response_id": ID,
        "name": TEXT,
        "code": TEXT,
        "list_price": PRICE,
        "cost": PRICE,
        "source_supplier_id": TEXT,
        "updated_ts": TIME,
        "sync_ts": TIME,
    },
    key=tuple(KEY),
)
ORDER_STATUS = Table(
    "order_status",
    {
        "backend_id": ID,
        "external_id": TEXT,
        "status": TEXT,
        "name": TEXT,
        "quantity": QUANTITY_TOTAL,
        "cancel_ts": TIME,
    },
    key=tuple(KEY),
)

# SQL expressions for each response's contribution to the hourly metrics.
HEALTH_COUNTS = {
    "response_count": "1",
    "page_count": f"int({IS_KNOWN_ENTITY} AND page IS NOT NULL)",
    "record_count": f"int({IS_KNOWN_ENTITY} AND external_id IS NOT NULL)",
    "http_errors": "int(http_status != 200)",
    "unsound_records": "0",
    "body_bytes": "coalesce(octet_length(body), 0)",
}
FEED_HEALTH = Table(
    "feed_health",
    {"backend_id": ID, "entity": TEXT, "window_start": TIME}
    | dict.fromkeys(HEALTH_COUNTS, "bigint"),
    key=("backend_id", "entity", "window_start"),
)


def sync_stream(responses: DataFrame, ledger: Ledger, run_time: datetime) -> Ledger:
    """Run the whole import on each batch, publishing one ledger version per batch."""

    def process_batch(current_ledger: Ledger, batch: DataFrame) -> Ledger:
        # A batch arrives as opaque rows that each step would decode in full, with parallelism limited
        # to its non-empty partitions. Materializing it enables column pruning and uses all cores.
        return sync_feed(current_ledger, materialize(batch), run_time).ledger

    return run_available_batches(responses, ledger, process_batch, "sync")


def hash_record_bodies(responses: DataFrame) -> DataFrame:
    """Return the fetched records that have a body, valid or not, with ``body_sha256`` added."""
    return responses.where(
        f"{IS_KNOWN_ENTITY} AND external_id IS NOT NULL AND http_status = 200 AND body IS NOT NULL"
    ).withColumn("body_sha256", F.sha2("body", 256))


def deduplicate_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Deduplicate responses from overlapping polls by key and body hash, and store the result."""
    return run_available_batches(
        deduplicate_stream(hash_record_bodies(responses), list(DISTINCT_RECORD.key)),
        Snapshot.open(responses.sparkSession, folder),
        lambda snapshot, batch: snapshot.stage(append={DISTINCT_RECORD: batch}),
        DISTINCT_RECORD.name,
    ).read(DISTINCT_RECORD)


def upsert_items(
    responses: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each item's most recently fetched state, and quarantine invalid records."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        records = materialize(validate_records(batch, "item", settings))
        existing = snapshot.read_keys(CURRENT_ITEM, records)
        updates = (
            get_latest_valid_records(records, *ITEM_FIELDS, "updated_ts")
            .join(
                existing.selectExpr(*KEY, "sync_ts", "response_id AS applied_id"),
                KEY,
                "left",
            )
            .where(IS_NEWER_THAN_APPLIED)
            .withColumn("sync_ts", F.col("ingest_ts"))
        )
        return snapshot.stage(
            merge={CURRENT_ITEM: updates},
            append={QUARANTINE: get_new_rejected_records(snapshot, records)},
        )

    items = responses.where("entity = 'item'")
    state = Snapshot.open(responses.sparkSession, folder)
    return run_available_batches(items, state, process_batch, CURRENT_ITEM.name).read(
        CURRENT_ITEM
    )


def track_order_status(
    responses: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each order's status: ``waiting``, ``live``, ``cancelled`` or ``born_cancelled``."""
    records = validate_records(responses, "order", settings).withColumn(
        "quantity", sum_array("lines.quantity", QUANTITY_TOTAL)
    )
    statuses = aggregate_order_states(
        records, "name", "quantity", "cancel_ts"
    ).selectExpr(
        *KEY,
        """CASE WHEN first IS NULL THEN 'waiting'
                WHEN first.cancel_ts IS NOT NULL THEN 'born_cancelled'
                WHEN cancel_ts IS NOT NULL THEN 'cancelled'
                ELSE 'live' END AS status""",
        "first.name",
        "first.quantity",
        "cancel_ts",
    )
    return upsert_aggregate(statuses, ORDER_STATUS, folder)


def track_feed_health(responses: DataFrame, folder: str) -> DataFrame:
    """Track hourly counts of responses and failures per shop and entity."""
    dimension_cols = ["backend_id", "entity", "ingest_ts"]
    response_counts = responses.selectExpr(
        "id AS response_id",
        *dimension_cols,
        *(f"{expr} AS {name}" for name, expr in HEALTH_COUNTS.items()),
    )
    invalid_counts = (
        validate_records(responses, entity)
        .where("reason != 'http_error'")
        .selectExpr("response_id", *dimension_cols, "1 AS unsound_records")
        for entity in ENTITY_SCHEMAS
    )
    hourly_counts = (
        deduplicate_stream(
            union_all(response_counts, *invalid_counts),
            ["response_id", "unsound_records"],
        )
        .groupBy("backend_id", "entity", F.window("ingest_ts", "1 hour"))
        .agg(*(F.sum(name).alias(name) for name in HEALTH_COUNTS))
    )
    hourly_counts = hourly_counts.withColumn("window_start", F.col("window.start"))
    return upsert_aggregate(hourly_counts, FEED_HEALTH, folder)
