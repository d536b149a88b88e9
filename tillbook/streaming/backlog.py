"""A durable table of the keys that are still to be fetched, so that none is lost between polls."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feed.listings import check_pages
from tillbook.feed.orders import resolve_line_products, get_unbound_orders
from tillbook.feed.records import (
    FETCH_ORDER,
    KEY,
    RECORD_KEY,
    ENTITY_SCHEMAS,
    validate_entities,
    sound,
)
from tillbook.operators.groups import first_per_key, last_per_key, union_all
from tillbook.operators.joins import lookup
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import ID, KEY_FIELDS, TEXT, TIME, Table
from tillbook.streaming.runner import run_available_batches
from tillbook.sync.dependencies import missing_dependencies

_FETCH_FIELDS = {**KEY_FIELDS, "ingest_ts": TIME, "response_id": ID}

# The latest valid record per key, stored because it may already resolve a late-arriving request.
LATEST_VALID_RECORD = Table(
    "answer", _FETCH_FIELDS | {"source_supplier_id": TEXT}, key=tuple(RECORD_KEY)
)
# Each unbound order's first eligible record, with its lines if one of them has an unbound item.
NEW_ORDER = Table(
    "new_order",
    _FETCH_FIELDS | {"lines": "array<struct<item_number:string>>"},
    key=tuple(RECORD_KEY),
)
# Listing entries (which have a slot) and invalid records with no later valid record yet.
PENDING_REQUEST = Table(
    "open_ask", _FETCH_FIELDS | {"slot": "int"}, key=("response_id", "slot")
)
BACKLOG = Table(
    "backlog",
    KEY_FIELDS
    | dict.fromkeys(["needed_by", "failed_attempts", "times_listed"], "bigint")
    | {"waiting_since": TIME},
    key=tuple(RECORD_KEY),
)


def track_backlog(responses: DataFrame, ledger: Ledger, folder: str) -> DataFrame:
    """Track keys that were listed or failed and not fetched since, or that a new order depends on.

    Only a later valid record clears a key, so keys never expire, whichever shops later polls cover.
    The result is independent of arrival order and batch boundaries.
    """

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        records = validate_entities(batch, list(ENTITY_SCHEMAS), ledger.settings)
        requests = materialize(_extract_requests(batch, records))
        latest_valid = materialize(
            _best(
                snapshot,
                LATEST_VALID_RECORD,
                union_all(*map(sound, records)),
                last_per_key,
                requests,
            )
        )
        orders = _best(
            snapshot, NEW_ORDER, _get_new_orders(ledger, records[-1]), first_per_key
        )
        pending = _filter_pending_requests(
            snapshot.read(PENDING_REQUEST).unionByName(requests), latest_valid
        )
        snapshot = snapshot.stage(
            merge={LATEST_VALID_RECORD: latest_valid, NEW_ORDER: orders},
            replace={PENDING_REQUEST: pending},
        )
        return snapshot.stage(replace={BACKLOG: _build_backlog(snapshot, ledger)})

    state = Snapshot.open(ledger.spark, folder)
    return run_available_batches(responses, state, process_batch, BACKLOG.name).read(
        BACKLOG
    )


def read_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest backlog published in ``folder``, for use as a poll's ``keys``."""
    return Snapshot.open(spark, folder).read(BACKLOG)


def _best(
    snapshot: Snapshot,
    table: Table,
    incoming: DataFrame,
    deduplicate: Callable,
    *extra_keys: DataFrame,
) -> DataFrame:
    """Deduplicate the new and stored rows for each key in ``incoming`` or ``extra_keys``."""
    existing = snapshot.read_keys(
        table, union_all(*(df.select(*RECORD_KEY) for df in (incoming, *extra_keys)))
    )
    return deduplicate(
        table.conform(incoming).unionByName(existing), RECORD_KEY, FETCH_ORDER
    )


def _get_new_orders(ledger: Ledger, records: DataFrame) -> DataFrame:
    orders = get_unbound_orders(ledger, records, "entity", "lines").withColumn(
        "lines",
        F.expr("transform(lines, line -> struct(line.item_number AS item_number))"),
    )
    unbound_lines = resolve_line_products(ledger, orders).where("product_id IS NULL")
    flagged = orders.join(
        unbound_lines.selectExpr(*KEY, "true AS waits").distinct(), KEY, "left"
    )
    return flagged.withColumn("lines", F.when(F.col("waits"), F.col("lines")))


def _extract_requests(batch: DataFrame, records: list[DataFrame]) -> DataFrame:
    listed = (
        check_pages(batch)
        .where("reason IS NULL")
        .withColumn("verdicts", F.coalesce("verdicts", F.array()))
        .selectExpr("*", "posexplode(arrays_zip(listed, verdicts)) AS (slot, entry)")
        .where(
            "entry.listed IS NOT NULL AND (entity != 'order' OR entry.verdicts = 'eligible')"
        )
        .withColumn("external_id", F.col("entry.listed"))
    )
    failed = (df.where("reason IS NOT NULL") for df in records)
    return union_all(*map(PENDING_REQUEST.conform, (listed, *failed)))


def _filter_pending_requests(requests: DataFrame, latest_valid: DataFrame) -> DataFrame:
    """Return requests with no later valid record. Earlier batches cannot resolve a pending one."""
    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    latest_valid = latest_valid.selectExpr(*RECORD_KEY, f"{sort_key} AS answered")
    pending = lookup(requests, latest_valid, RECORD_KEY).where(
        f"coalesce(answered <= {sort_key}, true)"
    )
    return pending.drop("answered").distinct()


def _build_backlog(snapshot: Snapshot, ledger: Ledger) -> DataFrame:
    def read_records(table: Table, condition: str) -> DataFrame:
        return snapshot.read(table).where(condition).selectExpr("*", "NULL AS reason")

    dependencies = missing_dependencies(
        ledger,
        read_records(NEW_ORDER, "lines IS NOT NULL").withColumn(
            "is_eligible", F.lit(True)
        ),
        read_records(LATEST_VALID_RECORD, "entity = 'item'"),
        read_records(LATEST_VALID_RECORD, "entity = 'supplier'"),
    )
    return (
        union_all(snapshot.read(PENDING_REQUEST), dependencies.where("NOT available"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr("coalesce(max(needed_by), 0) AS needed_by"),
            F.expr("count(response_id) - count(slot) AS failed_attempts"),
            F.expr("count(slot) AS times_listed"),
            F.expr("min(ingest_ts) AS waiting_since"),
        )
    )
