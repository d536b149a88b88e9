"""A state machine per shop order, which turns its records into a log of actions.

An order is ``unknown`` until an eligible record imports it, then ``live`` until one moves it to the
terminal ``cancelled`` state. A cancellation can arrive at any time, so the state never expires.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import get_bound_sales
from tillbook.feed.records import KEY, validate_records, sound
from tillbook.functions.dates import epoch_micros
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.session import materialize, session_defaults, register_pickle_by_value
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import ID, TEXT, TIME, Table
from tillbook.streaming.dedup import deduplicate_stream
from tillbook.streaming.runner import run_available_batches

register_pickle_by_value(__name__)

ORDER_ACTION = Table(
    "order_action",
    {
        "response_id": ID,
        "backend_id": ID,
        "external_id": TEXT,
        "action": TEXT,
        "state": TEXT,
        "cancel_ts": TIME,
    },
    key=("response_id",),
)

# By default RocksDB preallocates megabytes of disk on opening each of a partition's two state stores.
_NO_PREALLOCATION_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}

_SORT_KEY = "struct(fetched, response_id)"


def log_order_actions(responses: DataFrame, ledger: Ledger, folder: str) -> DataFrame:
    """Append one row per valid order response to the log in ``folder``, and return the whole log.

    The ``action`` is ``import``, ``cancel``, ``skip`` or, for an ineligible record, ``ignore``. An
    order already in the ledger starts from its sale's state. Within a batch, records are applied in
    fetch order. Late records are applied on arrival, because the log is append-only.

    Only the first record of each kind can change an order's state. An aggregation finds those and
    is joined back to the records, so a skewed order key does not overload a task.
    """
    records = sound(validate_records(responses, "order", ledger.settings)).selectExpr(
        *KEY,
        "response_id",
        "cancel_ts",
        f"{epoch_micros('ingest_ts')} AS fetched",
        "IF(is_eligible, IF(cancel_ts IS NULL, 'sent', 'cancelled'), 'ineligible') AS says",
    )
    # All three branches of the union reuse this shuffle, so each body is decoded once.
    records = records.repartition(
        int(ledger.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # A union keeps the column aliases of its first branch and drops those of the others. Re-alias
    # the first branch here, or its shuffle would differ and not be reused.
    new_records = deduplicate_stream(records, ["response_id"]).toDF(*records.columns)
    combined = union_all(
        new_records.withColumn("part", F.lit("unlogged")),
        records.withColumn("part", F.lit("landed")),
        _get_opening_states(records, ledger).withColumn("part", F.lit("opening")),
    )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        return snapshot.stage(
            append={ORDER_ACTION: _derive_actions(materialize(batch))}
        )

    action_log = Snapshot.open(ledger.spark, folder)
    with session_defaults(ledger.spark, _NO_PREALLOCATION_CONF):
        return run_available_batches(
            combined, action_log, process_batch, ORDER_ACTION.name, "update"
        ).read(ORDER_ACTION)


def compute_state_transitions(batch: DataFrame) -> DataFrame:
    """Return each order's ``opening`` state and the sort keys of its import and cancellation."""

    def first_match_expr(condition: str) -> str:
        return f"min_by({_SORT_KEY}, IF({condition}, struct(fetched IS NULL, {_SORT_KEY}), NULL))"

    first_eligible = first_match_expr("says != 'ineligible'")
    first_cancelled = first_match_expr("says = 'cancelled'")
    return batch.groupBy(*KEY).agg(
        F.expr("max(opening) AS opening"),
        F.expr(f"IF(max(opening) = 'unknown', {first_eligible}, NULL) AS imported"),
        F.expr(
            f"IF(max(opening) != 'cancelled', {first_cancelled}, NULL) AS cancelled"
        ),
    )


def _get_opening_states(records: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the state of each order in a batch as of the start of that batch.

    Per order, the state store holds the batch ids of its first eligible record and its first
    cancellation, and its ledger status at the time it left the ``unknown`` state.
    """
    sales = get_bound_sales(ledger).selectExpr(
        *KEY, "is_cancelled IS TRUE AS is_cancelled"
    )
    record_kinds = records.mapInArrow(
        _deduplicate_by_order_and_kind,
        "backend_id bigint, external_id string, says string, batch bigint",
    )
    is_known = "is_cancelled IS NOT NULL OR says != 'ineligible'"
    history = (
        record_kinds.join(materialize(sales), KEY, "left")
        .groupBy(*KEY)
        .agg(
            F.expr(
                f"min_by(is_cancelled, IF({is_known}, batch, NULL)) AS sale_was_cancelled"
            ),
            F.expr("min(IF(says != 'ineligible', batch, NULL)) AS sent_in"),
            F.expr("min(IF(says = 'cancelled', batch, NULL)) AS cancelled_in"),
            F.expr("max(batch) AS batch"),
        )
    )
    opening_state = """CASE WHEN sale_was_cancelled OR cancelled_in < batch THEN 'cancelled'
                      WHEN sale_was_cancelled IS NOT NULL OR sent_in < batch THEN 'live'
                      ELSE 'unknown' END"""
    return history.selectExpr(*KEY, f"{opening_state} AS opening")


def _deduplicate_by_order_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and add the micro-batch id, which SQL does not expose."""
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    for batch in batches:
        record_kinds = (
            pa.table(batch).group_by([*KEY, "says"], use_threads=False).aggregate([])
        )
        yield from record_kinds.append_column(
            "batch", pa.repeat(batch_id, len(record_kinds))
        ).to_batches()


def _derive_actions(batch: DataFrame) -> DataFrame:
    """Derive each new record's action and state from the latest transition at or before it."""
    transitions = compute_state_transitions(batch.where("part != 'unlogged'"))
    records = lookup(
        batch.where("part = 'unlogged'").drop("opening"), transitions, KEY, "inner"
    )
    last_transition = f"""CASE WHEN cancelled <= {_SORT_KEY} THEN cancelled
                    WHEN imported <= {_SORT_KEY} THEN imported END"""
    is_transition = "last.response_id <=> response_id"
    action = "CASE last WHEN imported THEN 'import' WHEN cancelled THEN 'cancel' END"
    state = "CASE last WHEN cancelled THEN 'cancelled' WHEN imported THEN 'live' ELSE opening END"
    return records.withColumn("last", F.expr(last_transition)).selectExpr(
        "response_id",
        *KEY,
        f"IF({is_transition}, {action}, IF(says = 'ineligible', 'ignore', 'skip')) AS action",
        f"{state} AS state",
        f"IF({is_transition}, cancel_ts, NULL) AS cancel_ts",
    )
