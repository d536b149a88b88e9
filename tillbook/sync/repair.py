"""Import records by key to repair quarantined records or refresh ones that appear up to date."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import NO_ID, get_bindings, get_bound_sales
from tillbook.feed.orders import HAS_NAME
from tillbook.feed.records import FETCH_ORDER, KEY, RECORD_KEY, validate_records
from tillbook.operators.groups import last_per_key, union_all
from tillbook.operators.joins import semi_join
from tillbook.session import run_concurrently, materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import UNREPAIRED_KEY
from tillbook.sync.cancellation import cancelled_sales
from tillbook.sync.catalog import import_products, import_suppliers
from tillbook.sync.dependencies import needed_items, needed_suppliers
from tillbook.sync.ids import ALL_ID_SPACES, IdAllocator
from tillbook.sync.orders import CANCELS_SALE, import_orders
from tillbook.sync.outcome import Outcome
from tillbook.sync.run import ENTITIES, derive_documents, note_cancellations

# Maps record keys to their responses. See ``make_landed_fetcher`` and ``polling.fetch_records``.
ResponseFetcher = Callable[[DataFrame], DataFrame]


class _FetchResult(NamedTuple):
    """One entity's keys, raw responses, latest valid record per key, and invalid records."""

    keys: DataFrame
    responses: DataFrame
    answers: DataFrame
    unsound: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.answers.unionByName(self.unsound)


def make_landed_fetcher(responses: DataFrame) -> ResponseFetcher:
    """Return a fetcher that looks up keys in previously landed responses."""
    return lambda keys: semi_join(responses, keys, RECORD_KEY)


def repair_records(
    ledger: Ledger,
    keys: DataFrame,
    fetcher: ResponseFetcher,
    run_time: datetime,
    force: bool = False,
) -> Outcome:
    """Stage an import of only ``keys``, preceded by any unbound items and suppliers they reference.

    Each key is imported from its latest valid record. An unbound order needs only a display number
    to be imported with all its documents; a bound order can only be cancelled. Keys that are
    rejected or have no valid record stay in the ``unrepaired_key`` table until a later repair
    succeeds. Cursors are not advanced.

    The outcome has one row per key: whether it was ``requested``, the ``response_id`` of its latest
    valid record, the ``action``, and the existing or matched ``ledger_id``.

    Args:
        keys: DataFrame with ``backend_id``, ``entity`` and ``external_id`` columns.
        force: also rewrite the items and suppliers that have not changed since their last sync.
    """
    requested_keys = materialize(keys.select(*RECORD_KEY).dropna().distinct())

    def fetch_entity(entity: str, *dependency_keys: DataFrame) -> _FetchResult:
        entity_keys = requested_keys.where(F.col("entity") == entity).withColumn(
            "requested", F.lit(True)
        )
        keys_to_fetch = materialize(
            union_all(entity_keys, *dependency_keys)
            .groupBy(*KEY, F.lit(entity).alias("entity"))
            .agg(F.expr("count(requested) > 0 AS requested"))
        )
        responses = materialize(fetcher(keys_to_fetch))
        records = materialize(validate_records(responses, entity, ledger.settings))
        latest_valid = last_per_key(records.where("reason IS NULL"), KEY, FETCH_ORDER)
        latest_valid = (
            _override_eligibility(ledger, latest_valid)
            if entity == "order"
            else latest_valid
        )
        return _FetchResult(
            keys_to_fetch,
            responses,
            materialize(latest_valid),
            records.where("reason IS NOT NULL"),
        )

    orders = fetch_entity("order")
    item_keys = needed_items(
        ledger, orders.answers.withColumn("is_eligible", F.lit(True))
    )
    items = fetch_entity("item", item_keys.where(F.col("external_id") != NO_ID))
    suppliers = fetch_entity("supplier", needed_suppliers(ledger, items.answers))

    base_ledger = ledger.stage(notes=IdAllocator(ledger, *ALL_ID_SPACES).notes)
    supplier_outcome, product_outcome, match_outcome = run_concurrently(
        ledger.spark,
        [
            lambda: import_suppliers(base_ledger, suppliers.records, force),
            lambda: import_products(base_ledger, items.records, force),
            lambda: note_cancellations(base_ledger, orders.records),
        ],
    )
    staged_ledger = base_ledger.combined(
        supplier_outcome.ledger, product_outcome.ledger, match_outcome.ledger
    )
    order_import = import_orders(
        staged_ledger, match_outcome.rows, orders.records, orders.responses
    )
    cancellations = semi_join(
        cancelled_sales(staged_ledger),
        match_outcome.rows.where(CANCELS_SALE),
        "sale_id",
    )
    final_ledger = derive_documents(
        order_import.ledger, order_import.sales, cancellations, run_time
    )

    decisions = (supplier_outcome.rows, product_outcome.rows, order_import.decisions)
    bindings = (get_bindings(ledger, entity) for entity in ENTITIES)
    results = materialize(
        union_all(
            *map(_build_repair_results, (suppliers, items, orders), decisions, bindings)
        )
    )
    unprocessed_keys = ledger.read(UNREPAIRED_KEY).join(
        results, RECORD_KEY, "left_anti"
    )
    unrepaired_keys = union_all(unprocessed_keys, results.where("reason IS NOT NULL"))
    return Outcome(
        final_ledger.stage(replace={UNREPAIRED_KEY: unrepaired_keys}),
        results.drop("reason"),
    )


def _override_eligibility(ledger: Ledger, orders: DataFrame) -> DataFrame:
    """Mark explicitly requested orders as eligible if they are bound or have a display number."""
    joined_df = orders.join(
        get_bound_sales(ledger).select(*KEY, "sale_id"), KEY, "left"
    )
    is_eligible = F.expr(f"sale_id IS NOT NULL OR coalesce({HAS_NAME}, false)")
    return joined_df.withColumn("is_eligible", is_eligible).drop("sale_id")


def _build_repair_results(
    fetched: _FetchResult, decisions: DataFrame, bound: DataFrame
) -> DataFrame:
    return (
        fetched.keys.join(fetched.answers.select(*KEY, "response_id"), KEY, "left")
        .join(
            decisions.selectExpr(*KEY, "action AS done", "ledger_id AS decided_id"),
            KEY,
            "left",
        )
        .join(bound, KEY, "left")
        .selectExpr(
            *RECORD_KEY,
            "requested",
            "response_id",
            "decode(done, NULL, 'unavailable', 'ineligible', 'rejected', done) AS action",
            "coalesce(decided_id, ledger_id) AS ledger_id",
            """decode(done, NULL, 'no_sound_record', 'ineligible', 'no_display_number',
                      'rejected', 'unknown_item') AS reason""",
        )
    )
