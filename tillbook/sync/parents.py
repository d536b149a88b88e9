"""Import new orders after their parent items and suppliers, optionally refreshing bound parents."""

from pyspark.sql import DataFrame

from tillbook.feed.bindings import NO_ID, get_bindings
from tillbook.feed.records import (
    KEY,
    RECORD_KEY,
    validate_entities,
    get_latest_valid_records,
)
from tillbook.operators.groups import union_all
from tillbook.operators.joins import semi_join
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import UNREPAIRED_KEY
from tillbook.sync.catalog import import_products, import_suppliers
from tillbook.sync.dependencies import needed_items, needed_suppliers
from tillbook.sync.orders import import_orders, match_orders, with_waiting_orders
from tillbook.sync.outcome import Outcome
from tillbook.sync.run import ENTITIES


def import_with_parents(
    ledger: Ledger, responses: DataFrame, refresh: bool = False
) -> Outcome:
    """Stage the new orders in ``responses`` as drafts, after importing their parent records.

    Parents are the items on those orders' lines and the suppliers of any items not skipped. Only
    these parents are imported, each from its latest valid record. A parent with no valid record is
    marked ``unavailable`` and stays in the ``unrepaired_key`` table until a later import finds one.

    The outcome has one row per processed parent key: the record's ``response_id``, the ``action``,
    the existing or matched ``ledger_id``, the number of dependent orders or items (``needed_by``),
    and the ``sync_ts`` after the import.

    Args:
        refresh: also process bound parents. Updates are not forced, so unchanged items are still
            skipped.
    """
    responses = with_waiting_orders(ledger, responses)
    suppliers, items, orders = validate_entities(responses, ENTITIES, ledger.settings)

    item_keys = needed_items(ledger, orders, bound_too=refresh).where(
        f"external_id != '{NO_ID}'"
    )
    item_keys = materialize(item_keys)
    items = materialize(semi_join(items, item_keys, KEY))
    product_outcome = import_products(ledger, items)
    unskipped_items = product_outcome.rows.where("action != 'skipped'")
    supplier_keys = materialize(
        needed_suppliers(ledger, unskipped_items, bound_too=refresh)
    )
    suppliers = materialize(semi_join(suppliers, supplier_keys, KEY))
    supplier_outcome = import_suppliers(ledger, suppliers)

    staged_ledger = ledger.combined(supplier_outcome.ledger, product_outcome.ledger)
    final_ledger = import_orders(
        staged_ledger, match_orders(staged_ledger, orders), orders, responses
    ).ledger

    def build_results(
        entity: str, keys: DataFrame, records: DataFrame, decisions: DataFrame
    ) -> DataFrame:
        return (
            keys.join(
                get_latest_valid_records(records).select(*KEY, "response_id"),
                KEY,
                "left",
            )
            .join(decisions.select(*KEY, "action"), KEY, "left")
            .join(get_bindings(staged_ledger, entity), KEY, "left")
            .selectExpr(
                "backend_id",
                f"'{entity}' AS entity",
                "external_id",
                "response_id",
                "coalesce(action, 'unavailable') AS action",
                "IF(action <=> 'created', NULL, ledger_id) AS ledger_id",
                "needed_by",
                "sync_ts",
            )
        )

    results = materialize(
        union_all(
            build_results("item", item_keys, items, product_outcome.rows),
            build_results("supplier", supplier_keys, suppliers, supplier_outcome.rows),
        )
    )
    unprocessed_keys = ledger.read(UNREPAIRED_KEY).join(
        results, RECORD_KEY, "left_anti"
    )
    unavailable_keys = results.where("response_id IS NULL").selectExpr(
        "*", "'no_sound_record' AS reason"
    )
    return Outcome(
        final_ledger.stage(
            replace={UNREPAIRED_KEY: union_all(unprocessed_keys, unavailable_keys)}
        ),
        results,
    )
