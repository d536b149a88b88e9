"""Map external shop IDs to ledger IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.records import KEY
from tillbook.operators.groups import union_all
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import BINDINGS

# Entity -> (target table, row filter, sync timestamp expression).
IMPORT_TARGETS = {
    "supplier": ("partner", "true", "sync_ts"),
    "item": ("product", "true", "sync_ts"),
    "order": ("trade_order", "kind = 'sale'", "CAST(NULL AS timestamp_ntz) AS sync_ts"),
}

# Predicate on a record joined to its binding: true if it is newer than the last applied record.
IS_NEWER_THAN_APPLIED = (
    "applied_id IS NULL OR (ingest_ts, response_id) > (sync_ts, applied_id)"
)

# Sentinel ID that shops use for "no supplier" and "no item".
NO_ID = "0"


def get_bindings(ledger: Ledger, entity: str) -> DataFrame:
    """Return the ``ledger_id``, ``sync_ts`` and last applied response ID for each bound key.

    Bindings that an import wrote to the binding table take precedence. Other keys fall back to the
    lowest ID among the ledger rows with that key. ``applied_id`` is null until a record is applied.
    The binding table is needed because several items can map to one product, and a product row
    stores only one key.
    """
    stored_bindings = ledger.read(BINDINGS[entity]).selectExpr(
        *KEY, "ledger_id AS recorded_id", "ingest_ts", "response_id"
    )
    sync_ts_expr = """IF(min(recorded_id) IS NULL,
                      min_by(sync_ts, ledger_id), min_by(ingest_ts, recorded_id))"""
    # Numeric and timestamp columns allow hash aggregation; aggregating a struct would force a sort.
    return (
        union_all(get_ledger_external_keys(ledger, entity), stored_bindings)
        .groupBy(*KEY)
        .agg(
            F.expr("coalesce(min(recorded_id), min(ledger_id)) AS ledger_id"),
            F.expr(f"{sync_ts_expr} AS sync_ts"),
            F.expr("min_by(response_id, recorded_id) AS applied_id"),
        )
    )


def get_ledger_external_keys(ledger: Ledger, entity: str) -> DataFrame:
    """Return the key, ``ledger_id`` and ``sync_ts`` of each ledger row with an external key."""
    table, condition, sync_ts_expr = IMPORT_TARGETS[entity]
    keyed_rows = ledger[table].where(
        f"{condition} AND backend_id IS NOT NULL AND external_id IS NOT NULL"
    )
    return keyed_rows.selectExpr(*KEY, "id AS ledger_id", sync_ts_expr)


def get_bound_sales(ledger: Ledger) -> DataFrame:
    """Return ``sale_id`` and ``is_cancelled`` for each bound order.

    The binding table is not needed because a bound order's key is always stored on its sale.
    """
    return (
        ledger.sales.where("backend_id IS NOT NULL AND external_id IS NOT NULL")
        .groupBy(*KEY)
        .agg(
            F.expr("min(sale_id) AS sale_id"),
            F.expr("min_by(is_cancelled, sale_id) AS is_cancelled"),
        )
    )


def get_vendor_lookup(ledger: Ledger) -> DataFrame:
    """Return a lookup from a product's ``source_supplier_id`` to ``vendor_id`` across all shops."""
    return (
        ledger.partners.where(f"is_supplier AND external_id != '{NO_ID}'")
        .groupBy(F.expr("external_id AS source_supplier_id"))
        .agg(F.expr("min(partner_id) AS vendor_id"))
    )


def summarize_bindings(before: Ledger, after: Ledger) -> DataFrame:
    """Return every key bound in ``after``, with ``is_new`` set if it was unbound in ``before``.

    ``name`` is populated for imported suppliers and orders. ``is_cancelled`` applies only to orders.
    """
    details_by_entity = {
        "supplier": after["partner"].selectExpr("id", "name", "false AS is_cancelled"),
        "item": after["product"].selectExpr(
            "id", "string(NULL) AS name", "false AS is_cancelled"
        ),
        "order": after["trade_order"].select("id", "name", "is_cancelled"),
    }

    def summarize_entity(entity: str) -> DataFrame:
        existing_keys = get_bindings(before, entity).selectExpr(
            *KEY, "true AS was_bound"
        )
        keys = (
            get_bindings(after, entity)
            .join(existing_keys, KEY, "left")
            .withColumnRenamed("ledger_id", "id")
        )
        return keys.join(details_by_entity[entity], "id").selectExpr(
            "backend_id",
            f"'{entity}' AS entity",
            "external_id",
            "was_bound IS NULL AS is_new",
            "IF(applied_id IS NULL, NULL, name) AS name",
            "is_cancelled",
        )

    return union_all(*map(summarize_entity, details_by_entity))
