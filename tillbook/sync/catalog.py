"""Upserting the shops' suppliers into partners and their items into products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import IS_NEWER_THAN_APPLIED, get_bindings
from tillbook.feed.records import (
    FETCH_ORDER,
    KEY,
    get_latest_valid_records,
    get_new_rejected_records,
)
from tillbook.operators.groups import last_per_key, union_all
from tillbook.operators.joins import semi_join, lookup
from tillbook.operators.mapping import FeedMapping
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import BINDINGS, PARTNER, PRODUCT, QUARANTINE
from tillbook.sync.custom import stage_fields
from tillbook.sync.ids import PARTNER_IDS, PRODUCT_IDS, TEMPLATE_IDS, IdAllocator
from tillbook.sync.outcome import Outcome

# Appended to a supplier's code to avoid collisions with store codes.
SUPPLIER_SUFFIX = "_P"

# The routes that make a product buy-to-order. They are set only if both exist.
BUY_TO_ORDER_ROUTES = ["Buy", "Make To Order"]

ITEM_FIELDS = ["name", "code", "list_price", "cost", "source_supplier_id"]


def import_suppliers(
    ledger: Ledger,
    records: DataFrame,
    force: bool = False,
    mapping: FeedMapping | None = None,
) -> Outcome:
    """Upsert each supplier's latest valid record into the partner table.

    Suppliers have no update timestamp, so every new fetch is applied; ``force`` applies old ones too.
    The outcome has each key's ``action`` and, if it was already bound, its ``ledger_id``.
    """
    suppliers = materialize(
        get_latest_valid_records(records, "code", "name").join(
            get_bindings(ledger, "supplier"), KEY, "left"
        )
    ).withColumn("is_new", F.isnull("ledger_id"))
    allocator = IdAllocator(ledger, PARTNER_IDS)
    created = allocator.assign(
        suppliers.where("ledger_id IS NULL"), KEY, ledger_id=PARTNER_IDS
    )
    updates = suppliers.where("ledger_id IS NOT NULL").where(
        "true" if force else IS_NEWER_THAN_APPLIED
    )
    imported = created.unionByName(updates)
    partners = imported.selectExpr(
        "ledger_id AS id",
        f"concat(code, '{SUPPLIER_SUFFIX}') AS ref",
        "name",
        "false AS is_customer",
        "true AS is_supplier",
        "'company' AS company_type",
        *KEY,
        "ingest_ts AS sync_ts",
    )
    ledger = ledger.stage(
        merge={
            PARTNER: partners,
            BINDINGS["supplier"]: BINDINGS["supplier"].conform(imported),
        },
        append={QUARANTINE: get_new_rejected_records(ledger, records)},
        notes=allocator.notes,
    )
    ledger = stage_fields(ledger, "supplier", imported, records, mapping)
    action = "IF(ledger_id IS NULL, 'created', 'updated') AS action"
    return Outcome(ledger, suppliers.selectExpr(*KEY, action, "ledger_id"))


def import_products(
    ledger: Ledger,
    records: DataFrame,
    force: bool = False,
    mapping: FeedMapping | None = None,
) -> Outcome:
    """Upsert each item's latest valid record into the product table.

    A bound item is ``updated``, or ``skipped`` if it is unchanged since its last sync and ``force``
    is off. An unbound item is matched to a product by code (``adopted``) or gets a new product
    (``created``); new items with the same code share one. A shared product takes the most recently
    fetched values. The outcome has each key's record, ``action`` and existing ``ledger_id``.
    """
    items = materialize(_decide_item_actions(ledger, records, force))
    allocator = IdAllocator(ledger, PRODUCT_IDS, TEMPLATE_IDS)

    dedup_key = "IF(code IS NULL, concat_ws(':', 'key', backend_id, external_id), 'code:' || code)"
    unmatched = items.where("action = 'created'").withColumn(
        "identity", F.expr(dedup_key)
    )
    inserts = allocator.assign(
        last_per_key(unmatched, "identity", FETCH_ORDER),
        ["identity"],
        ledger_id=PRODUCT_IDS,
        template_id=TEMPLATE_IDS,
    )
    created = lookup(
        unmatched.drop("ledger_id"), inserts.select("identity", "ledger_id"), "identity"
    )
    updates = items.where("action IN ('updated', 'adopted')").where(
        "true" if force else IS_NEWER_THAN_APPLIED
    )

    product_exprs = [
        "ledger_id AS id",
        *ITEM_FIELDS,
        "ingest_ts AS sync_ts",
        *_get_product_defaults(ledger),
    ]
    new_products = inserts.selectExpr(
        *product_exprs, *KEY, "template_id", "'unit' AS uom", "true AS purchase_ok"
    )
    imported = updates.unionByName(created.drop("identity"))
    staged = ledger.stage(
        update={
            PRODUCT: _get_latest_rewrites(ledger, updates).selectExpr(
                *product_exprs, *KEY
            )
        },
        merge={
            BINDINGS["item"]: union_all(
                imported, _get_preserved_bindings(ledger, updates)
            )
        },
        append={
            PRODUCT: new_products,
            QUARANTINE: get_new_rejected_records(ledger, records),
        },
        notes=allocator.notes,
    )
    imported = imported.withColumn("is_new", F.expr("action != 'updated'"))
    return Outcome(stage_fields(staged, "item", imported, records, mapping), items)


def build_product_import_log(previous_ledger: Ledger, items: DataFrame) -> DataFrame:
    """Return the values ``import_products`` wrote per item, or the existing ones if skipped."""
    value_cols = [*ITEM_FIELDS, "sync_ts"]
    item_actions = items.withColumnRenamed("ledger_id", "product_id")
    base_cols = [*KEY, "action", "product_id"]
    imported = item_actions.where("action != 'skipped'").withColumn(
        "sync_ts", F.col("ingest_ts")
    )
    skipped = item_actions.where("action = 'skipped'").select(*base_cols)
    return imported.select(
        *base_cols, *value_cols, "created_on", "updated_on"
    ).unionByName(
        skipped.join(
            previous_ledger.products.select("product_id", *value_cols), "product_id"
        ),
        allowMissingColumns=True,
    )


def _decide_item_actions(ledger: Ledger, records: DataFrame, force: bool) -> DataFrame:
    products_by_code = ledger.products.groupBy("code").agg(
        F.expr("min(product_id) AS namesake_id")
    )
    action = f"""CASE WHEN ledger_id IS NULL THEN IF(namesake_id IS NULL, 'created', 'adopted')
                      WHEN updated_ts < sync_ts AND NOT {force} THEN 'skipped'
                      ELSE 'updated' END"""
    return (
        get_latest_valid_records(records, *ITEM_FIELDS, "registered_ts", "updated_ts")
        .join(get_bindings(ledger, "item"), KEY, "left")
        .transform(lookup, products_by_code, "code")
        .selectExpr(
            *KEY,
            *FETCH_ORDER,
            *ITEM_FIELDS,
            "sync_ts",
            "applied_id",
            f"{action} AS action",
            "coalesce(ledger_id, namesake_id) AS ledger_id",
            "to_date(registered_ts) AS created_on",
            "to_date(updated_ts) AS updated_on",
        )
    )


def _get_preserved_bindings(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Return bindings that preserve a key's sync time when another item binds to its product."""
    implicit_bindings = get_bindings(ledger, "item").where("applied_id IS NULL")
    shared = semi_join(
        implicit_bindings, updates.where("action = 'adopted'"), "ledger_id"
    )
    return shared.join(updates, KEY, "left_anti").selectExpr(
        *KEY, "ledger_id", "sync_ts AS ingest_ts"
    )


def _get_latest_rewrites(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Return the latest update per product, keeping the product's existing key if it has one."""
    existing_keys = ledger.products.dropna(subset=KEY).selectExpr(
        "product_id AS ledger_id", *(f"{name} AS own_{name}" for name in KEY)
    )
    latest = last_per_key(updates, "ledger_id", FETCH_ORDER).join(
        existing_keys, "ledger_id", "left"
    )
    return latest.withColumns({name: F.coalesce(f"own_{name}", name) for name in KEY})


def _get_product_defaults(ledger: Ledger) -> list[str]:
    """Return SQL expressions for the constant values set on every imported product."""
    defaults = ["'delivery' AS invoice_policy"]
    routes = ledger["ledger_setup"].where("kind = 'route'").select("name")
    matching_routes = routes.where(F.col("name").isin(BUY_TO_ORDER_ROUTES))
    if {route.name for route in matching_routes.collect()} == set(BUY_TO_ORDER_ROUTES):
        defaults.append(f"array({', '.join(map(repr, BUY_TO_ORDER_ROUTES))}) AS routes")
    return defaults
