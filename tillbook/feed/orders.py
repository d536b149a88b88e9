"""Decode shop orders and order lines, and reconcile them with the ledger's sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import get_bindings, get_bound_sales
from tillbook.feed.records import FETCH_ORDER, KEY, sound
from tillbook.feed.registry import BindingRegistry
from tillbook.functions.columns import sum_array, total
from tillbook.functions.payload import ZERO_TIME
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.groups import first_per_key, last_per_key
from tillbook.operators.joins import lookup
from tillbook.operators.mapping import Children, FeedMapping
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger

# Shop payment method code for credit cards. All other methods map to payment slips.
CARD_PAYMENT_METHOD = 61
PURCHASE_PREFIX = "P_"
HAS_NAME = f"name NOT IN ('', '{ZERO_TIME}')"

# Maps the latest version of each order. Also serves as a template for other feed mappings.
CURRENT_ORDER_MAPPING = FeedMapping(
    before=[lambda records: records.where(HAS_NAME)],
    renamed={"name": "name"},
    computed={
        "purchase_name": f"concat('{PURCHASE_PREFIX}', name)",
        "cancel_ts": "cancel_ts",
    },
    create_only={"first_updated_ts": "updated_ts"},
    nested={"children": Children("lines", {"quantity": "quantity"})},
    after=[
        lambda df: df.withColumns(
            {
                "child_count": F.size("children").cast("bigint"),
                "child_quantity": sum_array("children.quantity", QUANTITY_TOTAL),
            }
        ).drop("children")
    ],
)


def filter_eligible_orders(records: DataFrame) -> DataFrame:
    """Return valid order records that are numbered, sent and not subscription headers."""
    return sound(records).where("is_eligible")


def get_first_eligible_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from each order's first eligible record, which is the one imported."""
    return first_per_key(
        filter_eligible_orders(records).select(*KEY, *FETCH_ORDER, *fields),
        KEY,
        FETCH_ORDER,
    )


def aggregate_order_states(records: DataFrame, *fields: str) -> DataFrame:
    """Aggregate valid records into one row per order. Supports batch and streaming input.

    ``first`` holds ``fields`` from the first eligible record, and ``cancel_ts`` is the first
    cancellation among the eligible records. Later edits and reversed cancellations affect neither.
    """
    fields_struct, sort_key = (
        f"struct({', '.join(columns)})" for columns in (fields, FETCH_ORDER)
    )
    cancel_condition = "is_eligible AND cancel_ts IS NOT NULL"
    return (
        sound(records)
        .groupBy(*KEY)
        .agg(
            F.expr(
                f"min_by({fields_struct}, IF(is_eligible, {sort_key}, NULL)) AS first"
            ),
            F.expr(
                f"min_by(cancel_ts, IF({cancel_condition}, {sort_key}, NULL)) AS cancel_ts"
            ),
        )
    )


def get_unbound_orders(ledger: Ledger, records: DataFrame, *fields: str) -> DataFrame:
    """Return the first eligible record of each order that is not yet in the ledger."""
    return get_first_eligible_records(records, *fields).join(
        get_bound_sales(ledger), KEY, "left_anti"
    )


def explode_lines(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode orders into one row per line, with a 1-based ``line_no`` and ``passthrough_cols``."""
    lines = orders.selectExpr(
        *KEY, *passthrough_cols, "posexplode(lines) AS (place, line)"
    )
    return lines.selectExpr(*KEY, *passthrough_cols, "place + 1 AS line_no", "line.*")


def resolve_line_products(
    ledger: Ledger,
    orders: DataFrame,
    *passthrough_cols: str,
    registry: BindingRegistry | None = None,
) -> DataFrame:
    """Return order lines with the ``product_id`` bound to each item, or null if it is unbound.

    Args:
        registry: the ledger's persisted bindings. If omitted, they are recomputed and shuffled.
    """
    if registry:
        lines = materialize(explode_lines(orders, *passthrough_cols))
        return registry.resolve(lines, "item", "item_number", "product_id")
    products = get_bindings(ledger, "item").selectExpr(
        "backend_id", "external_id AS item_number", "ledger_id AS product_id"
    )
    return lookup(
        explode_lines(orders, *passthrough_cols),
        products,
        ["backend_id", "item_number"],
    )


def with_journal(orders: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the ``journal_id`` for each order's ``payment_method``, or null if none matches."""
    journals = ledger.journals.groupBy("payment_kind").agg(
        F.expr("min(journal_id) AS journal_id")
    )
    kind_sql = (
        f"IF(payment_method = {CARD_PAYMENT_METHOD}, 'credit_card', 'payment_slip')"
    )
    joined = lookup(
        orders.withColumn("payment_kind", F.expr(kind_sql)), journals, "payment_kind"
    )
    return joined.drop("payment_kind")


def decode_orders(ledger: Ledger, records: DataFrame) -> DataFrame:
    """Return one typed row per valid order response, regardless of eligibility."""
    orders = with_journal(sound(records), ledger).selectExpr(
        "response_id",
        *KEY,
        "name",
        "coupon",
        "CAST(size(lines) AS bigint) AS line_count",
        "send_ts",
        "cancel_ts",
        "registered_ts",
        "updated_ts",
        "cancel_ts IS NOT NULL AS is_cancelled",
        "journal_id",
    )
    return orders.distinct()


def resolve_order_lines(
    ledger: Ledger, records: DataFrame, registry: BindingRegistry | None = None
) -> DataFrame:
    """Return the lines of all eligible orders with their bound product and sale, if any."""
    orders = get_first_eligible_records(records, "lines").join(
        get_bound_sales(ledger), KEY, "left"
    )
    units = ledger.products.select("product_id", "uom")
    lines = resolve_line_products(ledger, orders, "sale_id", registry=registry)
    lines = materialize(lines.join(units, "product_id", "left"))
    binding_status = lines.groupBy(*KEY).agg(
        F.expr("every(product_id IS NOT NULL) AS all_bound")
    )
    return lookup(lines, binding_status, KEY, "inner").select(
        *KEY,
        "line_no",
        "line_number",
        "name",
        "quantity",
        "price_unit",
        "cost",
        "product_id",
        "uom",
        "sale_id",
        "all_bound",
    )


def reconcile_orders(ledger: Ledger, records: DataFrame) -> DataFrame:
    """Compare the latest eligible version of each order with its sale in the ledger.

    The import never rewrites a sale, so later edits and reversed cancellations only show up here.
    """
    versions = filter_eligible_orders(records).select(
        *KEY,
        *FETCH_ORDER,
        sum_array("lines.quantity", QUANTITY_TOTAL).alias("feed_quantity"),
        F.isnotnull("cancel_ts").alias("feed_cancelled"),
    )
    coupons = ledger.backends.select("backend_id", "coupon_product_id")
    sales = get_bound_sales(ledger).join(coupons, "backend_id", "left")
    non_coupon_quantity = total(
        "quantity", QUANTITY_TOTAL, where="NOT product_id <=> coupon_product_id"
    )
    ledger_quantities = (
        lookup(ledger.sale_lines, sales, "sale_id", "inner")
        .groupBy(*KEY)
        .agg(non_coupon_quantity.alias("goods"))
    )
    comparison = (
        sales.join(ledger_quantities, KEY, "left")
        .withColumn(
            "ledger_quantity", F.expr(f"CAST(coalesce(goods, 0) AS {QUANTITY_TOTAL})")
        )
        .join(last_per_key(versions, KEY, FETCH_ORDER), KEY, "full")
    )
    return comparison.selectExpr(
        *KEY,
        "sale_id",
        "feed_quantity",
        "ledger_quantity",
        "feed_cancelled",
        "is_cancelled AS ledger_cancelled",
        """CASE WHEN sale_id IS NULL THEN 'not_in_ledger'
                WHEN response_id IS NULL THEN 'not_in_feed'
                WHEN feed_cancelled != is_cancelled THEN 'cancel_differs'
                WHEN feed_quantity != ledger_quantity THEN 'quantity_differs'
                ELSE 'same' END AS finding""",
    )
