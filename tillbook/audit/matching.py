"""Reconcile stock moves and invoices against their orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.money import MONEY_TOTAL
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lacking, lookup
from tillbook.session import materialize
from tillbook.sources.ledger import IS_REFUND, Ledger
from tillbook.sync.cancellation import LINE_BY_SIDE, affected_orders, cancelled_sales


def three_way_match(ledger: Ledger) -> DataFrame:
    """Compare what was ordered, received and billed on every line of a confirmed purchase."""
    receipts = ledger.external_moves.select(
        "purchase_line_id",
        apply_sign("done_qty", "direction = 'incoming'").alias("received"),
    )
    bills = ledger.booked_invoices.where("type IN ('in_invoice', 'in_refund')")
    bill_lines = (
        ledger["invoice_line"]
        .join(bills.select("invoice_id", "type"), "invoice_id")
        .selectExpr(
            "purchase_line_id",
            "IF(type = 'in_invoice', quantity, -quantity) AS billed",
            "IF(type = 'in_invoice', price_unit, NULL) AS billed_price",
        )
    )
    line_stats = (
        union_all(receipts, bill_lines)
        .groupBy("purchase_line_id")
        .agg(
            total("received", QUANTITY_TOTAL).alias("received_qty"),
            total("billed", QUANTITY_TOTAL).alias("billed_qty"),
            F.expr("min(billed_price) AS lowest_price"),
            F.expr("max(billed_price) AS highest_price"),
        )
    )
    return (
        ledger.confirmed_purchase_lines.join(line_stats, "purchase_line_id", "left")
        .fillna(0, ["received_qty", "billed_qty"])
        .selectExpr(
            "purchase_line_id",
            "supplier_id",
            "quantity AS ordered_qty",
            "received_qty",
            "billed_qty",
            "(lowest_price != price_unit OR highest_price != price_unit) IS TRUE AS price_differs",
            """CASE WHEN billed_qty > received_qty THEN 'over_billed'
                    WHEN billed_qty < received_qty THEN 'under_billed'
                    WHEN received_qty > quantity THEN 'over_received'
                    WHEN received_qty < quantity THEN 'under_received'
                    ELSE 'matched' END AS finding""",
        )
    )


def compute_cancellation_balances(ledger: Ledger) -> DataFrame:
    """Check whether quantities and amounts net to zero on each side of every cancelled sale.

    Sales with the same name share their purchases, so the supplier side is computed once, for the
    lowest sale id, and joined back to each sale.
    """
    sales = cancelled_sales(ledger)
    side_keys = ["sale_id", "side"]
    lines = materialize(
        ledger["order_line"]
        .selectExpr("id AS line_id", "order_id")
        .join(affected_orders(ledger, sales).select("order_id", *side_keys), "order_id")
    )
    signed_quantities = ledger.external_moves.select(
        F.expr(LINE_BY_SIDE),
        apply_sign("done_qty", "direction = 'outgoing'").alias("quantity"),
    ).join(lines, ["line_id", "side"])
    balances = (
        union_all(signed_quantities, _get_signed_invoice_amounts(ledger, lines))
        .groupBy(F.expr("sale_id AS owner_id"), "side")
        .agg(
            total("quantity", QUANTITY_TOTAL).alias("net_qty"),
            total("amount", MONEY_TOTAL).alias("net_amount"),
        )
    )
    min_id_by_name = sales.groupBy("name").agg(F.expr("min(sale_id) AS first_id"))
    sale_sides = lookup(sales, min_id_by_name, "name", "inner").selectExpr(
        "sale_id",
        "stack(2, 'customer', sale_id, 'supplier', first_id) AS (side, owner_id)",
    )
    return (
        lookup(sale_sides, balances, ["owner_id", "side"])
        .fillna(0, ["net_qty", "net_amount"])
        .selectExpr(
            *side_keys,
            "net_qty",
            "net_amount",
            "net_qty = 0 AND net_amount = 0 AS balanced",
        )
    )


def _get_signed_invoice_amounts(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Return signed amounts of the invoices for ``lines`` and their reversals, deduplicated."""
    side_keys = ["sale_id", "side"]
    amounts = ledger.booked_invoices.select(
        "invoice_id",
        "refund_invoice_id",
        apply_sign("amount_total", f"NOT {IS_REFUND}").alias("amount"),
    )
    linked_invoices = materialize(
        ledger["invoice_line"]
        .selectExpr("invoice_id", LINE_BY_SIDE)
        .join(lines, ["line_id", "side"])
        .select(*side_keys, "invoice_id")
        .distinct()
        .join(ledger.invoices, "invoice_id", "left_semi")
    )
    originals = linked_invoices.withColumnRenamed("invoice_id", "refund_invoice_id")
    reversals = amounts.groupBy("refund_invoice_id").agg(
        F.expr("sum(amount) AS amount")
    )
    return union_all(
        lookup(originals, reversals, "refund_invoice_id", "inner"),
        # A linked invoice that reverses another linked invoice is already counted as a reversal.
        lookup(linked_invoices, amounts, "invoice_id", "inner").transform(
            lacking, originals, [*side_keys, "refund_invoice_id"]
        ),
    )
