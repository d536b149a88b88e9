"""Revenue rollups, order margins, unbilled deliveries and revenue allocation."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.dates import local_date, format_month
from tillbook.functions.money import (
    CONVERTED_MONEY,
    MONEY_TOTAL,
    QUANTITY_TIMES_PRICE,
    divide_rounded,
    line_in_home_currency,
    line_rate,
    line_tax,
)
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.groups import union_all
from tillbook.operators.joins import semi_join, lookup
from tillbook.operators.ordered import OrderedRows, running_sum
from tillbook.sources.ledger import IS_REFUND, Ledger


def build_revenue_rollup(ledger: Ledger) -> DataFrame:
    """Roll up net sales and tax from company, month and store (``depth`` 3) to grand total (0)."""
    home_currency = ledger.settings.home_currency
    invoices = ledger.booked_invoices.where(
        "type IN ('out_invoice', 'out_refund')"
    ).select(
        "invoice_id",
        "type",
        "exchange_rate",
        "company",
        format_month("date_invoice").alias("month"),
        "partner_id",
    )
    dimensions = ["company", "month", "partner_id"]
    measures = {"net_jpy": F.col("price_subtotal"), "tax_jpy": line_tax()}

    # Pre-aggregate so each invoice is joined once, keeping foreign amounts separate for conversion.
    is_foreign = F.coalesce(F.col("currency") != home_currency, F.lit(False))
    sum_exprs = (
        total(amount, "decimal(20,2)", condition).alias(f"{name}_{suffix}")
        for name, amount in measures.items()
        for suffix, condition in {"home": ~is_foreign, "foreign": is_foreign}.items()
    )
    invoice_totals = ledger["invoice_line"].groupBy("invoice_id").agg(*sum_exprs)

    def sum_in_home_currency(name: str) -> Column:
        amount = F.col(f"{name}_home") + F.col(f"{name}_foreign") * line_rate()
        return total(
            apply_sign(amount.cast(CONVERTED_MONEY), "type = 'out_invoice'"),
            CONVERTED_MONEY,
        ).alias(name)

    base_totals = (
        invoices.join(invoice_totals, "invoice_id")
        .groupBy(*dimensions)
        .agg(F.expr("count(*) AS invoices"), *map(sum_in_home_currency, measures))
    )
    return (
        base_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.expr("sum(invoices) AS invoice_count"),
            *(total(name, CONVERTED_MONEY).alias(name) for name in measures),
        )
        .select("depth", *dimensions, "invoice_count", *measures)
    )


def compute_order_margins(ledger: Ledger) -> DataFrame:
    """Compute revenue, refunds, purchase cost and margin per sale from booked invoices.

    To avoid double counting invoice lines, refunds of an invoice that covers several sales and
    purchases whose origin matches several sales are attributed to the lowest sale id.
    """
    headers = ledger.booked_invoices.select(
        "invoice_id", "type", "exchange_rate", "refund_invoice_id"
    )
    amount = line_in_home_currency("price_subtotal", ledger.settings.home_currency)
    lines = (
        ledger["invoice_line"].join(headers, "invoice_id").withColumn("amount", amount)
    )
    sale_lines = ledger.sale_lines.select("sale_line_id", "sale_id")
    revenue = lines.where("type = 'out_invoice'").join(sale_lines, "sale_line_id")

    refunded_ids = headers.where("type = 'out_refund'").selectExpr(
        "refund_invoice_id AS invoice_id"
    )
    sale_by_invoice = (
        semi_join(ledger["invoice_line"], refunded_ids, "invoice_id")
        .join(sale_lines, "sale_line_id")
        .join(ledger.sales, "sale_id", "left_semi")
        .groupBy(F.expr("invoice_id AS refund_invoice_id"))
        .agg(F.expr("min(sale_id) AS sale_id"))
    )
    refunds = lookup(
        lines.where("type = 'out_refund'"),
        sale_by_invoice,
        "refund_invoice_id",
        "inner",
    )

    sale_by_origin = ledger.sales.groupBy(F.expr("name AS origin")).agg(
        F.expr("min(sale_id) sale_id")
    )
    costs = (
        lines.where("type IN ('in_invoice', 'in_refund')")
        .join(
            ledger.purchase_lines.select("purchase_line_id", "purchase_id"),
            "purchase_line_id",
        )
        .join(ledger.purchases.select("purchase_id", "origin"), "purchase_id")
        .transform(lookup, sale_by_origin, "origin", "inner")
    )

    entries = union_all(revenue, refunds, costs)
    is_purchase = "type IN ('in_invoice', 'in_refund')"
    increases_margin = "type IN ('out_invoice', 'in_refund')"
    margins = entries.groupBy("sale_id").agg(
        total("amount", CONVERTED_MONEY, where="type = 'out_invoice'").alias(
            "revenue_jpy"
        ),
        total("amount", CONVERTED_MONEY, where="type = 'out_refund'").alias(
            "refund_jpy"
        ),
        total(
            apply_sign("amount", f"NOT {IS_REFUND}"), CONVERTED_MONEY, where=is_purchase
        ).alias("cost_jpy"),
        total(apply_sign("amount", increases_margin), CONVERTED_MONEY).alias(
            "margin_jpy"
        ),
    )
    return ledger.sales.select("sale_id").join(margins, "sale_id", "left").fillna(0)


def unbilled_deliveries(ledger: Ledger, year: int) -> DataFrame:
    """Compute the accrual for goods shipped but not invoiced as of each month end of ``year``.

    Returns are excluded from shipments, and refunds from invoices.
    """
    month_ends = [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]
    shipments = ledger.done_moves.where(
        "direction = 'outgoing' AND reverses_id IS NULL"
    ).select(
        "sale_line_id",
        local_date("scheduled_ts", ledger.settings.time_zone).alias("day"),
        F.col("done_qty").alias("change"),
    )
    invoices = ledger.booked_invoices.where(
        "type = 'out_invoice' AND refund_invoice_id IS NULL"
    )
    invoice_lines = (
        ledger["invoice_line"]
        .join(invoices.select("invoice_id", "date_invoice"), "invoice_id")
        .selectExpr("sale_line_id", "date_invoice AS day", "-quantity AS change")
    )
    balances_sql = ", ".join(
        f"struct(DATE '{end}' AS month_end, sum(IF(day <= '{end}', change, NULL)) AS excess)"
        for end in month_ends
    )
    unbilled_lines = (
        union_all(shipments, invoice_lines)
        .where("sale_line_id IS NOT NULL")
        .groupBy("sale_line_id")
        .agg(
            F.expr(
                f"filter(array({balances_sql}), month -> month.excess > 0) AS months"
            )
        )
        .where("size(months) > 0")
    )
    # Reduce the precision first so that multiplying by the price preserves all nine decimal places.
    unbilled_amount = "CAST(excess AS decimal(19,3)) * price_unit"
    return (
        unbilled_lines.join(ledger.sale_lines, "sale_line_id")
        .join(ledger.sales.select("sale_id", "company", "currency"), "sale_id")
        .selectExpr("*", "inline(months)")
        .groupBy("month_end", "company", "currency")
        .agg(
            F.expr("count(*) AS line_count"),
            total("excess", QUANTITY_TOTAL).alias("unbilled_qty"),
            total(unbilled_amount, QUANTITY_TIMES_PRICE).alias("unbilled_amount"),
        )
    )


def allocate_to_moves(ledger: Ledger) -> DataFrame:
    """Allocate each sale line's invoiced amount to its shipments pro rata by quantity.

    Unlike the delivery report's amounts, these are additive. Rounding is applied to cumulative
    rather than individual shares, so a line's allocations sum exactly to its amount.
    """
    moves = ledger.done_moves.where(
        "direction = 'outgoing' AND sale_line_id IS NOT NULL"
    )
    shipments = OrderedRows.by(
        moves.where("done_qty > 0").selectExpr(
            "move_id", "sale_line_id", "done_qty AS quantity"
        ),
        ["move_id"],
        per="sale_line_id",
    )
    invoices = ledger.invoices.where("type = 'out_invoice' AND state != 'cancel'")
    invoice_lines = ledger["invoice_line"].join(invoices, "invoice_id", "left_semi")
    line_totals = (
        union_all(
            shipments.rows, invoice_lines.select("sale_line_id", "price_subtotal")
        )
        .groupBy("sale_line_id")
        .agg(
            total("price_subtotal", MONEY_TOTAL).alias("billed"),
            total("quantity", QUANTITY_TOTAL).alias("shipped"),
        )
    )
    running_totals = shipments.scan(so_far=running_sum("quantity", QUANTITY_TOTAL)).rows
    cumulative_amount, prev_cumulative_amount = (
        divide_rounded(f"billed * ({quantity})", "shipped", 2).cast(MONEY_TOTAL)
        for quantity in ("so_far", "so_far - quantity")
    )
    return lookup(running_totals, line_totals, "sale_line_id", "inner").select(
        "move_id",
        "sale_line_id",
        "quantity",
        (cumulative_amount - prev_cumulative_amount)
        .cast(MONEY_TOTAL)
        .alias("allocated_amount"),
    )
