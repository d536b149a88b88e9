"""Receivables and payables aging, and account statements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.money import MONEY_TOTAL
from tillbook.operators.ordered import OrderedRows, running_count, running_sum
from tillbook.sources.ledger import Ledger

AGE_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def open_balance_aging(ledger: Ledger, as_of: date) -> DataFrame:
    """Sum receivables and payables open on ``as_of`` by partner, currency and age bucket.

    Only payments in the invoice's currency reduce its balance, and each is applied in full.
    """
    payments = ledger.posted_payments.where(F.col("payment_date") <= as_of)
    payment_totals = (
        ledger.payment_links.join(payments, "payment_id")
        .groupBy("invoice_id", "currency")
        .agg(
            total(apply_sign("amount", "payment_type = 'inbound'"), MONEY_TOTAL).alias(
                "received"
            ),
            total(apply_sign("amount", "payment_type = 'outbound'"), MONEY_TOTAL).alias(
                "paid_out"
            ),
        )
    )
    balance_sql = (
        "amount_total - coalesce(IF(type = 'out_invoice', received, paid_out), 0)"
    )
    return (
        ledger.invoices.where(
            "state = 'open' AND type IN ('out_invoice', 'in_invoice')"
        )
        .where(F.col("date_invoice") <= as_of)
        .join(payment_totals, ["invoice_id", "currency"], "left")
        .withColumns(
            {
                "open": F.expr(balance_sql),
                "age": F.datediff(F.lit(as_of), "date_invoice"),
            }
        )
        .where("open > 0")
        .groupBy("company", "type", "partner_id", "currency")
        .agg(
            F.expr("count(*) AS invoice_count"),
            total("open", MONEY_TOTAL).alias("balance"),
            *(
                total("open", MONEY_TOTAL, condition).alias(name)
                for name, condition in AGE_BUCKETS.items()
            ),
        )
    )


def build_store_statements(ledger: Ledger) -> DataFrame:
    """List each store's invoices, refunds and payments by date, with a running balance per currency."""
    invoices = (
        ledger.booked_invoices.where("type IN ('out_invoice', 'out_refund')")
        .where("date_invoice IS NOT NULL")
        .selectExpr(
            "'invoice' AS entry_kind",
            "invoice_id AS document_id",
            "partner_id",
            "currency",
            "date_invoice AS entry_date",
            "IF(type = 'out_invoice', amount_total, -amount_total) AS amount",
        )
    )
    payments = ledger.posted_payments.selectExpr(
        "'payment' AS entry_kind",
        "payment_id AS document_id",
        "partner_id",
        "currency",
        "payment_date AS entry_date",
        "IF(payment_type = 'inbound', -amount, amount) AS amount",
    )
    stores = ledger.partners.where("is_customer")
    entries = invoices.unionByName(payments).join(stores, "partner_id", "left_semi")
    ordered_entries = OrderedRows.by(
        entries.select(*invoices.columns),
        ["entry_date", "entry_kind", "document_id"],
        per=["partner_id", "currency"],
    )
    return ordered_entries.scan(
        entry_no=running_count(), balance=running_sum("amount", MONEY_TOTAL)
    ).rows
