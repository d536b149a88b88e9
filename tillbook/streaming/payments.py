"""Invoice residuals, updated incrementally as payments arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign
from tillbook.functions.money import (
    CONVERTED_MONEY,
    MONEY_TOTAL,
    document_in_home_currency,
)
from tillbook.operators.groups import union_all
from tillbook.operators.joins import semi_join, lookup
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import DATE, ID, Table
from tillbook.streaming.runner import run_available_batches

INVOICE_RESIDUAL = Table(
    "invoice_residual",
    {
        "invoice_id": ID,
        "payment_count": "bigint",
        "last_payment_date": DATE,
        "residual": MONEY_TOTAL,
        "residual_jpy": CONVERTED_MONEY,
    },
    key=("invoice_id",),
)


def track_residuals(payments: DataFrame, ledger: Ledger, folder: str) -> DataFrame:
    """Track the outstanding balance of each customer invoice that has a posted payment.

    As in the payment report, a payment counts in full on each invoice it is linked to. Each payment
    must arrive exactly once. The stored table is the only state, and batches are joined to the
    ledger as static DataFrames, so that a skewed payment with many links is split across tasks.
    """
    home_currency = ledger.settings.home_currency

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
        linked_payments = lookup(
            ledger["invoice_payment"], batch, "payment_id", "inner"
        )
        changes = materialize(linked_payments.distinct())
        existing = snapshot.read(INVOICE_RESIDUAL)
        invoices = ledger.invoices.where("type IN ('out_invoice', 'out_refund')")
        signed_total = apply_sign("amount_total", "type = 'out_invoice'")
        new_invoices = semi_join(invoices, changes, "invoice_id").join(
            existing, "invoice_id", "left_anti"
        )
        opening_balances = union_all(
            semi_join(existing, changes, "invoice_id"),
            new_invoices.select(
                "invoice_id", *_residual_columns(signed_total, home_currency)
            ),
        )
        residuals = (
            union_all(opening_balances, changes)
            .groupBy("invoice_id")
            .agg(
                F.expr("any(payment_id IS NULL) AS is_customer_invoice"),
                F.expr("sum(payment_count) AS payment_count"),
                F.expr("max(last_payment_date) AS last_payment_date"),
                F.expr("sum(residual) AS residual"),
                F.expr(
                    "IF(any(residual_jpy IS NULL), NULL, sum(residual_jpy)) AS residual_jpy"
                ),
            )
            .where("is_customer_invoice")
        )
        return snapshot.stage(merge={INVOICE_RESIDUAL: residuals})

    posted = payments.where("state = 'posted'").select(
        F.col("id").alias("payment_id"),
        F.lit(1).alias("payment_count"),
        F.col("payment_date").alias("last_payment_date"),
        *_residual_columns(
            apply_sign("amount", "payment_type != 'inbound'"), home_currency
        ),
    )
    state = Snapshot.open(ledger.spark, folder)
    return run_available_batches(
        posted, state, process_batch, INVOICE_RESIDUAL.name
    ).read(INVOICE_RESIDUAL)


def _residual_columns(amount: Column, home_currency: str) -> list[Column]:
    converted = document_in_home_currency(amount, home_currency)
    return [amount.alias("residual"), converted.alias("residual_jpy")]
