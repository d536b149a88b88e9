"""Exchange rate analysis: realised gains and losses, missing rates and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.dates import format_month
from tillbook.functions.money import CONVERTED_MONEY
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import OrderedRows, running_sum
from tillbook.sources.ledger import IS_BOOKED, Ledger


def exchange_differences(ledger: Ledger) -> DataFrame:
    """Compute realised FX gains and losses per company, currency and payment month.

    Only payments that settle exactly one invoice are included, because otherwise the booked rate
    to compare against is ambiguous.
    """
    single_invoice_links = (
        ledger["invoice_payment"]
        .groupBy("payment_id")
        .agg(
            F.expr("min(invoice_id) AS invoice_id"),
            F.expr("max(invoice_id) AS last_id"),
        )
        .where("invoice_id = last_id")
    )
    fx_invoices = _filter_foreign_currency(ledger, ledger.booked_invoices).where(
        "exchange_rate > 0"
    )
    booked_rates = fx_invoices.selectExpr(
        "invoice_id", "company", "currency", "exchange_rate AS booked_at"
    )
    difference = apply_sign(
        "amount * (exchange_rate - booked_at)", "payment_type = 'inbound'"
    )
    return (
        _filter_foreign_currency(ledger, ledger.posted_payments)
        .where("exchange_rate > 0")
        .join(single_invoice_links, "payment_id")
        .join(booked_rates, ["invoice_id", "currency"])
        .withColumn("difference", difference)
        .groupBy("company", "currency", format_month("payment_date").alias("month"))
        .agg(
            F.expr("count(*) AS payment_count"),
            total("difference", CONVERTED_MONEY, where="difference > 0").alias(
                "gain_jpy"
            ),
            total("difference", CONVERTED_MONEY, where="difference < 0").alias(
                "loss_jpy"
            ),
            total("difference", CONVERTED_MONEY).alias("net_jpy"),
        )
    )


def propose_missing_rates(ledger: Ledger) -> DataFrame:
    """Propose a rate for each foreign-currency document whose rate is null or 0.

    Rates are forward-filled from the latest booked invoice in the same currency.
    """
    documents = _get_foreign_currency_documents(ledger)
    source_id = "IF(document_kind = 'invoice' AND counts AND exchange_rate > 0, document_id, NULL)"
    daily_rates = (
        documents.where("day IS NOT NULL")
        .groupBy("currency", "day")
        .agg(
            F.expr(f"max_by(struct(document_id, exchange_rate), {source_id}) AS donor")
        )
    )
    # Each window partition has at most one row per day, regardless of document volume.
    window = Window.partitionBy("currency").orderBy("day")
    filled_rates = daily_rates.withColumn(
        "donor", F.last("donor", ignorenulls=True).over(window)
    )
    documents_without_rate = documents.where("coalesce(exchange_rate, 0) = 0")
    return lookup(documents_without_rate, filled_rates, ["currency", "day"]).selectExpr(
        "document_kind",
        "document_id",
        "currency",
        "donor.document_id AS donor_id",
        "donor.exchange_rate AS proposed_rate",
        f"CAST(amount * donor.exchange_rate AS {CONVERTED_MONEY}) AS amount_jpy",
    )


def find_rate_outliers(ledger: Ledger, tolerance_percent: int = 10) -> DataFrame:
    """Find documents whose rate deviates from the median by more than ``tolerance_percent``.

    Uses the exact lower median per currency and month.
    """
    group_keys = ["currency", "month"]
    documents = (
        _get_foreign_currency_documents(ledger)
        .where("counts AND day IS NOT NULL AND exchange_rate > 0")
        .withColumn("month", format_month("day"))
    )
    rate_counts = OrderedRows.by(
        documents.groupBy(*group_keys, "exchange_rate").count(),
        ["exchange_rate"],
        group_keys,
    )
    group_sizes = rate_counts.rows.groupBy(*group_keys).agg(
        F.expr("sum(count) AS size")
    )
    medians = (
        lookup(
            rate_counts.scan(so_far=running_sum("count")).rows,
            group_sizes,
            group_keys,
            "inner",
        )
        .where("2 * so_far >= size")
        .groupBy(*group_keys)
        .agg(F.expr("min(exchange_rate) AS median_rate"))
    )
    return (
        lookup(documents, medians, group_keys, "inner")
        .where(
            f"abs(exchange_rate - median_rate) * 100 > median_rate * {tolerance_percent}"
        )
        .select(
            "document_kind", "document_id", *group_keys, "exchange_rate", "median_rate"
        )
    )


def _filter_foreign_currency(ledger: Ledger, documents: DataFrame) -> DataFrame:
    return documents.where(F.col("currency") != ledger.settings.home_currency)


def _get_foreign_currency_documents(ledger: Ledger) -> DataFrame:
    """Return foreign-currency invoices and payments; ``counts`` flags booked or posted ones."""
    invoices = ledger.invoices.selectExpr(
        "'invoice' AS document_kind",
        "invoice_id AS document_id",
        f"{IS_BOOKED} AS counts",
        "date_invoice AS day",
        "amount_total AS amount",
        "currency",
        "exchange_rate",
    )
    payments = ledger["payment"].selectExpr(
        "'payment' AS document_kind",
        "id AS document_id",
        "state = 'posted' AS counts",
        "payment_date AS day",
        "amount",
        "currency",
        "exchange_rate",
    )
    return _filter_foreign_currency(ledger, invoices.unionByName(payments))
