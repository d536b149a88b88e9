"""Reconciliation of payments against payment processor statements and invoices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.money import MONEY_TOTAL
from tillbook.operators.graphs import connected_components, tagged_node
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lacking, lookup
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger

INVOICE_NODE = tagged_node("invoice_id", 0)
PAYMENT_NODE = tagged_node("payment_id", 1)

RECEIVABLE = "type IN ('out_invoice', 'in_refund')"
PAYABLE = "type IN ('in_invoice', 'out_refund')"
INBOUND = "payment_type = 'inbound'"


def compute_merchant_totals(ledger: Ledger) -> DataFrame:
    """Sum inbound and outbound payments per card or slip journal, merchant id, day and currency.

    Each payment is counted once, under the first non-null merchant id in invoice id order.
    """
    journals = ledger.journals.where("payment_kind IS NOT NULL").selectExpr(
        "journal_id", "company_name AS journal_company_name"
    )
    merchants = (
        ledger["invoice_payment"]
        .join(ledger.invoices.where("mid IS NOT NULL"), "invoice_id")
        .groupBy("payment_id")
        .agg(F.expr("min_by(mid, invoice_id) AS mid"))
    )
    return (
        ledger.posted_payments.join(journals, "journal_id")
        .join(merchants, "payment_id", "left")
        .fillna("", ["mid", "journal_company_name"])
        .groupBy(
            "journal_id", "mid", "payment_date", "currency", "journal_company_name"
        )
        .agg(
            F.expr("count(*) AS payment_count"),
            total("amount", MONEY_TOTAL, where=INBOUND).alias("received"),
            total("amount", MONEY_TOTAL, where=f"NOT {INBOUND}").alias("paid_out"),
            total(apply_sign("amount", INBOUND), MONEY_TOTAL).alias("net"),
        )
    )


def settlement_clusters(ledger: Ledger) -> DataFrame:
    """Compute totals for each connected component of linked invoices and payments.

    A payment shared by several invoices can only be reconciled against their combined total.
    """
    links = (
        ledger["invoice_payment"]
        .join(ledger.posted_payments, "payment_id", "left_semi")
        .join(ledger.invoices, "invoice_id", "left_semi")
    )
    clusters = connected_components(links.selectExpr(INVOICE_NODE, PAYMENT_NODE))
    documents = union_all(
        ledger.invoices.selectExpr(
            f"{INVOICE_NODE} AS node",
            "invoice_id",
            "currency",
            f"IF({RECEIVABLE}, amount_total, -amount_total) AS due",
        ),
        ledger.posted_payments.selectExpr(
            f"{PAYMENT_NODE} AS node",
            "currency",
            f"IF({INBOUND}, amount, -amount) AS received",
        ),
    )
    return (
        documents.join(clusters, "node")
        .groupBy("component")
        .agg(
            F.expr("min(invoice_id) AS cluster_id"),
            F.expr("count(due) AS invoice_count"),
            F.expr("count(received) AS payment_count"),
            F.expr("count(DISTINCT currency) AS currency_count"),
            total("due", MONEY_TOTAL).alias("invoiced"),
            total("received", MONEY_TOTAL).alias("paid"),
            total("coalesce(due, -received)", MONEY_TOTAL).alias("imbalance"),
        )
        .drop("component")
    )


def match_unapplied_payments(ledger: Ledger, max_age_days: int = 120) -> DataFrame:
    """Suggest the most likely open invoice for each payment not linked to an invoice.

    Candidates match on partner, currency, amount and direction, and predate the payment by at most
    ``max_age_days``; the latest is suggested. They are counted per day and summed over a range
    window to avoid a many-to-many join between payments and invoices with the same keys.
    """
    match_keys = ["partner_id", "currency", "amount", "inbound"]
    payments = materialize(
        lacking(
            ledger.posted_payments, ledger["invoice_payment"], "payment_id"
        ).selectExpr(
            "payment_id",
            *match_keys[:3],
            f"{INBOUND} AS inbound",
            "unix_date(payment_date) AS day",
        )
    )
    invoices = ledger.invoices.where("state = 'open'").selectExpr(
        "invoice_id",
        *match_keys[:2],
        "amount_total AS amount",
        f"CASE WHEN {RECEIVABLE} THEN true WHEN {PAYABLE} THEN false END AS inbound",
        "unix_date(date_invoice) AS day",
    )
    daily_counts = (
        union_all(invoices.dropna(), payments.dropna())
        .groupBy(*match_keys, "day")
        .agg(
            F.expr("count(invoice_id) AS issued"),
            F.expr("min(invoice_id) AS invoice_id"),
        )
    )
    window = (
        Window.partitionBy(*match_keys).orderBy("day").rangeBetween(-max_age_days, 0)
    )
    candidates = daily_counts.select(
        *match_keys,
        "day",
        F.sum("issued").over(window).alias("candidates"),
        F.max(F.expr("IF(issued > 0, struct(day, invoice_id), NULL)"))
        .over(window)
        .alias("newest"),
    )
    return lookup(payments, candidates, [*match_keys, "day"]).selectExpr(
        "payment_id",
        "coalesce(candidates, 0) AS candidate_count",
        "newest.invoice_id",
        "day - newest.day AS days_apart",
    )
