"""Order-to-cash cycle times and payment delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.finance.settlements import INBOUND
from tillbook.functions.dates import local_date
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.sources.ledger import Ledger


def order_to_cash_times(ledger: Ledger) -> DataFrame:
    """Return the first shipment, first invoice and last payment dates of each confirmed sale."""
    time_zone = ledger.settings.time_zone
    last_payment_date = F.expr("max(payment_date) AS paid_on")
    payment_dates = (
        get_customer_payments(ledger).groupBy("invoice_id").agg(last_payment_date)
    )
    invoices = get_customer_invoices(ledger).select("invoice_id", "date_invoice")
    invoice_dates = invoices.join(payment_dates, "invoice_id", "left")
    invoice_lines = lookup(ledger["invoice_line"], invoice_dates, "invoice_id", "inner")
    events = union_all(
        ledger.done_moves.where("direction = 'outgoing'").select(
            "sale_line_id", "scheduled_ts"
        ),
        invoice_lines.select("sale_line_id", "date_invoice", "paid_on"),
    )
    milestones = (
        events.join(ledger.sale_lines.select("sale_line_id", "sale_id"), "sale_line_id")
        .groupBy("sale_id")
        .agg(
            local_date("min(scheduled_ts)", time_zone).alias("shipped_on"),
            F.expr("min(date_invoice) AS invoiced_on"),
            F.expr("max(paid_on) AS last_paid_on"),
        )
    )
    return (
        ledger.sales.where("state IN ('sale', 'done')")
        .select("sale_id", local_date("date_order", time_zone).alias("ordered_on"))
        .join(milestones, "sale_id", "left")
        .selectExpr(
            "*",
            "datediff(last_paid_on, ordered_on) AS days_to_cash",
            """CASE WHEN last_paid_on IS NOT NULL THEN 'paid'
                    WHEN invoiced_on IS NOT NULL THEN 'invoiced'
                    WHEN shipped_on IS NOT NULL THEN 'shipped'
                    ELSE 'ordered' END AS stage""",
        )
    )


def estimate_payment_delay_quantiles(
    ledger: Ledger, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 days from invoice to payment for each payment journal.

    Each estimate is an observed delay, with a relative rank error of at most ``1 / accuracy``
    over the invoice-payment links.
    """
    dated_invoices = get_customer_invoices(ledger).where("date_invoice IS NOT NULL")
    delay_days = F.datediff("payment_date", "date_invoice")
    return (
        get_customer_payments(ledger)
        .join(dated_invoices.select("invoice_id", "date_invoice"), "invoice_id")
        .groupBy("journal_id")
        .agg(
            F.expr("count(*) AS link_count"),
            F.percentile_approx(delay_days, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "journal_id", "link_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def get_customer_invoices(ledger: Ledger) -> DataFrame:
    """Return booked customer invoices."""
    return ledger.booked_invoices.where("type = 'out_invoice'")


def get_customer_payments(ledger: Ledger) -> DataFrame:
    """Return posted inbound payments with date and journal, one row per linked ``invoice_id``."""
    payments = ledger.posted_payments.where(INBOUND)
    return ledger.payment_links.join(
        payments.select("payment_id", "payment_date", "journal_id"), "payment_id"
    )
