"""Detect likely duplicate payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedRows, latest, lag_row
from tillbook.sources.ledger import Ledger


def find_duplicate_payments(ledger: Ledger, max_gap_days: int = 3) -> DataFrame:
    """Find payments made within ``max_gap_days`` of the previous matching payment.

    ``original_id`` is the first payment in each such sequence. Payments match on partner,
    direction, currency, amount and invoice set. An invoice set can be too large for one row, so
    sets are compared by size and a 192-bit order-independent hash.
    """
    hashes_sql = ", ".join(
        f"bit_xor(xxhash64({salt}, invoice_id))" for salt in range(3)
    )
    invoice_sets = ledger.payment_links.groupBy("payment_id").agg(
        F.expr(f"array(count(*), {hashes_sql}) AS invoice_set")
    )
    match_keys = ["partner_id", "payment_type", "currency", "amount", "invoice_set"]
    sort_keys = ["payment_date", "create_ts", "payment_id"]
    payments = (
        ledger.posted_payments.where("partner_id IS NOT NULL")
        .join(invoice_sets, "payment_id", "left")
        .select(*match_keys, *sort_keys)
    )
    is_duplicate = f"datediff(payment_date, before.payment_date) <= {max_gap_days}"
    sessionized_payments = (
        OrderedRows.by(payments, sort_keys, per=match_keys)
        .scan(before=lag_row("payment_date"))
        .scan(
            first=latest(f"IF({is_duplicate}, NULL, struct(payment_id, payment_date))")
        )
    )
    return sessionized_payments.rows.where(is_duplicate).selectExpr(
        "payment_id",
        "first.payment_id AS original_id",
        "datediff(payment_date, first.payment_date) AS days_after",
        "amount",
        "currency",
    )
