"""Predict the days until a customer invoice's first payment, for cash planning.

Delays are long-tailed and depend on the customer's payment terms and whether a card is charged. The
model is therefore a lookup table of medians, and each invoice uses the most specific one available.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.finance.cash import get_customer_invoices, get_customer_payments
from tillbook.models.quality import QUALITY
from tillbook.operators.joins import lookup
from tillbook.session import materialize
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import TEXT, Table

# SQL expressions for an invoice's peer group keys. The first two are null if it has no partner.
PARTNER_AND_CARD = "concat('partner ', partner_id, ' card ', mid IS NOT NULL)"
PARTNER = "concat('partner ', partner_id)"
CARD = "concat('card ', mid IS NOT NULL)"
GLOBAL_GROUP = "'all'"
PEER_GROUPS = (PARTNER_AND_CARD, PARTNER, CARD, GLOBAL_GROUP)

MEDIAN_DELAY = Table("median_delay", {"peers": TEXT, "days": "double"}, key=("peers",))


def forecast_payment_delays(
    ledger: Ledger, train_before: date, folder: str
) -> DataFrame:
    """Train on paid invoices dated before ``train_before`` and predict delays for the rest."""
    invoices = materialize(observed_delays(ledger))
    is_training = F.col("date_invoice") < train_before
    snapshot = Snapshot.open(ledger.spark, folder).stage(
        replace={MEDIAN_DELAY: train(invoices.where(is_training))}
    )
    medians = snapshot.read(MEDIAN_DELAY)
    held_out = invoices.where(~is_training)
    predictions = held_out.join(predict(held_out, medians), "invoice_id")

    baseline = predict(held_out, medians, (PARTNER, GLOBAL_GROUP)).toDF(
        "invoice_id", "baseline_days"
    )
    metrics = predictions.join(baseline, "invoice_id").selectExpr(
        "'mean_absolute_error' AS metric",
        "avg(abs(predicted_days - actual_days)) AS model",
        "avg(abs(baseline_days - actual_days)) AS baseline",
        "count(*) AS held_out_rows",
    )
    snapshot.stage(replace={QUALITY: metrics}).publish()
    return predictions.select("invoice_id", "actual_days", "predicted_days")


def observed_delays(ledger: Ledger) -> DataFrame:
    """Return paid, dated customer invoices with the days to first payment as ``actual_days``."""
    first_payments = (
        get_customer_payments(ledger)
        .groupBy("invoice_id")
        .agg(F.expr("min(payment_date) AS paid_on"))
    )
    return (
        get_customer_invoices(ledger)
        .where("date_invoice IS NOT NULL")
        .join(first_payments, "invoice_id")
        .withColumn("actual_days", F.datediff("paid_on", "date_invoice"))
        .select("invoice_id", "partner_id", "mid", "date_invoice", "actual_days")
    )


def train(invoices: DataFrame) -> DataFrame:
    """Compute the exact median delay per peer group from counts of whole-day delays."""
    group_key = F.expr(f"explode(array_compact(array({', '.join(PEER_GROUPS)})))")
    exploded = invoices.withColumn("peers", group_key)
    return exploded.groupBy("peers").agg(F.expr("median(actual_days) AS days"))


def predict(
    invoices: DataFrame, medians: DataFrame, groups: tuple[str, ...] = PEER_GROUPS
) -> DataFrame:
    """Return ``predicted_days`` per invoice: the first available median in ``groups``, or 0."""
    candidates = invoices.selectExpr(
        "invoice_id", f"posexplode(array({', '.join(groups)})) AS (rank, peers)"
    )
    return (
        lookup(candidates, medians, "peers")
        .groupBy("invoice_id")
        .agg(
            F.expr(
                "coalesce(min_by(days, IF(days IS NULL, NULL, rank)), 0D) AS predicted_days"
            )
        )
    )
