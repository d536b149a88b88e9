"""Allocate shared payments to their invoices in FIFO order to compute accurate balances.

Payments are applied sequentially, and each allocation depends on all earlier payments reachable
through shared invoices. Clusters (connected components) are independent, so the payment-invoice
links are sorted by cluster and time, and each slice is processed in its own task.

Most clusters have a single payment or a single invoice and need only running sums. Other clusters
that span slices are settled iteratively: a slice is recomputed when its opening balances change.
Each pass finalizes at least one more slice, and clusters that have converged are skipped.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.finance.settlements import INBOUND, INVOICE_NODE, PAYMENT_NODE
from tillbook.functions.money import MONEY
from tillbook.operators.graphs import connected_components
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import SEQUENCE, SLICE, OrderedRows, running_sum
from tillbook.session import materialize, register_pickle_by_value
from tillbook.sources.ledger import Ledger

register_pickle_by_value(__name__)

# All amounts are in cents. Each link has the full payment and invoice amounts (``paid``,
# ``billed``), their balances at the start of its slice (``*_at_start``), and their balances just
# before the link is applied (``offered``, ``owed``).
LINK_COLUMNS = [SEQUENCE, "component", "payment_id", "invoice_id", "paid", "billed"]
OPENING_BALANCE_COLUMNS = ["offered_at_start", "owed_at_start"]
BALANCE_COLUMNS = ["offered", "owed"]


def allocate_payments(ledger: Ledger) -> DataFrame:
    """Return the amount allocated per customer payment and invoice, and both remaining balances."""
    links = materialize(_get_eligible_links(ledger))
    clusters = connected_components(links.selectExpr(INVOICE_NODE, PAYMENT_NODE))
    links = lookup(
        links.withColumn("node", F.expr(INVOICE_NODE)), clusters, "node", "inner"
    )
    cluster_flags = links.groupBy("component").agg(
        F.expr("min(payment_id) = max(payment_id) AS one_payment"),
        F.expr("min(invoice_id) = max(invoice_id) AS one_invoice"),
    )
    ordered = OrderedRows.by(
        lookup(links, cluster_flags, "component", "inner"),
        [
            "payment_date",
            "create_ts",
            "payment_id",
            F.asc_nulls_last("date_invoice"),
            "invoice_id",
        ],
        per="component",
    ).with_columns(offered_at_start="paid", owed_at_start="billed")

    many_to_many = ordered.where("NOT (one_payment OR one_invoice)")
    settled = union_all(
        _settle_star_clusters(ordered.where("one_payment OR one_invoice")),
        _settle(many_to_many.not_crossing()),
        *(
            _settle_across_slices(many_to_many.crossing())
            if ordered.split_groups
            else ()
        ),
    )

    def cents_to_money(cents_sql: str, name: str) -> str:
        return f"CAST(CAST({cents_sql} AS decimal(18,0)) / 100 AS {MONEY}) AS {name}"

    return settled.selectExpr(
        "payment_id",
        "invoice_id",
        cents_to_money("least(owed, offered)", "allocated"),
        cents_to_money("greatest(owed - offered, 0)", "invoice_left"),
        cents_to_money("greatest(offered - owed, 0)", "payment_left"),
    )


def _get_eligible_links(ledger: Ledger) -> DataFrame:
    payments = ledger.posted_payments.where(f"{INBOUND} AND amount > 0").selectExpr(
        "payment_id",
        "payment_date",
        "create_ts",
        "currency",
        "bigint(amount * 100) AS paid",
    )
    invoices = ledger.booked_invoices.where(
        "type = 'out_invoice' AND amount_total > 0"
    ).selectExpr(
        "invoice_id", "date_invoice", "currency", "bigint(amount_total * 100) AS billed"
    )
    links = ledger.payment_links.join(payments, "payment_id")
    return links.join(invoices, ["invoice_id", "currency"])


def _settle_star_clusters(links: OrderedRows) -> DataFrame:
    """Compute balances for single-payment or single-invoice clusters using running sums."""
    cents_type = "decimal(38,0)"
    running_totals = links.scan(
        all_paid=running_sum(f"CAST(paid AS {cents_type})", cents_type),
        all_billed=running_sum(f"CAST(billed AS {cents_type})", cents_type),
    )
    return running_totals.with_columns(
        offered="IF(one_payment, bigint(greatest(paid - all_billed + billed, 0)), paid)",
        owed="IF(one_invoice, bigint(greatest(billed - all_paid + paid, 0)), billed)",
    ).rows.select("payment_id", "invoice_id", *BALANCE_COLUMNS)


def _settle_across_slices(links: OrderedRows) -> list[DataFrame]:
    """Settle iteratively, materializing each pass's segments (a cluster's links in one slice)."""
    segment_key = F.concat_ws(":", "component", SLICE)
    passes = [materialize(_settle(links))]
    last_pass = {
        key: 0 for (key,) in passes[0].select(segment_key).distinct().collect()
    }

    def get_latest_results(segments: Collection[str]) -> list[DataFrame]:
        return [
            passes[pass_index].where(
                segment_key.isin(
                    [key for key in segments if last_pass[key] == pass_index]
                )
            )
            for pass_index in {last_pass[key] for key in segments}
        ]

    pending_segments = list(last_pass)
    while pending_segments:
        settled = union_all(*get_latest_results(pending_segments))
        updated = (
            settled.withColumn("assumed", F.struct(*OPENING_BALANCE_COLUMNS))
            .transform(
                _with_opening_balance,
                settled,
                "payment_id",
                "paid",
                "owed",
                "offered_at_start",
            )
            .transform(
                _with_opening_balance,
                settled,
                "invoice_id",
                "billed",
                "offered",
                "owed_at_start",
            )
        )
        changed = (
            updated.where(F.col("assumed") != F.struct(*OPENING_BALANCE_COLUMNS))
            .select(segment_key)
            .distinct()
        )
        if stale_segments := [key for (key,) in changed.collect()]:
            last_pass |= dict.fromkeys(stale_segments, len(passes))
            passes.append(
                materialize(
                    _settle(
                        links.with_rows(updated.where(segment_key.isin(stale_segments)))
                    )
                )
            )
        active_clusters = {key.partition(":")[0] for key in stale_segments}
        pending_segments = [
            key for key in pending_segments if key.partition(":")[0] in active_clusters
        ]
    return get_latest_results(last_pass)


def _with_opening_balance(
    links: DataFrame,
    settled: DataFrame,
    document: str,
    whole: str,
    claim: str,
    name: str,
) -> DataFrame:
    """Set column ``name`` to the balance of each link's ``document`` after all earlier slices."""
    preceding_slices = (
        Window.partitionBy(document)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = settled.groupBy(document, SLICE).agg(
        F.sum(F.sum(F.col(claim).cast("decimal(18,0)")))
        .over(preceding_slices)
        .alias("claimed")
    )
    opening_balance = F.expr(f"bigint(greatest({whole} - coalesce(claimed, 0), 0))")
    return (
        lookup(links, prior_totals, [document, SLICE])
        .withColumn(name, opening_balance)
        .drop("claimed")
    )


def _settle(links: OrderedRows) -> DataFrame:
    columns_ddl = ", ".join(
        f"{name} bigint"
        for name in (*LINK_COLUMNS, *OPENING_BALANCE_COLUMNS, *BALANCE_COLUMNS)
    )
    return links.map_slices(
        _allocate_slice,
        [*LINK_COLUMNS, *OPENING_BALANCE_COLUMNS],
        f"{SLICE} int, {columns_ddl}",
    )


def _allocate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a slice's links sequentially, recording the balances before each allocation."""
    current_payment_id = payment_balance = None
    invoice_balances: dict[int, int] = {}
    for batch in filter(len, batches):
        balances_before = []
        links = (
            batch.select(["payment_id", "invoice_id", *OPENING_BALANCE_COLUMNS])
            .to_pydict()
            .values()
        )
        for (
            payment_id,
            invoice_id,
            opening_payment_balance,
            opening_invoice_balance,
        ) in zip(*links):
            if payment_id != current_payment_id:
                current_payment_id = payment_id
                payment_balance = opening_payment_balance
            amount_due = invoice_balances.get(invoice_id, opening_invoice_balance)
            balances_before.append((payment_balance, amount_due))
            invoice_balances[invoice_id], payment_balance = max(
                amount_due - payment_balance, 0
            ), max(payment_balance - amount_due, 0)
        for name, values in zip(BALANCE_COLUMNS, zip(*balances_before)):
            batch = batch.append_column(name, pa.array(values, pa.int64()))
        yield batch
