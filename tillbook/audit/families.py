"""Group transitively linked documents into families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.money import MONEY_TOTAL
from tillbook.operators.graphs import connected_components, tagged_node, trace_to_roots
from tillbook.operators.groups import union_all
from tillbook.operators.joins import semi_join, lookup
from tillbook.sources.ledger import IS_BOOKED, IS_REFUND, Ledger

ORDER, INVOICE = 0, 1


def trace_refund_chains(ledger: Ledger) -> DataFrame:
    """Trace each invoice through refunds and reissues to its root, with the net amount per root.

    Invoices that never reach a root because of a cycle have nulls in all derived columns.
    """
    roots = trace_to_roots(_get_reversal_links(ledger))
    invoices = ledger.invoices.join(
        roots, F.expr("invoice_id = node"), "left"
    ).withColumns(
        {
            "root_id": F.expr("IF(node IS NULL, invoice_id, root)"),
            "depth": F.expr("CAST(IF(node IS NULL, 0, depth) AS int)"),
        }
    )
    amount = apply_sign("amount_total", f"NOT {IS_REFUND}")
    family_stats = invoices.groupBy("root_id").agg(
        F.expr("count(*) AS family_size"),
        total(amount, MONEY_TOTAL, IS_BOOKED).alias("family_net"),
    )
    return lookup(invoices, family_stats, "root_id").select(
        "invoice_id", "root_id", "depth", "family_size", "family_net"
    )


def group_related_documents(ledger: Ledger) -> DataFrame:
    """Label each order and invoice with the lowest ids and the size of its connected component."""
    documents = union_all(
        ledger.orders.selectExpr(
            f"{tagged_node('order_id', ORDER)} AS node", "order_id"
        ),
        ledger.invoices.selectExpr(
            f"{tagged_node('invoice_id', INVOICE)} AS node", "invoice_id"
        ),
    )
    members = documents.join(
        connected_components(_build_document_edges(ledger)), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    family_stats = members.groupBy("component").agg(
        F.expr("min(order_id) AS family_order_id"),
        F.expr("min(invoice_id) AS family_invoice_id"),
        F.expr("count(*) AS family_size"),
    )
    return lookup(members, family_stats, "component", "inner").selectExpr(
        "IF(order_id IS NULL, 'invoice', 'order') AS document_kind",
        "coalesce(order_id, invoice_id) AS document_id",
        *family_stats.columns[1:],
    )


def _get_reversal_links(ledger: Ledger) -> DataFrame:
    """Pair each ``invoice_id`` with the invoice it reverses, excluding dangling references."""
    originals = ledger.invoices.selectExpr("invoice_id AS refund_invoice_id")
    reversals = ledger.invoices.join(originals, "refund_invoice_id", "left_semi")
    return reversals.select("invoice_id", "refund_invoice_id")


def _build_document_edges(ledger: Ledger) -> DataFrame:
    # Link purchases and sales that share a name to the lowest sale id to avoid pairwise edges.
    purchases = ledger.purchases.selectExpr("purchase_id AS order_id", "origin AS name")
    sales = ledger.sales.selectExpr("sale_id AS order_id", "name")
    hubs = semi_join(
        sales.groupBy("name").agg(F.expr("min(order_id) AS hub_id")), purchases, "name"
    )
    order_hub_links = lookup(union_all(purchases, sales), hubs, "name", "inner").where(
        "order_id != hub_id"
    )

    invoice_order_links = (
        ledger["invoice_line"]
        .selectExpr(
            "invoice_id", "explode(array(sale_line_id, purchase_line_id)) AS id"
        )
        .join(ledger["order_line"].select("id", "order_id"), "id")
        .select("invoice_id", "order_id")
        .distinct()
        .join(ledger.invoices, "invoice_id", "left_semi")
        .join(ledger.orders, "order_id", "left_semi")
    )

    def to_edges(df: DataFrame, **endpoints: int) -> DataFrame:
        return df.selectExpr(
            *(tagged_node(*endpoint) for endpoint in endpoints.items())
        ).toDF("a", "b")

    return union_all(
        to_edges(order_hub_links, order_id=ORDER, hub_id=ORDER),
        to_edges(invoice_order_links, invoice_id=INVOICE, order_id=ORDER),
        to_edges(
            _get_reversal_links(ledger), invoice_id=INVOICE, refund_invoice_id=INVOICE
        ),
    )
