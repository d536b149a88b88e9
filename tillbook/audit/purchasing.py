"""Find sales of buy-to-order products that are not fully covered by purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.joins import lookup
from tillbook.sources.ledger import Ledger
from tillbook.sync.booking import bought_products
from tillbook.sync.workflow import automatic_workflows


def unpurchased_sales(ledger: Ledger) -> DataFrame:
    """Find each sale name and product whose demand exceeds the purchases with that origin.

    Covers non-cancelled sales that are confirmed, or are drafts the automatic workflow is about
    to ship, since an import confirms those without creating purchases. Sales with the same name
    are aggregated together.
    """
    auto_workflows = automatic_workflows(ledger).withColumn("is_automatic", F.lit(True))
    sales = (
        lookup(ledger.sales.where("NOT is_cancelled"), auto_workflows, "workflow_id")
        .where("state IN ('sale', 'done') OR (state = 'draft' AND is_automatic)")
        .selectExpr("sale_id", "name AS sale_name", "state = 'draft' AS is_draft")
    )
    shipped_totals = ledger.external_moves.groupBy("sale_line_id").agg(
        F.sum(apply_sign("done_qty", "direction = 'outgoing'")).alias("shipped")
    )
    demand = (
        ledger.sale_lines.where("quantity > 0")
        .join(bought_products(ledger), "product_id", "left_semi")
        .join(sales, "sale_id")
        .join(shipped_totals, "sale_line_id", "left")
        .groupBy("sale_name", "product_id")
        .agg(
            F.min("sale_id").alias("sale_id"),
            F.every("is_draft").alias("all_draft"),
            total("quantity", QUANTITY_TOTAL).alias("needed_qty"),
            total("shipped", QUANTITY_TOTAL).alias("shipped_qty"),
        )
    )
    origins = ledger.purchases.where("state != 'cancel'").select(
        "purchase_id", "origin"
    )
    purchased_totals = (
        ledger.purchase_lines.join(origins, "purchase_id")
        .groupBy(F.col("origin").alias("sale_name"), "product_id")
        .agg(total("quantity", QUANTITY_TOTAL).alias("purchased_qty"))
    )
    return (
        demand.join(purchased_totals, ["sale_name", "product_id"], "left")
        .fillna(0, ["purchased_qty"])
        .where("needed_qty > purchased_qty")
        .select(*demand.columns[:-1], "purchased_qty", "shipped_qty")
    )
