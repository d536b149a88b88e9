"""Customer return rates and supplier scorecards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.functions.dates import local_date, format_month
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.sources.ledger import Ledger

INCOMING = "direction = 'incoming'"
OUTGOING = "direction = 'outgoing'"


def product_return_rates(ledger: Ledger) -> DataFrame:
    """Compute return rates per product and month of first shipment, regardless of return date."""
    is_shipment = f"{OUTGOING} AND reverses_id IS NULL AND scheduled_ts IS NOT NULL"
    line_totals = (
        ledger.external_moves.where("sale_line_id IS NOT NULL")
        .groupBy("sale_line_id", "product_id")
        .agg(
            F.expr(f"min(IF({is_shipment}, scheduled_ts, NULL)) AS shipped_ts"),
            F.expr(f"any({INCOMING}) AS has_return"),
            total("done_qty", QUANTITY_TOTAL, where=is_shipment).alias("shipped"),
            total("done_qty", QUANTITY_TOTAL, where=INCOMING).alias("returned"),
        )
    )
    month = format_month(local_date("shipped_ts", ledger.settings.time_zone))
    return (
        line_totals.where("shipped_ts IS NOT NULL")
        .groupBy("product_id", month.alias("month"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(has_return) AS returned_lines"),
            total("shipped", QUANTITY_TOTAL).alias("shipped_qty"),
            total("returned", QUANTITY_TOTAL).alias("returned_qty"),
        )
        .withColumn(
            "return_rate",
            F.expr("try_divide(double(returned_qty), double(shipped_qty))"),
        )
    )


def build_supplier_scorecards(ledger: Ledger) -> DataFrame:
    """Summarise each supplier's on-time deliveries, returns and two most returned products."""
    time_zone = ledger.settings.time_zone
    move_totals = ledger.external_moves.groupBy("purchase_line_id").agg(
        F.expr(f"min(IF({INCOMING}, scheduled_ts, NULL)) AS received_ts"),
        total("done_qty", QUANTITY_TOTAL, where=INCOMING).alias("received"),
        total("done_qty", QUANTITY_TOTAL, where=OUTGOING).alias("returned"),
    )
    purchase_lines = ledger.confirmed_purchase_lines.join(
        move_totals, "purchase_line_id", "left"
    )
    is_on_time = local_date("received_ts", time_zone) <= local_date(
        "date_planned", time_zone
    )
    supplier_metrics = purchase_lines.groupBy("supplier_id").agg(
        F.expr("count(DISTINCT purchase_id) AS purchase_count"),
        F.expr("count(*) AS line_count"),
        F.count_if(is_on_time).alias("on_time_lines"),
        total("received", QUANTITY_TOTAL).alias("received_qty"),
        total("returned", QUANTITY_TOTAL).alias("returned_qty"),
    )
    return supplier_metrics.join(
        _get_top_returned_products(ledger), "supplier_id", "left"
    )


def _get_top_returned_products(ledger: Ledger) -> DataFrame:
    returns = ledger.done_moves.where(OUTGOING).select("purchase_line_id", "done_qty")
    # Spark applies the row_number limit in each task before the shuffle (WindowGroupLimit).
    window = Window.partitionBy("supplier_id").orderBy(F.desc("returned"), "product_id")
    return (
        returns.join(ledger.confirmed_purchase_lines, "purchase_line_id")
        .groupBy("supplier_id", "product_id")
        .agg(F.expr("sum(done_qty) AS returned"))
        .where("returned > 0")
        .withColumn("place", F.row_number().over(window))
        .where("place <= 2")
        .groupBy("supplier_id")
        .agg(
            F.expr("max(IF(place = 1, product_id, NULL)) AS worst_product_id"),
            F.expr("max(IF(place = 2, product_id, NULL)) AS second_product_id"),
        )
    )
