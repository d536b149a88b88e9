"""Stock balances and moving average cost per product over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import apply_sign, total
from tillbook.functions.dates import local_date
from tillbook.functions.stock import QUANTITY_TOTAL
from tillbook.operators.joins import lookup_sparse
from tillbook.operators.ordered import OrderedRows, running_count, running_sum
from tillbook.operators.recurrence import linear_recurrence
from tillbook.sources.ledger import Ledger

STOCK_KEY = ["company", "product_id"]


def compute_daily_balances(ledger: Ledger) -> DataFrame:
    """Compute stock inflow, outflow and running balance per company, product and day with moves."""
    move_date = local_date("scheduled_ts", ledger.settings.time_zone)
    daily_totals = (
        ledger.external_moves.where("scheduled_ts IS NOT NULL")
        .groupBy(*STOCK_KEY, move_date.alias("move_date"))
        .agg(
            total("done_qty", QUANTITY_TOTAL, where="direction = 'incoming'").alias(
                "qty_in"
            ),
            total("done_qty", QUANTITY_TOTAL, where="direction = 'outgoing'").alias(
                "qty_out"
            ),
        )
    )
    # Each window partition has at most one row per day, regardless of move volume.
    window = Window.partitionBy(*STOCK_KEY).orderBy("move_date")
    balance = F.sum(F.expr("qty_in - qty_out")).over(window).cast(QUANTITY_TOTAL)
    return daily_totals.withColumn("balance", balance)


def compute_moving_average_cost(ledger: Ledger) -> DataFrame:
    """Compute the stock balance and moving average purchase cost after each move.

    Only purchase receipts in the home currency update the average. It resets on a receipt with no
    stock on hand, and is null before a product's first such receipt.
    """
    home_orders = ledger.orders.where(
        F.col("currency") == ledger.settings.home_currency
    )
    prices = (
        ledger["order_line"]
        .join(home_orders, "order_id", "left_semi")
        .selectExpr("id AS purchase_line_id", "CAST(price_unit AS double) AS price")
    )
    moves = ledger.external_moves.where(
        "scheduled_ts IS NOT NULL AND done_qty > 0"
    ).select(
        "move_id",
        *STOCK_KEY,
        "scheduled_ts",
        apply_sign("done_qty", "direction = 'incoming'").alias("change"),
        F.expr(
            "IF(direction = 'incoming', purchase_line_id, NULL) AS purchase_line_id"
        ),
    )
    priced_moves = lookup_sparse(moves, prices, "purchase_line_id", "move_id").drop(
        "purchase_line_id"
    )
    has_costed_stock = "receipts > 1 AND stock_after > change"
    coefficients = (
        OrderedRows.by(priced_moves, ["scheduled_ts", "move_id"], per=STOCK_KEY)
        .scan(
            stock_after=running_sum("change", QUANTITY_TOTAL),
            receipts=running_count("price IS NOT NULL"),
        )
        .with_columns(
            factor=f"""CASE WHEN price IS NULL THEN 1D
                            WHEN {has_costed_stock} THEN double(stock_after - change) / double(stock_after)
                            ELSE 0D END""",
            addend=f"""CASE WHEN price IS NULL THEN 0D
                            WHEN {has_costed_stock} THEN price * double(change) / double(stock_after)
                            ELSE price END""",
        )
    )
    output_cols = ["move_id", *STOCK_KEY, "stock_after"]
    averages = linear_recurrence(coefficients, "average", [*output_cols, "receipts"])
    return averages.selectExpr(
        *output_cols, "IF(receipts > 0, average, NULL) AS average_cost"
    )
