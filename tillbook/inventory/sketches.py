"""Approximate aggregations over stock moves that shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import local_date, format_month
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import TEXT, Table

# Maps each distinct-count dimension to its id column in the moves.
REACH_COLUMNS = {"store": "partner_id", "product": "product_id", "order": "order_id"}

# 2^15 registers give a standard error of about 0.6 percent.
REGISTER_BITS = 15

MONTHLY_REACH = Table(
    "monthly_reach",
    {
        "company": TEXT,
        "month": TEXT,
        "move_count": "bigint",
        **dict.fromkeys(REACH_COLUMNS, "binary"),
    },
    key=("company", "month"),
)


def build_monthly_reach_sketches(ledger: Ledger) -> DataFrame:
    """Build HyperLogLog sketches of shipment stores, products and orders per company and month."""
    month = format_month(local_date("scheduled_ts", ledger.settings.time_zone))
    return (
        ledger.done_moves.where("direction = 'outgoing'")
        .where("sale_line_id IS NOT NULL AND scheduled_ts IS NOT NULL")
        .groupBy("company", month.alias("month"))
        .agg(
            F.expr("count(*) AS move_count"),
            *(
                F.hll_sketch_agg(id_col, REGISTER_BITS).alias(name)
                for name, id_col in REACH_COLUMNS.items()
            ),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per company and month, plus an ``all`` row across months.

    Filter the stored sketches first to cover any other period without rescanning the moves.
    """
    return (
        sketches.withColumn("month", F.expr("explode(array(month, 'all'))"))
        .groupBy("company", "month")
        .agg(
            F.expr("sum(move_count) AS move_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_count")
                for name in REACH_COLUMNS
            ),
        )
    )


def find_frequent_products(ledger: Ledger, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of a company's shipments or of its receipts.

    The frequent-items sketch's error is below ``0.1 * min_share``, so there are no false negatives
    and no product with a share below ``0.8 * min_share`` is reported.
    """
    threshold = 0.9 * min_share
    top_k_sql = f"approx_top_k(product_id, {int(2 / min_share)}, {int(50 / min_share)})"
    return (
        ledger.external_moves.groupBy("company", "direction")
        .agg(F.expr(f"{top_k_sql} AS top"), F.expr("count(*) AS total_moves"))
        .selectExpr(
            "company",
            "direction",
            "inline(top) AS (product_id, estimated_moves)",
            "total_moves",
        )
        .where(F.col("estimated_moves") >= F.col("total_moves") * threshold)
    )
