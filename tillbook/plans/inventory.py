"""Plans for stock levels, returns and approximate aggregates over stock moves."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.inventory import levels, returns, sketches
from tillbook.session import new_scratch_folder
from tillbook.sources.ledger import Ledger
from tillbook.sources.snapshot import overwrite_table


def stock_daily_balance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the running stock balance per company, product and day."""
    return levels.compute_daily_balances(Ledger.open(spark, data_folder))


def moving_average_cost(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the quantity on hand and moving average cost after each stock move."""
    return levels.compute_moving_average_cost(Ledger.open(spark, data_folder))


def product_return_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the return rate of each product's monthly shipments."""
    return returns.product_return_rates(Ledger.open(spark, data_folder))


def supplier_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute on-time delivery and return metrics for each supplier."""
    return returns.build_supplier_scorecards(Ledger.open(spark, data_folder))


def approx_monthly_reach(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct store, product and order counts."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        Ledger.open(spark, data_folder)
    )
    table = overwrite_table(
        monthly_sketches, sketches.MONTHLY_REACH, new_scratch_folder(spark, "reach")
    )
    return sketches.estimate_reach(table)


def approx_frequent_products(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the most frequent products in shipments and receipts."""
    return sketches.find_frequent_products(Ledger.open(spark, data_folder))
