"""Plans that train models on the earlier part of the year and evaluate them on the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.cancellation import assess_cancellation_risk
from tillbook.models.demand import forecast_demand
from tillbook.models.payment_delay import forecast_payment_delays
from tillbook.models.segments import segment_stores
from tillbook.session import new_scratch_folder
from tillbook.sources.ledger import Ledger


def cancellation_risk(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict the cancellation probability of each shop order from October onward."""
    ledger = Ledger.open(spark, data_folder)
    return assess_cancellation_risk(
        ledger, date(2024, 10, 1), new_scratch_folder(spark, "model")
    )


def payment_delay_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return predicted and actual days to first payment for each invoice from August onward."""
    ledger = Ledger.open(spark, data_folder)
    return forecast_payment_delays(
        ledger, date(2024, 8, 1), new_scratch_folder(spark, "model")
    )


def product_demand_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return forecast and actual demand per product for the four full weeks of December."""
    ledger = Ledger.open(spark, data_folder)
    return forecast_demand(
        ledger, date(2024, 12, 2), new_scratch_folder(spark, "model")
    )


def store_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each store's activity metrics and assign it to one of four segments."""
    return segment_stores(
        Ledger.open(spark, data_folder), new_scratch_folder(spark, "model")
    )
