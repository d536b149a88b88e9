"""Company, reporting dates and input readers shared by the plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.feed.records import validate_records
from tillbook.session import new_scratch_folder
from tillbook.sources.ledger import Ledger
from tillbook.sources.tables import FEED_RESPONSE

COMPANY = "JP01"
HALF_YEAR_START = date(2024, 4, 1)
HALF_YEAR_END = date(2024, 9, 30)
YEAR_END = date(2024, 12, 31)
RUN_TIME = datetime(2025, 2, 1)


def working_ledger(spark: SparkSession, data_folder: str) -> Ledger:
    """Create a branch of the ledger dump that writes its changes to a scratch folder."""
    return Ledger.open(spark, data_folder).branch(new_scratch_folder(spark, "ledger"))


def read_landed_responses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the raw feed responses stored alongside the ledger dump."""
    return FEED_RESPONSE.read(spark, FEED_RESPONSE.path_in(data_folder))


def read_landed_records(
    spark: SparkSession, data_folder: str, entity: str
) -> DataFrame:
    """Read and validate the landed feed records for one entity."""
    return validate_records(read_landed_responses(spark, data_folder), entity)
