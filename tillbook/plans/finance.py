"""Plans for balances, settlements, exchange rates and revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.finance import allocation, balances, cash, exchange, revenue, settlements
from tillbook.plans.close import YEAR_END
from tillbook.sources.ledger import Ledger


def open_balance_aging(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute open receivables and payables at year end by partner and aging bucket."""
    return balances.open_balance_aging(Ledger.open(spark, data_folder), YEAR_END)


def store_statement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build each store's account statement with a running balance."""
    return balances.build_store_statements(Ledger.open(spark, data_folder))


def exchange_differences(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute monthly realized exchange gains and losses between booking and payment."""
    return exchange.exchange_differences(Ledger.open(spark, data_folder))


def missing_rate_backfill(spark: SparkSession, data_folder: str) -> DataFrame:
    """Propose an exchange rate for each foreign-currency document that is missing one."""
    return exchange.propose_missing_rates(Ledger.open(spark, data_folder))


def exchange_rate_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find exchange rates that deviate from the monthly median by more than 10%."""
    return exchange.find_rate_outliers(Ledger.open(spark, data_folder))


def merchant_settlement_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute daily totals to reconcile against payment provider statements."""
    return settlements.compute_merchant_totals(Ledger.open(spark, data_folder))


def settlement_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the balance of each cluster of invoices and payments linked by settlement."""
    return settlements.settlement_clusters(Ledger.open(spark, data_folder))


def unapplied_payment_matches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Match each unapplied payment to its most likely open invoice."""
    return settlements.match_unapplied_payments(Ledger.open(spark, data_folder))


def payment_allocation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Allocate customer payments to their invoices, oldest first (FIFO)."""
    return allocation.allocate_payments(Ledger.open(spark, data_folder))


def monthly_revenue_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roll up net sales and tax by company, month and store, with subtotals."""
    return revenue.build_revenue_rollup(Ledger.open(spark, data_folder))


def order_margin(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the revenue, cost and margin of each sale."""
    return revenue.compute_order_margins(Ledger.open(spark, data_folder))


def unbilled_deliveries(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report goods shipped but not invoiced as of each month end in the year."""
    return revenue.unbilled_deliveries(Ledger.open(spark, data_folder), YEAR_END.year)


def move_amount_allocation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Allocate invoiced amounts to the corresponding shipments."""
    return revenue.allocate_to_moves(Ledger.open(spark, data_folder))


def order_to_cash_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the order-to-cash milestones that each confirmed sale has reached, and when."""
    return cash.order_to_cash_times(Ledger.open(spark, data_folder))


def approx_payment_delay_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate quantiles of customer payment delay, in days, for each payment method."""
    return cash.estimate_payment_delay_quantiles(Ledger.open(spark, data_folder))
