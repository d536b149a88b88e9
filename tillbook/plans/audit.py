"""Plans for ledger audits."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.audit import families, invoices, links, matching, payments, purchasing
from tillbook.sources.ledger import Ledger


def three_way_match(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the ordered, received and billed quantities of each purchase line."""
    return matching.three_way_match(Ledger.open(spark, data_folder))


def cancellation_balance_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check whether each cancelled sale nets to zero in quantity and amount."""
    return matching.compute_cancellation_balances(Ledger.open(spark, data_folder))


def invoice_total_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find invoices whose header totals do not match their lines."""
    return invoices.find_total_mismatches(Ledger.open(spark, data_folder))


def invoice_number_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find missing and duplicate numbers in each invoice series."""
    return invoices.find_numbering_gaps(Ledger.open(spark, data_folder))


def invoice_audit_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select all high-value invoices and a reproducible random sample of the rest."""
    return invoices.draw_audit_sample(Ledger.open(spark, data_folder))


def duplicate_payments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find suspected duplicate payments."""
    return payments.find_duplicate_payments(Ledger.open(spark, data_folder))


def delivery_report_dropouts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find completed customer stock moves missing from the delivery report, with the reason."""
    return links.find_unreportable_deliveries(Ledger.open(spark, data_folder))


def link_integrity_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count null and orphaned references for each foreign key in the ledger."""
    return links.check_referential_integrity(Ledger.open(spark, data_folder))


def origin_link_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find origin references that do not resolve to exactly one sale."""
    return links.find_unresolved_origins(Ledger.open(spark, data_folder))


def refund_chains(spark: SparkSession, data_folder: str) -> DataFrame:
    """Trace each invoice to the root invoice of its refund chain."""
    return families.trace_refund_chains(Ledger.open(spark, data_folder))


def document_families(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group related orders and invoices by business transaction."""
    return families.group_related_documents(Ledger.open(spark, data_folder))


def unpurchased_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find buy-to-order goods that were sold or are about to ship without a purchase."""
    return purchasing.unpurchased_sales(Ledger.open(spark, data_folder))
