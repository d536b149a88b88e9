"""Plans that parse and inspect the landed feed without modifying the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.feed import cursors, freshness, listings, orders, prices
from tillbook.feed.filters import Compare, all_of, any_of, filter_records
from tillbook.feed.records import FETCH_ORDER, KEY, sound, validate_feed
from tillbook.feed.registry import BindingRegistry
from tillbook.operators.mapping import apply_mapping
from tillbook.plans.close import read_landed_records, read_landed_responses
from tillbook.session import new_scratch_folder
from tillbook.sources.ledger import Ledger

# Recently changed high-priced items, and recent orders that were cancelled or heavily discounted.
WATCH_LIST = {
    "supplier": all_of(),
    "item": all_of(
        Compare("TEIKA", ">=", 1000),
        any_of(
            *(
                Compare(field, ">=", "2024-12-20")
                for field in ("REGIST_DATE", "UPDATE_DATE")
            )
        ),
    ),
    "order": any_of(
        Compare("CANCEL_DATE", ">=", "2025-01-10"),
        all_of(
            Compare("REGIST_DATE", ">=", "2025-01-10"),
            Compare("COUPON_WARIBIKI", ">=", 500),
        ),
    ),
}


def feed_listing_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the listed ids and the failed polls, and return the listed ids."""
    responses = read_landed_responses(spark, data_folder)
    scan_result = listings.scan_listings(
        responses, new_scratch_folder(spark, "listings")
    )
    return scan_result.read(listings.LISTED_ID)


def failed_polls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find polls that may have missed records because a listing page is missing."""
    return listings.failed_runs(
        listings.check_pages(read_landed_responses(spark, data_folder))
    )


def feed_keyed_fetch(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check whether each listed id was fetched in the same poll."""
    return listings.fetch_outcomes(read_landed_responses(spark, data_folder))


def order_eligibility(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag the listed orders that are eligible for fetching, with a reason for each exclusion."""
    return listings.order_eligibility(read_landed_responses(spark, data_folder))


def feed_incremental_scan(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the records covered by an incremental poll from each shop's cursor."""
    ledger = Ledger.open(spark, data_folder)
    return cursors.incremental_records(
        ledger, read_landed_responses(spark, data_folder)
    )


def declared_listing_filter(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply a declarative filter to the latest records within each shop's cursor range."""
    ledger = Ledger.open(spark, data_folder)
    return filter_records(ledger, read_landed_responses(spark, data_folder), WATCH_LIST)


def validate_feed_records(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write valid records to typed tables and return the quarantined records."""
    tables = validate_feed(
        read_landed_responses(spark, data_folder), new_scratch_folder(spark, "records")
    )
    return tables["quarantine"].select(
        "response_id", "backend_id", "entity", "external_id", "reason", "body"
    )


def feed_order_decode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Decode valid order responses, converting times to UTC and resolving the payment journal."""
    records = read_landed_records(spark, data_folder, "order")
    return orders.decode_orders(Ledger.open(spark, data_folder), records)


def feed_order_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve the lines of eligible orders to the ledger's products and sales."""
    records = read_landed_records(spark, data_folder, "order")
    return orders.resolve_order_lines(Ledger.open(spark, data_folder), records)


def binding_registry(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the bindings by key and report unbound, unused and conflicting keys."""
    ledger = Ledger.open(spark, data_folder)
    folder = new_scratch_folder(spark, "bindings")
    return BindingRegistry.store(ledger, folder).usage(
        read_landed_responses(spark, data_folder)
    )


def feed_ledger_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find discrepancies between the shops' current orders and the ledger's sales."""
    records = read_landed_records(spark, data_folder, "order")
    return orders.reconcile_orders(Ledger.open(spark, data_folder), records)


def declared_feed_mapping(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a table of current orders from a declarative mapping instead of a dedicated job."""
    valid_records = sound(read_landed_records(spark, data_folder, "order"))
    return apply_mapping(valid_records, orders.CURRENT_ORDER_MAPPING, KEY, FETCH_ORDER)


def item_sync_decisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Determine whether each fetched item overwrites a product or is skipped."""
    items = read_landed_records(spark, data_folder, "item")
    return freshness.compute_sync_decisions(Ledger.open(spark, data_folder), items)


def item_price_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build each item's list price and cost history as validity intervals."""
    return prices.build_price_history(read_landed_records(spark, data_folder, "item"))


def order_price_check(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find order lines whose price differs from the catalogue price at the time of the order."""
    return prices.find_price_mismatches(
        read_landed_records(spark, data_folder, "order"),
        read_landed_records(spark, data_folder, "item"),
    )
