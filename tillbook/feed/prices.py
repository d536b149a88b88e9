"""Catalogue price history, rebuilt from duplicate and late-arriving item versions."""

from pyspark.sql import DataFrame

from tillbook.feed.orders import explode_lines
from tillbook.feed.records import FETCH_ORDER, KEY, get_latest_valid_records, sound
from tillbook.operators.asof import as_of_join
from tillbook.operators.groups import last_per_key
from tillbook.operators.ordered import OrderedRows, lead_row, lag_row, running_count


def get_item_versions(items: DataFrame) -> DataFrame:
    """Return prices deduplicated by item and update time, keeping the latest fetch."""
    timestamped_items = sound(items).where("updated_ts IS NOT NULL")
    versions = timestamped_items.select(
        *KEY, *FETCH_ORDER, "updated_ts", "list_price", "cost"
    )
    return last_per_key(versions, [*KEY, "updated_ts"], FETCH_ORDER).drop(*FETCH_ORDER)


def build_price_history(items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's list price and cost, without gaps or overlaps."""
    periods = (
        OrderedRows.by(get_item_versions(items), ["updated_ts"], per=KEY)
        .scan(before=lag_row("list_price", "cost"))
        .where("NOT before <=> struct(list_price, cost)")
        .scan(version_no=running_count(), after=lead_row("updated_ts"))
    )
    return periods.rows.selectExpr(
        *KEY,
        "version_no",
        "list_price",
        "cost",
        "updated_ts AS valid_from",
        "after.updated_ts AS valid_to",
    )


def find_price_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return order lines whose price differs from the list price in effect at order time."""
    lines = explode_lines(
        get_latest_valid_records(orders, "registered_ts", "lines"), "registered_ts"
    ).selectExpr(
        *KEY,
        "line_no",
        "item_number",
        "price_unit AS order_price",
        "registered_ts AS moment",
    )
    catalogue = get_item_versions(items).selectExpr(
        "backend_id",
        "external_id AS item_number",
        "updated_ts AS moment",
        "list_price",
        "updated_ts AS price_since",
    )
    priced_lines = as_of_join(
        lines.dropna(), catalogue, ["backend_id", "item_number"], "moment"
    )
    return priced_lines.where("order_price != list_price").drop("moment")
