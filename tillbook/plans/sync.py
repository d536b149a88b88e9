"""Plans that modify the ledger. Each starts from the dump and publishes to a scratch folder."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.feed.cursors import advance_cursors
from tillbook.feed.listings import stored_pages
from tillbook.feed.orders import resolve_line_products, get_unbound_orders
from tillbook.feed.records import KEY, RECORD_KEY, validate_entities
from tillbook.functions.columns import sum_array
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import QUANTITY_TIMES_PRICE
from tillbook.operators.groups import union_all
from tillbook.operators.mapping import Children, FeedMapping
from tillbook.plans.close import (
    COMPANY,
    RUN_TIME,
    read_landed_records,
    read_landed_responses,
    working_ledger,
)
from tillbook.reports import DeliveryRequest, ReceiptRequest, export_report
from tillbook.session import run_concurrently, new_scratch_folder
from tillbook.sources.ledger import Ledger
from tillbook.sources.load import compute_control_totals, load_ledger, read_dump
from tillbook.sources.tables import FEED_RESPONSE
from tillbook.sync import (
    booking,
    cancellation,
    catalog,
    dependencies,
    orders,
    run,
    workflow,
)
from tillbook.sync.custom import Mappings, stored_fields
from tillbook.sync.outcome import Outcome
from tillbook.sync.parents import import_with_parents
from tillbook.sync.repair import make_landed_fetcher, repair_records

# UTC timestamps that split the responses into batches.
BATCH_BOUNDARIES = (datetime(2025, 1, 1), datetime(2025, 1, 16))

# One digit below the maximum decimal precision, so adding two values does not reduce the scale.
_LINE_MARGIN = "decimal(37,9)"


def _line_margin(line: Column) -> Column:
    return (line.quantity * (line.price_unit - line.cost)).cast(_LINE_MARGIN)


def _with_order_margin(sales: DataFrame) -> DataFrame:
    margin = sum_array("lines.margin", _LINE_MARGIN)
    return sales.withColumn("margin", margin.cast(QUANTITY_TIMES_PRICE))


# Adds prefixed vendor codes and margins per item, line and order. Also serves as an example for
# other custom mappings.
MARGIN_FIELDS = {
    "supplier": FeedMapping(computed={"ref": "concat('V-', code)"}),
    "item": FeedMapping(
        computed={"margin": f"CAST(list_price - cost AS {QUANTITY_TIMES_PRICE})"},
        create_only={"launch_price": "list_price"},
    ),
    "order": FeedMapping(
        renamed={"payment_code": "payment_method"},
        nested={"lines": Children("lines", computed={"margin": _line_margin})},
        after=[_with_order_margin],
    ),
}


def ledger_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate and publish the dump, and return the published ledger's control totals."""
    ledger_folder = new_scratch_folder(spark, "ledger")
    load_ledger(spark, read_dump(spark, data_folder), ledger_folder)
    return compute_control_totals(Ledger.open(spark, ledger_folder))


def storefront_sync(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import the full feed, run all downstream steps, and return the action for each key."""
    return _run_sync(spark, data_folder).rows.select(*RECORD_KEY, "action", "ledger_id")


def incremental_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land and import the feed incrementally in three batches, and return the import log."""
    ledger = working_ledger(spark, data_folder)
    responses = read_landed_responses(spark, data_folder)
    landing_folder = new_scratch_folder(spark, "landing")
    boundary_conditions = [
        F.col("ingest_ts") >= timestamp_ntz_literal(boundary)
        for boundary in BATCH_BOUNDARIES
    ]
    for has_started, has_ended in pairwise(
        [F.lit(True), *boundary_conditions, F.lit(False)]
    ):
        responses.where(has_started & ~has_ended).write.mode("append").parquet(
            landing_folder
        )
        ledger = run.run_sync(spark, landing_folder, ledger.folder, RUN_TIME).ledger
    return ledger["import_log"].drop("ledger_id")


def custom_field_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import the feed with custom code and margin mappings, and return each key's stored values."""
    ledger, actions = _run_sync(spark, data_folder, MARGIN_FIELDS)
    field_dfs = (
        stored_fields(ledger, entity).withColumn("entity", F.lit(entity))
        for entity in run.ENTITIES
    )
    write_actions = actions.where(
        "action IN ('created', 'adopted', 'updated', 'imported')"
    )
    return write_actions.join(union_all(*field_dfs), RECORD_KEY, "left").select(
        *RECORD_KEY, "action", "ref", "payment_code", "margin", "launch_price"
    )


def parent_refresh_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import new orders after refreshing their items and suppliers, and return those parents."""
    ledger = working_ledger(spark, data_folder)
    responses = read_landed_responses(spark, data_folder)
    return import_with_parents(ledger, responses, refresh=True).publish().rows


def synced_ledger_reports(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sync the ledger, then export its delivery and receipt reports for all dates.

    Returns the union of both reports on their shared columns, with ``report`` naming the source.
    """
    ledger, responses = working_ledger(spark, data_folder), read_landed_responses(
        spark, data_folder
    )
    ledger = run.sync_feed(ledger, responses, RUN_TIME, catch_up=True).publish().ledger

    def run_export(name: str, request: DeliveryRequest | ReceiptRequest) -> DataFrame:
        return export_report(
            ledger, request, new_scratch_folder(spark, name)
        ).selectExpr(
            f"'{name}' AS report",
            "row_no",
            "move_id",
            "order_number",
            "shop_code",
            "invoice_flag",
            "product_code",
            "quantity",
            "amount_jpy",
            "tax_amount_jpy",
            "invoice_number",
            "status",
        )

    deliveries, receipts = run_concurrently(
        spark,
        [
            lambda: run_export("delivery", DeliveryRequest(company=COMPANY)),
            lambda: run_export("receipt", ReceiptRequest(company=COMPANY)),
        ],
    )
    return union_all(deliveries, receipts)


def supplier_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import the suppliers and return the updated partner table with the action for each row."""
    initial_ledger = working_ledger(spark, data_folder)
    updated_ledger, actions = run.sync_suppliers(
        initial_ledger, read_landed_responses(spark, data_folder)
    ).publish()
    existing_ids = initial_ledger["partner"].selectExpr("id", "id AS partner_id")
    partners = (
        updated_ledger["partner"]
        .join(existing_ids, "id", "left")
        .join(actions.selectExpr("ledger_id AS id", "action"), "id", "left")
    )
    return partners.selectExpr(
        "partner_id",
        *KEY,
        "IF(partner_id IS NULL, 'created', coalesce(action, 'kept')) AS action",
        "ref",
        "name",
        "company_type",
        "is_supplier",
        "is_customer",
        "sync_ts",
    )


def product_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import the items and return the product values written or retained for each."""
    initial_ledger = working_ledger(spark, data_folder)
    outcome = run.sync_products(
        initial_ledger, read_landed_responses(spark, data_folder)
    ).publish()
    return catalog.build_product_import_log(initial_ledger, outcome.rows)


def product_forced_reimport(spark: SparkSession, data_folder: str) -> DataFrame:
    """Overwrite every bound product from the feed and return the updated product table."""
    initial_ledger = working_ledger(spark, data_folder)
    updated_ledger, items = run.refresh_products(
        initial_ledger, read_landed_responses(spark, data_folder)
    ).publish()
    rewritten = items.selectExpr(
        "ledger_id AS product_id", "true AS rewritten"
    ).distinct()
    return updated_ledger.products.join(rewritten, "product_id", "left").selectExpr(
        "product_id",
        "rewritten IS NOT NULL AS rewritten",
        "template_id",
        "uom",
        *catalog.ITEM_FIELDS,
        "sync_ts",
        "invoice_policy",
        "array_join(routes, ',') AS route_names",
    )


def order_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import new orders as draft sales and return them."""
    ledger = working_ledger(spark, data_folder)
    result = run.sync_orders(ledger, read_landed_responses(spark, data_folder))
    result.ledger.publish()
    return result.sales.select(
        *KEY,
        "name",
        "partner_id",
        "journal_id",
        "workflow_id",
        "send_ts",
        "created_on",
        "cancel_ts",
        "is_cancelled",
        "line_count",
        "goods_amount",
    )


def order_line_bindings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Import new orders and return their stored lines with the shop's external ID for each."""
    ledger = working_ledger(spark, data_folder)
    ledger = (
        run.sync_orders(ledger, read_landed_responses(spark, data_folder))
        .ledger.publish()
        .latest()
    )
    lines = ledger.sale_lines.withColumnRenamed("sale_line_id", "order_line_id")
    bindings = ledger["order_line_binding"]
    return bindings.join(lines, "order_line_id").select(
        *bindings.columns, "sale_id", "product_id", "quantity", "price_unit"
    )


def record_repair_import(spark: SparkSession, data_folder: str) -> DataFrame:
    """Force-import every key that has an invalid record, and return the outcome for each."""
    ledger = working_ledger(spark, data_folder)
    responses = read_landed_responses(spark, data_folder)
    records = union_all(
        *(read_landed_records(spark, data_folder, entity) for entity in run.ENTITIES)
    )
    invalid_records = records.where("reason IS NOT NULL")
    fetcher = make_landed_fetcher(responses)
    return (
        repair_records(ledger, invalid_records, fetcher, RUN_TIME, force=True)
        .publish()
        .rows
    )


def feed_cursor_advance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Advance each shop's cursors to the start of its last complete poll and return them."""
    pages = stored_pages(read_landed_responses(spark, data_folder))
    ledger, positions = advance_cursors(working_ledger(spark, data_folder), pages)
    ledger.publish()
    return positions


def missing_dependencies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the items and suppliers that must be imported before the new orders."""
    records = (
        read_landed_records(spark, data_folder, entity)
        for entity in reversed(run.ENTITIES)
    )
    return dependencies.missing_dependencies(Ledger.open(spark, data_folder), *records)


def coupon_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the sale lines derived from the new orders' coupons."""
    ledger = Ledger.open(spark, data_folder)
    records = read_landed_records(spark, data_folder, "order")
    return orders.coupon_lines(ledger, get_unbound_orders(ledger, records, "coupon"))


def new_supplier_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Insert and return the supplier prices derived from the new orders."""
    ledger = working_ledger(spark, data_folder)
    new_orders = get_unbound_orders(
        ledger, read_landed_records(spark, data_folder, "order"), "lines"
    )
    return (
        orders.add_supplier_prices(ledger, resolve_line_products(ledger, new_orders))
        .publish()
        .rows
    )


def order_booking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Book the shops' draft sales, and return a purchase and billing summary for each."""
    return _book_draft_sales(spark, data_folder).sales


def derive_purchases(spark: SparkSession, data_folder: str) -> DataFrame:
    """Book the shops' draft sales, and return the new purchase lines."""
    return _book_draft_sales(spark, data_folder).lines.select(
        "sale_line_id",
        "sale_id",
        "vendor_id",
        "purchase_name",
        "origin",
        "date_planned",
        "line_no",
        "product_id",
        "quantity",
        "price_unit",
    )


def derive_vendor_bills(spark: SparkSession, data_folder: str) -> DataFrame:
    """Book the shops' draft sales, and return the new vendor bills."""
    return booking.vendor_bills(_book_draft_sales(spark, data_folder).purchases).select(
        "sale_id",
        "vendor_id",
        "type",
        "state",
        "origin",
        "line_count",
        "amount_untaxed",
        "amount_tax",
        "amount_total",
    )


def workflow_worklists(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the pending documents for each workflow step."""
    return workflow.worklists(Ledger.open(spark, data_folder))


def workflow_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the automatic workflow and return the actions taken for each of its sales."""
    return (
        workflow.run_workflow(working_ledger(spark, data_folder), RUN_TIME)
        .publish()
        .rows
    )


def order_cancellation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply the feed's cancellations, and list the documents reversed for each sale."""
    (records,) = validate_entities(read_landed_responses(spark, data_folder), ["order"])
    ledger = working_ledger(spark, data_folder)
    return cancellation.apply_cancellations(ledger, records, RUN_TIME).publish().rows


def derive_returns(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create the missing return moves for cancelled sales, and return them."""
    ledger = working_ledger(spark, data_folder)
    returns = cancellation.return_goods(ledger, _get_cancelled_orders(ledger)).publish()
    return returns.rows.select(
        "source_move_id",
        "sale_id",
        "reverses_id",
        "direction",
        "scheduled_ts",
        "quantity",
        "product_id",
        "partner_id",
        "group_id",
        "sale_line_id",
        "purchase_line_id",
    )


def derive_credit_notes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create the missing credit notes for cancelled sales, and return their lines."""
    ledger = working_ledger(spark, data_folder)
    credit_notes = cancellation.credit_invoices(
        ledger, _get_cancelled_orders(ledger), RUN_TIME
    )
    return credit_notes.publish().rows.select(
        "source_line_id",
        "refund_invoice_id",
        "type",
        "origin",
        "date_invoice",
        "partner_id",
        "currency",
        "amount_total",
        "product_id",
        "quantity",
        "price_subtotal",
        "price_total",
    )


def _run_sync(
    spark: SparkSession, data_folder: str, mappings: Mappings | None = None
) -> Outcome:
    feed_path = FEED_RESPONSE.path_in(data_folder)
    ledger_folder = working_ledger(spark, data_folder).folder
    return run.run_sync(spark, feed_path, ledger_folder, RUN_TIME, mappings=mappings)


def _book_draft_sales(spark: SparkSession, data_folder: str) -> booking.Booking:
    result = booking.book_sales(working_ledger(spark, data_folder), RUN_TIME)
    result.ledger.publish()
    return result


def _get_cancelled_orders(ledger: Ledger) -> DataFrame:
    return cancellation.affected_orders(ledger, cancellation.cancelled_sales(ledger))
