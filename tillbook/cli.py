"""Command-line interface with one subcommand per schedulable job."""

import argparse
import dataclasses
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.feed.filters import parse_condition
from tillbook.feed.listing_source import ShopListings
from tillbook.feed.page_files import PAGE_FILE, take_in_pages
from tillbook.feed.polling import PollError, fetch_records, poll_shops
from tillbook.feed.registry import BindingRegistry
from tillbook.plans.catalog import all_plans
from tillbook.reports import (
    DeliveryRequest,
    PaymentRequest,
    ReceiptRequest,
    export_report,
)
from tillbook.reports.month_end import publish_reports, list_published_reports
from tillbook.reports.requests import ACTIVE_STATUS_LABELS, IdFilter
from tillbook.session import build_session
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.export import current_export
from tillbook.sources.ledger import Ledger
from tillbook.sources.load import (
    compact,
    compute_control_totals,
    load_ledger,
    read_dump,
)
from tillbook.sources.shop_api import HttpFetch, Shop, ShopApi
from tillbook.sources.tables import FEED_RESPONSE, PAYMENT, STOCK_MOVE
from tillbook.streaming import backlog, feed, moves, order_actions, overlap, payments
from tillbook.streaming.runner import read_file_stream
from tillbook.sync import run
from tillbook.sync.booking import book_sales
from tillbook.sync.cancellation import reverse_cancelled_sales
from tillbook.sync.parents import import_with_parents
from tillbook.sync.repair import make_landed_fetcher, repair_records
from tillbook.sync.workflow import run_workflow

Arguments = argparse.Namespace
REPORT_REQUEST_TYPES = {
    "payments": PaymentRequest,
    "deliveries": DeliveryRequest,
    "receipts": ReceiptRequest,
}

# Stream name -> (source table, function that runs the stream).
STREAMS = {
    "records": (
        FEED_RESPONSE,
        lambda df, args: feed.deduplicate_responses(df, args.out),
    ),
    "items": (
        FEED_RESPONSE,
        lambda df, args: feed.upsert_items(df, args.out, args.settings),
    ),
    "orders": (
        FEED_RESPONSE,
        lambda df, args: feed.track_order_status(df, args.out, args.settings),
    ),
    "health": (FEED_RESPONSE, lambda df, args: feed.track_feed_health(df, args.out)),
    "returns": (STOCK_MOVE, lambda df, args: moves.match_returns(df, args.out)),
    "shipments": (
        STOCK_MOVE,
        lambda df, args: moves.track_store_shipments(df, args.out, args.settings),
    ),
}

# Sync steps that can run standalone. FEED_STEPS read the feed; LEDGER_STEPS need only the ledger.
FEED_STEPS = {
    "suppliers": run.sync_suppliers,
    "products": run.sync_products,
    "refresh-products": run.refresh_products,
    "orders": run.sync_orders,
    "orders-refreshing-parents": partial(import_with_parents, refresh=True),
}
LEDGER_STEPS = {
    "book": book_sales,
    "workflow": run_workflow,
    "reverse": reverse_cancelled_sales,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    args.settings = Settings(args.home_currency, args.time_zone, args.date_pattern)
    args.job(SparkSession.getActiveSession() or build_session(), args)


def _cmd_load(spark: SparkSession, args: Arguments) -> None:
    """Validate a dump, publish it as a ledger and show its control totals."""
    ledger = load_ledger(spark, read_dump(spark, args.dump), args.ledger, args.settings)
    compute_control_totals(ledger).orderBy("table_name", "month").show(
        10_000, truncate=False
    )


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a ledger's small files into fewer, sorted files."""
    print(f"published version {compact(_open_ledger(spark, args)).version}")


def _cmd_poll(spark: SparkSession, args: Arguments) -> None:
    """Fetch changed shop records into the feed folder, resuming any interrupted poll."""
    try:
        responses = poll_shops(
            _open_ledger(spark, args),
            _build_api(args),
            args.feed,
            backends=list(map(int, args.shops)),
            filters={
                entity: parse_condition(spec) for entity, spec in args.filters.items()
            },
            keys=backlog.read_backlog(spark, args.backlog) if args.backlog else None,
        )
    except PollError as error:
        raise SystemExit(f"the poll was not whole: {error}") from error
    responses.groupBy("entity", "http_status").count().orderBy(
        "entity", "http_status"
    ).show(100)


def _cmd_repair(spark: SparkSession, args: Arguments) -> None:
    """Import records by key, from the API if --shops is set, otherwise from the landed feed."""
    ledger = _open_ledger(spark, args)
    keys = spark.read.csv(
        args.keys, "backend_id long, entity string, external_id string"
    )
    if args.shops:
        fetcher = partial(fetch_records, ledger, _build_api(args), args.feed)
    else:
        fetcher = make_landed_fetcher(FEED_RESPONSE.read(spark, args.feed))
    outcome = repair_records(ledger, keys, fetcher, args.run_time, args.force).publish()
    outcome.rows.groupBy("entity", "action").count().orderBy("entity", "action").show()


def _cmd_backlog(spark: SparkSession, args: Arguments) -> None:
    """Update the backlog table of keys that still need to be fetched."""
    responses = read_file_stream(spark, FEED_RESPONSE, args.feed, args.files_per_batch)
    backlog.track_backlog(responses, _open_ledger(spark, args), args.out)


def _cmd_sync(spark: SparkSession, args: Arguments) -> None:
    """Import records landed since the last run into a ledger and derive all documents."""
    outcome = run.run_sync(
        spark,
        args.feed,
        args.ledger,
        args.run_time,
        args.backends,
        args.settings,
        args.catch_up,
    )
    outcome.rows.groupBy("entity", "action").count().orderBy("entity", "action").show()


def _cmd_sync_new(spark: SparkSession, args: Arguments) -> None:
    """Run the sync as a stream to process a large backlog of files in micro-batches."""
    responses = read_file_stream(spark, FEED_RESPONSE, args.feed, args.files_per_batch)
    ledger = feed.sync_stream(responses, _open_ledger(spark, args), args.run_time)
    print(f"the ledger is at version {ledger.version}")


def _cmd_import(spark: SparkSession, args: Arguments) -> None:
    """Import one record type from a feed folder without deriving documents."""
    outcome = FEED_STEPS[args.step](
        _open_ledger(spark, args), FEED_RESPONSE.read(spark, args.feed)
    )
    print(f"published version {outcome.ledger.publish().version}")


def _cmd_derive(spark: SparkSession, args: Arguments) -> None:
    """Book draft shop sales, run the automatic workflow, or reverse cancelled sales."""
    outcome = LEDGER_STEPS[args.step](_open_ledger(spark, args), args.run_time)
    print(f"published version {outcome.ledger.publish().version}")


def _cmd_report(spark: SparkSession, args: Arguments) -> None:
    """Export this report as CSV files."""
    request_type = REPORT_REQUEST_TYPES[args.command]
    field_names = (field.name for field in dataclasses.fields(request_type))
    request = request_type(**{name: getattr(args, name) for name in field_names})
    export_report(_open_ledger(spark, args), request, args.out, args.labels)
    print(current_export(spark, args.out))


def _cmd_month_end(spark: SparkSession, args: Arguments) -> None:
    """Publish the payment, delivery and receipt reports for each company and month."""
    publish_reports(
        _open_ledger(spark, args), args.out, args.companies, args.months, args.labels
    )
    reports = list_published_reports(spark, args.out).orderBy(
        "company", "month", "report"
    )
    reports.show(10_000, truncate=False)


def _cmd_bindings(spark: SparkSession, args: Arguments) -> None:
    """Store the shop-to-ledger ID bindings and count unbound, unused and conflicting keys."""
    registry = BindingRegistry.store(_open_ledger(spark, args), args.out, args.buckets)
    registry.usage(FEED_RESPONSE.read(spark, args.feed)).selectExpr(
        "count_if(ledger_id IS NULL) AS unbound",
        "count_if(mentions = 0) AS unused",
        "count_if(claimants > 1) AS doubly_claimed",
    ).show()


def _cmd_listings(spark: SparkSession, args: Arguments) -> None:
    """Read the shop listings as a table, filter it and write the result as Parquet."""
    listings = {int(backend_id): run.ENTITIES for backend_id in args.shops}
    source = ShopListings(
        spark, _build_api(args), listings, args.readers, args.settings
    )
    source.read().where(args.where).coalesce(args.connections).write.parquet(args.out)


def _cmd_intake(spark: SparkSession, args: Arguments) -> None:
    """Ingest a folder of JSON listing pages and show file counts by outcome."""
    files = take_in_pages(spark, args.pages, args.out, args.settings)[PAGE_FILE.name]
    files.groupBy("outcome").count().orderBy("outcome").show()


def _cmd_order_actions(spark: SparkSession, args: Arguments) -> None:
    """Log the action (import or cancel) for each order record landed since the last run."""
    responses = read_file_stream(spark, FEED_RESPONSE, args.feed, args.files_per_batch)
    order_actions.log_order_actions(responses, _open_ledger(spark, args), args.out)


def _cmd_drop_overlap(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate landed records within a watermark and show the state size."""
    responses = read_file_stream(spark, FEED_RESPONSE, args.feed, args.files_per_batch)
    store = overlap.deduplicate_within_watermark(
        responses, args.out, timedelta(hours=args.hours)
    )
    store.read(overlap.STATE_METRICS).orderBy("batch_id", ascending=False).show()


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from the files landed since the last run."""
    table, job = STREAMS[args.table]
    job(read_file_stream(spark, table, args.landing, args.files_per_batch), args)


def _cmd_residuals(spark: SparkSession, args: Arguments) -> None:
    """Update invoice residuals with the payments landed since the last run."""
    payment_stream = read_file_stream(
        spark, PAYMENT, args.landing, args.files_per_batch
    )
    payments.track_residuals(payment_stream, _open_ledger(spark, args), args.out)


def _cmd_plan(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined plan and write its result as Parquet or show the first rows."""
    result = all_plans()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _open_ledger(spark: SparkSession, args: Arguments) -> Ledger:
    return Ledger.open(spark, args.ledger, args.settings)


def _build_api(args: Arguments) -> ShopApi:
    shops = {int(backend_id): Shop(**shop) for backend_id, shop in args.shops.items()}
    return ShopApi(HttpFetch(shops), connections=args.connections)


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    for name, default in dataclasses.asdict(DEFAULT_SETTINGS).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=f"({default})"
        )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        for option in folder_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return command_parser

    add_command("load", _cmd_load, "dump", "ledger")
    add_command("compact", _cmd_compact, "ledger")

    poll = add_command("poll", _cmd_poll, "ledger", "feed")
    poll.add_argument(
        "--filters",
        type=_read_json_file,
        default={},
        help="JSON: a condition by entity",
    )
    poll.add_argument(
        "--backlog", metavar="FOLDER", help="also fetch the keys kept there"
    )
    repair = add_command("repair", _cmd_repair, "ledger", "feed")
    repair.add_argument(
        "--keys", required=True, help="CSV: backend id, entity, the shop's id"
    )
    repair.add_argument(
        "--force", action="store_true", help="also rewrite what seems up to date"
    )
    listings = add_command("listings", _cmd_listings, "out")
    listings.add_argument(
        "--where", default="true", help="a SQL condition on the listed rows"
    )
    listings.add_argument("--readers", type=int, default=4, help="tasks per listing")
    for api_parser in (poll, repair, listings):
        shops_help = "JSON: url and headers by id"
        api_parser.add_argument(
            "--shops",
            type=_read_json_file,
            required=api_parser is not repair,
            help=shops_help,
        )
        api_parser.add_argument("--connections", type=int, default=ShopApi.connections)

    sync = add_command("sync", _cmd_sync, "feed", "ledger")
    sync.add_argument("--backends", type=int, nargs="+", default=(), metavar="ID")
    sync.add_argument(
        "--catch-up", action="store_true", help="also book and reverse older sales"
    )
    sync_new = add_command("sync-new", _cmd_sync_new, "feed", "ledger")
    add_command("import", _cmd_import, "feed", "ledger").add_argument(
        "step", choices=FEED_STEPS
    )
    derive = add_command("derive", _cmd_derive, "ledger")
    derive.add_argument("step", choices=LEDGER_STEPS)
    for subparser in (sync, sync_new, derive, repair):
        subparser.add_argument(
            "--run-time", type=_parse_utc_time, default=datetime.now(UTC).isoformat()
        )

    stream = add_command("stream", _cmd_stream, "landing", "out")
    stream.add_argument("table", choices=STREAMS)
    residuals = add_command("residuals", _cmd_residuals, "landing", "ledger", "out")
    backlog_parser = add_command("backlog", _cmd_backlog, "feed", "ledger", "out")
    actions = add_command("order-actions", _cmd_order_actions, "feed", "ledger", "out")
    drop_overlap = add_command("drop-overlap", _cmd_drop_overlap, "feed", "out")
    drop_overlap.add_argument(
        "--hours", type=float, default=48, help="how far apart two copies may pass"
    )
    for streaming_parser in (
        sync_new,
        stream,
        residuals,
        backlog_parser,
        actions,
        drop_overlap,
    ):
        streaming_parser.add_argument("--files-per-batch", type=int)

    add_command("intake", _cmd_intake, "pages", "out")
    add_command("bindings", _cmd_bindings, "ledger", "feed", "out").add_argument(
        "--buckets", type=int
    )
    month_end = add_command("month-end", _cmd_month_end, "ledger", "out")
    month_end.add_argument("--companies", nargs="+", default=())
    month_end.add_argument("--months", nargs="+", default=(), metavar="YYYY-MM")
    month_end.add_argument(
        "--labels", type=_read_json_file, help="JSON: translations of English labels"
    )

    for name, request_type in REPORT_REQUEST_TYPES.items():
        _add_request_options(
            add_command(name, _cmd_report, "ledger", "out"), request_type
        )

    plan = add_command("plan", _cmd_plan, "data")
    plan.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    plan.add_argument(
        "--out", metavar="FOLDER", help="a folder that does not exist yet"
    )
    return parser


def _add_request_options(report: argparse.ArgumentParser, request_type: type) -> None:
    report.add_argument("--company", required=True)
    report.add_argument(
        "--direction", choices=request_type.DATE_LABELS, default=request_type.direction
    )
    report.add_argument("--date-from", type=date.fromisoformat)
    report.add_argument("--date-to", type=date.fromisoformat)
    report.add_argument(
        "--labels", type=_read_json_file, help="JSON: translations of English labels"
    )
    for field in dataclasses.fields(request_type):
        if field.type == IdFilter:
            report.add_argument(
                f"--{field.name}", type=int, nargs="+", default=(), metavar="ID"
            )
        elif field.name == "invoice_state":
            report.add_argument("--invoice-state", choices=ACTIVE_STATUS_LABELS)
