"""Publish the payment, delivery and receipt reports for every company and month in one job.

Each seed row carries its report's company and month through the joins, and row numbers and
residuals are computed per report. The job therefore needs the same number of ledger scans as a
single report, regardless of how many it produces.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import format_date, local_date, format_month
from tillbook.operators.groups import union_all
from tillbook.reports.deliveries import delivery_rows
from tillbook.reports.filters import filter_summary
from tillbook.reports.layouts import DELIVERY_LAYOUT, PAYMENT_LAYOUT, RECEIPT_LAYOUT
from tillbook.reports.moves import seed_moves
from tillbook.reports.payments import customer_invoices, payment_rows, seed_payments
from tillbook.reports.receipts import receipt_rows
from tillbook.reports.requests import DeliveryRequest, PaymentRequest, ReceiptRequest
from tillbook.session import run_concurrently, materialize
from tillbook.sources.export import Layout, csv_writer, read_cells, read_summary
from tillbook.sources.ledger import Ledger
from tillbook.sources.periods import Periods, safe_partition_value
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import TEXT, Table

REPORT_KINDS = {
    "payment": (PaymentRequest, PAYMENT_LAYOUT),
    "delivery": (DeliveryRequest, DELIVERY_LAYOUT),
    "receipt": (ReceiptRequest, RECEIPT_LAYOUT),
}

# The current version of each non-empty report, with its path relative to the output folder.
PUBLISHED_REPORT = Table(
    "filed_report",
    {
        "report": TEXT,
        "company": TEXT,
        "month": TEXT,
        "row_count": "bigint",
        "path": TEXT,
    },
    key=("report", "company", "month"),
)

# Identifies the report a row belongs to, which may differ from the row's own company and month.
_REPORT_KEY = ["report_company", "first_day"]
_PARTITION_COLUMNS = ["company", "month", "filing", "part"]


def publish_reports(
    ledger: Ledger,
    folder: str,
    companies: Sequence[str] = (),
    months: Sequence[str] = (),
    labels: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Export the three reports for each company and month, and return their rows by kind.

    Each report is written to ``<kind>/company=<name>/month=<yyyy-MM>/filing=<id>``, as
    ``part=rows`` and ``part=summary``. Once all are written, they replace the previous entries for
    the selected companies and months in ``list_published_reports``. Other entries are retained.
    Empty reports are not published.

    Args:
        companies: the companies to publish reports for; all of them if empty.
        months: the months, as ``yyyy-MM``; all of them if empty.
        labels: translations of the English titles, headers, filter labels and statuses.
    """
    periods = Periods.of_months(companies, months)
    index = Snapshot.open(ledger.spark, folder)
    filing_id = f"{index.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def write_reports(kind: str) -> tuple[DataFrame, DataFrame]:
        layout = REPORT_KINDS[kind][1].translated(labels or {})
        report_df = build_monthly_report(ledger, kind, periods)
        counts = materialize(
            report_df.groupBy(*_REPORT_KEY).agg(F.expr("count(*) AS row_count"))
        )
        _write_ordered(report_df, layout.cells(), f"{folder}/{kind}", filing_id, "rows")
        summaries = _build_summaries(ledger, kind, layout, counts)
        _write_ordered(
            summaries, ["label", "value"], f"{folder}/{kind}", filing_id, "summary"
        )
        path = F.format_string(
            f"{kind}/company=%s/month=%s/filing={filing_id}", *_partition_values()
        )
        return _with_report_labels(report_df), _with_report_labels(
            counts.withColumns({"report": F.lit(kind), "path": path})
        )

    report_dfs, new_entries = zip(
        *run_concurrently(
            ledger.spark, (partial(write_reports, kind) for kind in REPORT_KINDS)
        )
    )
    is_replaced = periods.has_company() & (
        F.col("month").isin(*months) if months else F.lit(True)
    )
    retained_entries = index.read(PUBLISHED_REPORT).where(~is_replaced)
    index.stage(
        replace={PUBLISHED_REPORT: union_all(retained_entries, *new_entries)}
    ).publish()
    return dict(zip(REPORT_KINDS, report_dfs))


def build_monthly_report(ledger: Ledger, kind: str, periods: Periods) -> DataFrame:
    """Build the sorted rows of one report kind per ``report_company`` and month (``first_day``)."""
    if kind == "payment":
        payments = ledger.posted_payments.join(
            _get_payments_in_scope(ledger, periods), "payment_id"
        )
        return payment_rows(ledger, payments, per=_REPORT_KEY)
    first_day = F.trunc(local_date("scheduled_ts", ledger.settings.time_zone), "month")
    seeds = seed_moves(ledger, periods, REPORT_KINDS[kind][0].direction).where(
        "scheduled_ts IS NOT NULL"
    )
    seeds = seeds.withColumns(
        {"report_company": F.col("company"), "first_day": first_day}
    )
    build_rows = delivery_rows if kind == "delivery" else receipt_rows
    whole_ledger = not (periods.companies or periods.spans)
    return build_rows(ledger, seeds, per=_REPORT_KEY, whole_ledger=whole_ledger)


def list_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index of reports published in ``folder``."""
    return Snapshot.open(spark, folder).read(PUBLISHED_REPORT)


def read_published_report(
    spark: SparkSession, folder: str, kind: str, company: str, month: str
) -> tuple[DataFrame, DataFrame]:
    """Read a published report's rows, numbered by ``row_no``, and its title and filter lines."""
    matches_key = F.array(*PUBLISHED_REPORT.key) == F.lit([kind, company, month])
    if not (entry := list_published_reports(spark, folder).where(matches_key).first()):
        raise FileNotFoundError(
            f"{folder} has no {kind} report of {company} for {month}"
        )
    path = f"{folder}/{entry.path}"
    cells = read_cells(spark, REPORT_KINDS[kind][1], f"{path}/part=rows")
    return cells, read_summary(spark, f"{path}/part=summary")


def _get_payments_in_scope(ledger: Ledger, periods: Periods) -> DataFrame:
    """Return each report's distinct seed payments and payments on refunds of their invoices."""
    links = ledger["invoice_payment"]
    inbound_payments = seed_payments(ledger, periods, PaymentRequest.direction)
    invoices = customer_invoices(
        ledger, ledger.narrowed(Periods(periods.companies)).invoices, periods
    )
    seeds = materialize(
        inbound_payments.selectExpr(
            "payment_id", "trunc(payment_date, 'month') AS first_day"
        )
        .join(links, "payment_id")
        .join(
            invoices.selectExpr("invoice_id", "company AS report_company"), "invoice_id"
        )
    )
    seed_invoices = seeds.selectExpr(
        *_REPORT_KEY, "invoice_id AS refund_invoice_id"
    ).distinct()
    refund_payments = ledger.invoices.join(seed_invoices, "refund_invoice_id").join(
        links, "invoice_id"
    )
    return union_all(
        *(df.select(*_REPORT_KEY, "payment_id") for df in (seeds, refund_payments))
    ).distinct()


def _build_summaries(
    ledger: Ledger, kind: str, layout: Layout, reports: DataFrame
) -> DataFrame:
    """Build each report's title and filter lines. Only the first filter (period) has a value."""
    default_summary = filter_summary(ledger, REPORT_KINDS[kind][0](company=""))
    labels = [layout.title, *(line.label for line in sorted(default_summary.collect()))]
    date_pattern = ledger.settings.date_pattern
    period_bounds = (
        format_date(day, date_pattern) for day in ("first_day", "last_day(first_day)")
    )
    lines = F.posexplode(F.lit(list(map(layout.label, labels)))).alias(
        "row_no", "label"
    )
    value = F.when(F.col("row_no") == 1, F.concat_ws(" ~ ", *period_bounds)).otherwise(
        ""
    )
    return (
        reports.select(*_REPORT_KEY, lines)
        .withColumn("value", value)
        .orderBy(*_REPORT_KEY, "row_no")
    )


def _write_ordered(
    df: DataFrame, columns: list, folder: str, filing_id: str, part: str
) -> None:
    """Write a pre-sorted ``df`` as partitioned CSV. A report's file names sort in row order."""
    with_partition_columns = df.withColumns(
        dict(
            zip(
                _PARTITION_COLUMNS,
                [*_partition_values(), F.lit(filing_id), F.lit(part)],
            )
        )
    )
    sorted_df = with_partition_columns.sortWithinPartitions(
        *_PARTITION_COLUMNS, "row_no"
    ).select(*_PARTITION_COLUMNS, *columns)
    csv_writer(sorted_df, header=part == "rows").mode("append").partitionBy(
        *_PARTITION_COLUMNS
    ).csv(folder)


def _partition_values() -> list:
    return [safe_partition_value(F.col("report_company")), format_month("first_day")]


def _with_report_labels(df: DataFrame) -> DataFrame:
    label_columns = [
        F.col("report_company").alias("company"),
        format_month("first_day").alias("month"),
    ]
    return df.select(
        *label_columns, *(name for name in df.columns if name not in _REPORT_KEY)
    )
