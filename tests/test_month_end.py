"""Test ledger partitioning by company and month, and publishing of month-end reports."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.books import table, write_dump
from tests.support import rows, sorted_rows, stored_plans
from tillbook import Ledger
from tillbook.reports.month_end import (
    publish_reports,
    list_published_reports,
    build_monthly_report,
    read_published_report,
)
from tillbook.sources.load import load_ledger, read_dump
from tillbook.sources.periods import Periods
from tillbook.sources.tables import PAYMENT

SPECIAL_CHAR_COMPANY = "東京/支店 100%"
FEBRUARY = {
    "company": "JP01",
    "date_from": date(2024, 2, 1),
    "date_to": date(2024, 2, 29),
}


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    shipments = table(
        "id group_id company direction scheduled_ts",
        (1, 1, "JP01", "outgoing", "2024-01-31 14:59:59"),
        (2, 2, "JP01", "outgoing", "2024-01-31 15:00:00"),
        (3, 2, "JP02", "incoming", "2024-06-01"),
        (4, 2, "JP01", "outgoing", None),
        (5, 3, SPECIAL_CHAR_COMPANY, "outgoing", "2024-02-10"),
        (6, 4, "", "outgoing", "2024-02-10"),
    )
    return write_dump(
        tmp_path_factory.mktemp("dump"),
        trade_order=[
            {"id": 1, "date_order": "2024-01-01"},
            {"id": 2, "kind": "purchase"},
        ],
        order_line=[{"id": 1}, {"id": 2, "order_id": 2}],
        stock_move=[
            *(move | {"sale_line_id": 1, "group_sale_id": 1} for move in shipments),
            {"id": 7, "group_id": 5, "direction": "incoming", "purchase_line_id": 2},
        ],
        invoice=[
            {"id": 1, "number": "A", "amount_total": 1000},
            {
                "id": 2,
                "number": "B",
                "amount_total": 50,
                "type": "out_refund",
                "refund_invoice_id": 1,
            },
        ],
        payment=table(
            "id amount payment_date payment_type",
            (1, 300, "2024-01-31", "inbound"),
            (2, 200, "2024-02-01", "inbound"),
            (3, 100, "2024-02-29", "inbound"),
            (4, 50, "2024-07-01", "outbound"),
        ),
        invoice_payment=table(
            "invoice_id payment_id", (1, 1), (1, 2), (1, 2), (1, 3), (2, 4)
        ),
    )


@pytest.fixture(scope="module")
def ledger(spark, dump, tmp_path_factory):
    return load_ledger(
        spark, read_dump(spark, dump), str(tmp_path_factory.mktemp("ledger"))
    )


def test_load_preserves_rows_and_partitions_by_company_and_local_month(
    spark, dump, ledger
):
    assert sorted_rows(ledger["stock_move"]) == sorted_rows(
        Ledger.open(spark, dump)["stock_move"]
    )
    partition_dirs = Path(ledger.folder).glob("stock_move/*/of_company=JP01/*")
    months = {path.name.removeprefix("of_month=") for path in partition_dirs}
    assert months == {"202401", "202402", "__HIVE_DEFAULT_PARTITION__"}


def test_reports_are_independent_and_rerun_overwrites_only_selected_month(
    spark, ledger, tmp_path
):
    folder = str(tmp_path)
    published = publish_reports(ledger, folder)
    assert sorted_rows(published["payment"], "month row_no payment_id residual") == [
        *[("2024-01", 1, 1, 700), ("2024-01", 2, 4, 0)],
        *[("2024-02", 1, 2, 800), ("2024-02", 2, 3, 700), ("2024-02", 3, 4, 0)],
    ]
    assert sorted_rows(published["delivery"], "company month row_no move_id") == [
        ("", "2024-02", 1, 6),
        ("JP01", "2024-01", 1, 1),
        *[("JP01", "2024-02", row_no, row_no + 1) for row_no in (1, 2, 3)],
        (SPECIAL_CHAR_COMPANY, "2024-02", 1, 5),
    ]
    assert rows(published["receipt"], "company month move_id") == [
        ("JP01", "2024-01", 7)
    ]
    report_df, _ = read_published_report(
        spark, folder, "delivery", SPECIAL_CHAR_COMPANY, "2024-02"
    )
    assert rows(report_df, "date") == [("2024/02/10",)]

    before = {
        row[:3]: row.path for row in list_published_reports(spark, folder).collect()
    }
    unposted = ledger.stage(
        update={PAYMENT: spark.range(5).selectExpr("id", "'draft' AS state")}
    )
    publish_reports(unposted, folder, ["JP01"], ["2024-02"])
    after = {
        row[:3]: row.path for row in list_published_reports(spark, folder).collect()
    }
    changed = {
        key: key in after for key in before | after if before.get(key) != after.get(key)
    }
    assert changed == {
        ("payment", "JP01", "2024-02"): False,
        ("delivery", "JP01", "2024-02"): True,
    }


@pytest.mark.parametrize("kind, count", [("delivery", 6), ("receipt", 1)])
def test_enriched_rows_are_materialized_only_once(ledger, kind, count):
    plans = []
    with stored_plans(plans.append):
        report_df = build_monthly_report(ledger, kind, Periods())
    assert sum("shop_name" in plan for plan in plans) == 1
    assert report_df.count() == count
