"""Test that reports limit scans of each large table, counted across all materialized steps."""

import re

import pytest

from tests.support import stored_plans
from tillbook.plans import reports


@pytest.mark.parametrize(
    "report, table, most",
    [
        (reports.delivery_report, "stock_move", 2),
        (reports.receipt_report, "stock_move", 2),
        (reports.payment_report, "invoice", 3),
    ],
    ids=["deliveries", "receipts", "payments"],
)
def test_scan_count_is_bounded_without_broadcasts(
    spark, data_folder, spread_out, report, table, most
):
    plans = []
    with stored_plans(plans.append):
        report(spark, data_folder)
    assert (
        1 <= len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(plans))) <= most
    )
