"""Tests for syncing shop orders into purchases, invoices and reversals across two imports."""

from datetime import date, datetime

import pytest

from tests.books import (
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    make_response,
    make_supplier_record,
    table,
)
from tests.support import connect_duckdb, rows, sorted_rows
from tillbook import Ledger
from tillbook.audit.invoices import find_numbering_gaps, find_total_mismatches
from tillbook.audit.links import check_referential_integrity
from tillbook.audit.matching import compute_cancellation_balances, three_way_match
from tillbook.plans.statements import load_statement
from tillbook.plans.sync import order_line_bindings
from tillbook.sources.tables import LEDGER_TABLES

RUN_TIME = datetime(2025, 1, 31, 20)
SENT = datetime(2025, 1, 10)
CANCELLED = datetime(2025, 1, 20)

LEDGER_SETUP_ROWS = [
    {"id": 1, "name": "Slip", "payment_kind": "payment_slip"},
    {"id": 2, "name": "Card", "payment_kind": "credit_card"},
    {
        "id": SHOP_BACKEND_ID,
        "kind": "backend",
        "company": "JP01",
        "sale_partner_id": 1,
        "coupon_product_id": 1,
    },
    *table("id kind name", (31, "route", "Buy"), (32, "route", "Make To Order")),
    {"id": 41, "kind": "workflow", "name": "Storefront Sale Automatic"},
]
LAMP_ORDER_LINE = {
    "ORDER_D_NO": 5,
    "ITEM_ID": 70,
    "QUANTITY": 2,
    "TEIKA": 3000,
    "SHIRE_PRICE": 1800,
}
FIRST_BATCH = [
    make_response(0, "order", [], page=1),
    make_supplier_record(1, 50),
    make_item_record(2, 70, TORIHIKISAKI_ID=50),
    make_order_record(3, 1, LAMP_ORDER_LINE, COUPON_WARIBIKI=1100, KESSAI_ID=61),
    make_order_record(4, 1, LAMP_ORDER_LINE | {"QUANTITY": 9}),
    make_order_record(5, 2, LAMP_ORDER_LINE, {"ITEM_ID": 71}),
    make_order_record(6, 2, CANCEL_DATE="2025-01-20 09:00:00"),
    make_order_record(7, 3, LAMP_ORDER_LINE, SEND_DATE=None),
    make_order_record(8, 4, LAMP_ORDER_LINE, COUPON_WARIBIKI="made-up wrong type"),
]
SECOND_BATCH = [
    make_item_record(10, 71),
    make_order_record(11, 1, CANCEL_DATE="2025-01-20 09:00:00"),
]


def collect_ledger_tables(ledger: Ledger) -> dict[str, list[str]]:
    return {name: sorted(map(repr, rows(ledger[name]))) for name in LEDGER_TABLES}


@pytest.fixture(scope="module")
def start(make_ledger, tmp_path_factory):
    source_ledger = make_ledger(
        ledger_setup=LEDGER_SETUP_ROWS,
        product=[{"id": 1, "name": "Coupon", "sale_taxes": [10]}],
        invoice_line=[{"id": 1, "invoice_id": 1}],
    )
    return source_ledger.branch(str(tmp_path_factory.mktemp("ledger")))


def test_every_imported_sample_line_has_a_binding(spark, data_folder):
    expected = connect_duckdb(data_folder).sql(
        f"""WITH imported AS ({load_statement("order_import")})
            SELECT backend_id, external_id, line_no, line_number,
                   coalesce(quantity, 0), coalesce(price_unit, 0)
            FROM ({load_statement("resolved_lines")}) SEMI JOIN imported USING (backend_id, external_id)
            UNION ALL
            SELECT backend_id, external_id, line_count + 1, NULL, quantity, price_unit
            FROM ({load_statement("coupon_lines")}) JOIN imported USING (backend_id, external_id)
            ORDER BY ALL"""
    )
    actual_df = order_line_bindings(spark, data_folder).drop(
        "order_line_id", "sale_id", "product_id"
    )
    assert sorted_rows(actual_df) == expected.fetchall()
