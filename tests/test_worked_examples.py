"""Boundary tests for each job, using small synthetic ledgers and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.books import (
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    make_response,
    make_supplier_record,
    table,
    write_dump,
)
from tests.support import sorted_rows
from tillbook.plans.catalog import all_plans

YEAR_END = date(2024, 12, 31)
# UTC timestamps for the last second of January and the first second of February in Tokyo.
JANUARY_ENDS = "2024-01-31 14:59:59"
FEBRUARY_STARTS = "2024-01-31 15:00:00"
USD = {"currency": "USD"}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(
        plan: str, columns: str | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return sorted_rows(
            all_plans()[plan](spark, write_dump(tmp_path, **tables)), columns
        )

    return run_plan


def numbered(*rows: dict) -> list[dict]:
    """Assign sequential ids to the rows, starting at 1."""
    return [{"id": id} | row for id, row in enumerate(rows, 1)]


def make_payment_links(*pairs: tuple[int, int]) -> list[dict]:
    return table("invoice_id payment_id", *pairs)


def make_done_move(quantity: float, **columns: object) -> dict:
    return {"move_lines": [{"state": "done", "qty_done": quantity}]} | columns


def test_aging_bucket_upper_bounds_are_inclusive(run):
    aged_invoices = [
        {"amount_total": 10**i, "date_invoice": YEAR_END - timedelta(days)}
        for i, days in enumerate([30, 31, 60, 61, 90, 91, -1])
    ]
    no_partner_invoice = {
        "amount_total": 50,
        "date_invoice": YEAR_END,
        "partner_id": None,
    }
    assert run(
        "open_balance_aging",
        invoice=numbered(*aged_invoices, no_partner_invoice, no_partner_invoice),
        payment=numbered(
            {"amount": 20, "payment_date": YEAR_END},
            {"amount": 7, "payment_date": "2025-01-01"},
            {"amount": 9} | USD,
            {"amount": 1, "payment_type": "outbound"},
            {"amount": 50},
        ),
        invoice_payment=make_payment_links((8, 1), (8, 2), (8, 3), (8, 4), (9, 5)),
    ) == [
        ("JP01", "out_invoice", None, "JPY", 1, 31, 31, 0, 0, 0),
        ("JP01", "out_invoice", 1, "JPY", 6, 111_111, 1, 110, 11_000, 100_000),
    ]


def test_statement_sorts_invoices_before_same_day_payments(run):
    same_day = {"date_invoice": "2024-01-10"}
    assert run(
        "store_statement",
        "currency entry_no entry_kind document_id amount balance",
        invoice=numbered(
            {"amount_total": 999},
            same_day | {"amount_total": 100},
            same_day | {"amount_total": 30, "type": "out_refund"},
            same_day | {"amount_total": 999, "type": "in_invoice"},
            same_day | {"amount_total": 999, "partner_id": None},
        ),
        payment=numbered(
            {"amount": 60},
            {"amount": 5, "payment_type": "outbound", "payment_date": "2024-01-09"},
            {"amount": 2} | USD,
        ),
    ) == [
        ("JPY", 1, "payment", 2, 5, 5),
        ("JPY", 2, "invoice", 2, 100, 105),
        ("JPY", 3, "invoice", 3, -30, 75),
        ("JPY", 4, "payment", 1, -60, 15),
        ("USD", 1, "payment", 3, -2, -2),
    ]


def test_exchange_differences_require_single_link_and_both_rates(run):
    payment = USD | {"amount": 10, "exchange_rate": 152}
    assert run(
        "exchange_differences",
        invoice=numbered(USD | {"exchange_rate": 150}, USD | {"exchange_rate": 0}),
        payment=numbered(
            payment,
            payment | {"payment_type": "outbound", "amount": 3},
            payment,
            payment,
            USD | {"amount": 9},
        ),
        invoice_payment=make_payment_links(
            (1, 1), (1, 2), (2, 3), (1, 4), (99, 4), (1, 5)
        ),
    ) == [("JP01", "USD", "2024-01", 2, 20, -6, 14)]


def test_missing_rate_is_backfilled_from_latest_invoice_as_of_date(run):
    source_invoice = USD | {"date_invoice": "2024-01-10"}
    assert run(
        "missing_rate_backfill",
        invoice=numbered(
            source_invoice | {"exchange_rate": 140},
            source_invoice | {"exchange_rate": 141},
            source_invoice | {"exchange_rate": 142, "state": "draft"},
            source_invoice | {"exchange_rate": 143, "date_invoice": "2024-01-11"},
            USD,
        ),
        payment=numbered(
            USD | {"amount": 2, "exchange_rate": 0},
            USD | {"payment_date": "2024-01-09"},
        ),
    ) == [
        ("invoice", 5, "USD", None, None, None),
        ("payment", 1, "USD", 2, 141, 282),
        ("payment", 2, "USD", None, None, None),
    ]


def test_rate_outliers_deviate_over_ten_percent_from_lower_median(run):
    rates = [89.99, 90, 100, 104, 110, 110.01]
    assert run(
        "exchange_rate_outliers",
        "document_kind document_id month median_rate",
        invoice=numbered(
            USD | {"exchange_rate": rates[0], "date_invoice": "2024-01-31"}
        ),
        payment=numbered(*(USD | {"exchange_rate": rate} for rate in [*rates[1:], 0])),
    ) == [("invoice", 1, "2024-01", 100), ("payment", 5, "2024-01", 100)]


def test_payment_is_counted_once_under_first_merchant_id(run):
    assert run(
        "merchant_settlement_totals",
        "mid journal_company_name payment_count received paid_out net",
        ledger_setup=numbered({"payment_kind": "credit_card"}, {}),
        invoice=numbered({}, {"mid": "007"}, {"mid": "001"}),
        payment=numbered(
            {"amount": 100},
            {"amount": 30, "payment_type": "outbound"},
            {"amount": 5},
            {"journal_id": 2},
        ),
        invoice_payment=make_payment_links((1, 1), (2, 1), (3, 1), (2, 2)),
    ) == [("", "", 1, 5, 0, 5), ("007", "", 2, 100, 30, 70)]


def test_settlement_clusters_use_posted_payments_and_avoid_id_collisions(run):
    assert run(
        "settlement_clusters",
        invoice=numbered(
            {"amount_total": 100},
            {"amount_total": 30, "type": "out_refund"},
            {"amount_total": 7},
        ),
        payment=numbered(
            {"amount": 7} | USD, {"amount": 50}, {"amount": 15}, {"state": "draft"}
        ),
        invoice_payment=make_payment_links(
            (1, 2), (1, 3), (2, 3), (3, 1), (2, 4), (3, 4), (9, 1), (9, 2)
        ),
    ) == [(1, 2, 2, 1, 70, 65, 5), (3, 1, 1, 2, 7, 7, 0)]


def test_unapplied_payment_matching_uses_120_day_lookback(run):
    amounts_and_ages = [(10, 120), (10, 121), (20, 0), (20, 0), (20, 5), (20, -1)]
    payment = {"payment_date": YEAR_END}
    assert run(
        "unapplied_payment_matches",
        invoice=numbered(
            *(
                {"amount_total": amount, "date_invoice": YEAR_END - timedelta(days)}
                for amount, days in amounts_and_ages
            ),
            {"amount_total": 10, "date_invoice": YEAR_END, "partner_id": None},
        ),
        payment=numbered(
            payment | {"amount": 10},
            payment | {"amount": 20},
            payment | {"amount": 10, "partner_id": None},
            payment | {"amount": 20, "payment_type": "outbound"},
        ),
    ) == [(1, 1, 1, 120), (2, 3, 3, 0), (3, 0, None, None), (4, 0, None, None)]


def test_revenue_rollup_distinguishes_subtotals_from_null_groups(run):
    assert run(
        "monthly_revenue_rollup",
        invoice=numbered(
            {"date_invoice": "2024-01-31", "exchange_rate": 100},
            {"type": "out_refund", "partner_id": None, "exchange_rate": 0},
        ),
        invoice_line=table(
            "id invoice_id currency price_subtotal price_total",
            *[(1, 1, "USD", 10, 11), (2, 1, None, 5, 5), (3, 2, "USD", 20, 22)],
        ),
    ) == [
        (0, None, None, None, 2, 985, 98),
        (1, "JP01", None, None, 2, 985, 98),
        (2, "JP01", None, None, 1, -20, -2),
        (2, "JP01", "2024-01", None, 1, 1005, 100),
        (3, "JP01", None, None, 1, -20, -2),
        (3, "JP01", "2024-01", 1, 1, 1005, 100),
    ]


def test_shared_refunds_and_costs_are_attributed_to_lowest_sale_id(run):
    assert run(
        "order_margin",
        trade_order=numbered({}, {}, {"kind": "purchase", "origin": "SO1"}),
        order_line=table("id order_id", (1, 1), (2, 2), (3, 3)),
        invoice=numbered(
            {},
            {"type": "out_refund", "refund_invoice_id": 1},
            {"type": "in_invoice"},
            {"type": "in_refund"},
        ),
        invoice_line=table(
            "id invoice_id sale_line_id purchase_line_id price_subtotal",
            *[(1, 1, 1, None, 100), (2, 1, 2, None, 70), (3, 2, None, None, 15)],
            *[(4, 3, None, 3, 40), (5, 4, None, 3, 4)],
        ),
    ) == [(1, 100, 15, 36, 49), (2, 70, 0, 0, 70)]


def test_delivery_is_unbilled_at_each_local_month_end_until_invoiced(run):
    assert run(
        "unbilled_deliveries",
        "month_end line_count unbilled_qty unbilled_amount",
        trade_order=numbered({}),
        order_line=numbered({"price_unit": 10}),
        stock_move=numbered(
            make_done_move(2, sale_line_id=1, scheduled_ts=JANUARY_ENDS),
            make_done_move(3, sale_line_id=1, scheduled_ts=FEBRUARY_STARTS),
            make_done_move(9, sale_line_id=1, reverses_id=7),
        ),
        invoice=numbered(
            {"date_invoice": "2024-02-29"}, {"date_invoice": "2024-04-01"}
        ),
        invoice_line=table(
            "id invoice_id sale_line_id quantity", (1, 1, 1, 1), (2, 2, 1, 4)
        ),
    ) == [
        (date(2024, 1, 31), 1, 2, 20),
        (date(2024, 2, 29), 1, 4, 40),
        (date(2024, 3, 31), 1, 4, 40),
    ]


def test_amount_allocation_uses_cumulative_rounding(run):
    assert run(
        "move_amount_allocation",
        "move_id allocated_amount",
        stock_move=numbered(
            *(make_done_move(quantity, sale_line_id=1) for quantity in (1, 1, 0, 1)),
            *(make_done_move(1, sale_line_id=line_id) for line_id in (2, 2, 3)),
        ),
        invoice=numbered({"state": "draft"}, {"state": "cancel"}),
        invoice_line=table(
            "id invoice_id sale_line_id price_subtotal",
            *[(1, 1, 1, 1), (2, 1, 2, -0.01), (3, 2, 3, 9)],
        ),
    ) == [
        (move_id, Decimal(amount))
        for move_id, amount in [
            (1, "0.33"),
            (2, "0.34"),
            (4, "0.33"),
            (5, "-0.01"),
            (6, 0),
            (7, 0),
        ]
    ]


def test_order_to_cash_uses_first_shipment_and_last_payment(run):
    assert run(
        "order_to_cash_times",
        trade_order=numbered(
            {"date_order": FEBRUARY_STARTS}, {"state": "done"}, {"state": "draft"}
        ),
        order_line=numbered({}),
        stock_move=numbered(
            *(
                make_done_move(1, sale_line_id=1, scheduled_ts=ts)
                for ts in (JANUARY_ENDS, "2024-03-01")
            )
        ),
        invoice=numbered({}),
        invoice_line=numbered({"invoice_id": 1, "sale_line_id": 1}),
        payment=numbered(
            {},
            {"payment_date": "2024-01-30"},
            {"payment_date": YEAR_END, "payment_type": "outbound"},
        ),
        invoice_payment=make_payment_links((1, 1), (1, 2), (1, 3)),
    ) == [
        (1, date(2024, 2, 1), date(2024, 1, 31), None, date(2024, 1, 30), -2, "paid"),
        (2, None, None, None, None, None, "ordered"),
    ]


def test_stock_balance_accumulates_by_local_date_and_ignores_transfers(run):
    assert run(
        "stock_daily_balance",
        stock_move=numbered(
            make_done_move(5, scheduled_ts=JANUARY_ENDS),
            make_done_move(9, scheduled_ts=FEBRUARY_STARTS, direction="incoming"),
            make_done_move(1, scheduled_ts=FEBRUARY_STARTS),
            make_done_move(50, direction="internal"),
            make_done_move(50, scheduled_ts=None),
        ),
    ) == [
        ("JP01", 1, date(2024, 1, 31), 0, 5, -5),
        ("JP01", 1, date(2024, 2, 1), 9, 1, 3),
    ]


def test_returns_are_attributed_to_first_shipment_month(run):
    assert run(
        "product_return_rates",
        stock_move=numbered(
            make_done_move(1, sale_line_id=1, scheduled_ts=JANUARY_ENDS),
            make_done_move(3, sale_line_id=1, scheduled_ts=FEBRUARY_STARTS),
            make_done_move(6, sale_line_id=1, scheduled_ts=None, direction="incoming"),
            make_done_move(9, sale_line_id=1, reverses_id=5),
            make_done_move(0, sale_line_id=2, scheduled_ts=FEBRUARY_STARTS),
            make_done_move(9, sale_line_id=3, direction="incoming"),
        ),
    ) == [(1, "2024-01", 1, 1, 4, 6, 1.5), (1, "2024-02", 1, 0, 0, 0, None)]


def test_supplier_scorecard_uses_local_dates_and_breaks_ties_by_lowest_product_id(run):
    planned_line = {"date_planned": "2024-01-31 00:00:00"}
    assert run(
        "supplier_scorecard",
        trade_order=numbered({"kind": "purchase", "state": "purchase"}),
        order_line=numbered(
            *(planned_line | {"product_id": product_id} for product_id in (7, 6, 5))
        ),
        stock_move=numbered(
            make_done_move(
                5, purchase_line_id=1, direction="incoming", scheduled_ts=JANUARY_ENDS
            ),
            make_done_move(
                5,
                purchase_line_id=2,
                direction="incoming",
                scheduled_ts=FEBRUARY_STARTS,
            ),
            *(
                make_done_move(returned_qty, purchase_line_id=line_id)
                for line_id, returned_qty in [(1, 2), (2, 1), (3, 1)]
            ),
        ),
    ) == [(1, 1, 3, 1, 10, 4, 7, 5)]


def test_unreportable_delivery_gets_first_matching_reason(run):
    overrides_by_reason = {
        "no_picking": {"picking_id": None, "group_id": None},
        "no_group": {"group_id": None, "move_lines": None},
        "no_done_line": {"move_lines": [], "product_id": 9},
        "no_product": {"product_id": 9, "partner_id": None},
        "no_partner": {"partner_id": None, "sale_line_id": 9},
        "no_order": {"sale_line_id": 3},
        "no_journal": {"sale_line_id": 2, "group_id": 2},
        "no_sale_group": {"group_id": 2},
    }
    assert run(
        "delivery_report_dropouts",
        "move_id reason",
        trade_order=numbered({}, {"journal_id": None}),
        order_line=table("id order_id", (1, 1), (2, 2), (3, 9)),
        stock_move=numbered(
            *(
                {"sale_line_id": 1} | overrides
                for overrides in [*overrides_by_reason.values(), {}]
            ),
            {"group_sale_id": 1},
        ),
    ) == list(enumerate(overrides_by_reason, 1))


def test_filter_candidates(run):
    assert run(
        "report_filter_candidates",
        partner=numbered({"is_supplier": True, "ref": ""}, {"is_customer": False}),
        ledger_setup=numbered({"journal_type": "cash"}, {"journal_type": "Bank"}),
        product=numbered({}, {"purchase_ok": False}),
    ) == [
        ("payment_method", 1, None, "Bank"),
        ("product", 1, None, "Widget"),
        ("store", 1, "", "Store"),
        ("supplier", 1, "", "Store"),
    ]


def test_worklists_match_states_exactly(run):
    assert run(
        "workflow_worklists",
        trade_order=table(
            "id kind state invoice_status",
            *[(1, "sale", "draft", "to invoice"), (2, "sale", "done", "to invoice")],
            *[(3, "sale", "sale", "invoiced"), (4, "sale", "done", "invoiced")],
            (5, "purchase", "draft", None),
        ),
        stock_move=table(
            "id picking_id picking_state",
            *[
                (1, 7, "assigned"),
                (2, 7, "assigned"),
                (3, 8, "waiting"),
                (4, None, "draft"),
            ],
        ),
        invoice=numbered({"state": "draft", "type": "in_refund"}, {}),
    ) == [
        ("close_order", 3),
        ("confirm_order", 1),
        ("create_invoice", 2),
        ("open_invoice", 1),
        ("validate_picking", 7),
    ]


def test_product_billed_on_order_is_invoiced_without_delivery(run):
    assert run(
        "workflow_run",
        ledger_setup=numbered(
            {"kind": "workflow", "name": "Storefront Sale Automatic"}
        ),
        product=numbered({"invoice_policy": "order"}, {}),
        trade_order=numbered({"workflow_id": 1, "invoice_status": "to invoice"}),
        order_line=table(
            "id product_id quantity price_unit", (1, 1, 2, 10), (2, 2, 5, 100)
        ),
    ) == [(1, "sale", 0, 1, 20, 1)]


def test_missing_dependencies_use_first_eligible_records_and_skip_bound_items(run):
    def make_lines(*item_ids: int | None) -> list[dict]:
        return [{"ITEM_ID": item_id} for item_id in item_ids]

    assert run(
        "missing_dependencies",
        "entity external_id needed_by available",
        product=numbered({"backend_id": SHOP_BACKEND_ID, "external_id": "5"}),
        trade_order=numbered({"backend_id": SHOP_BACKEND_ID, "external_id": "3"}),
        feed_response=[
            make_order_record(1, 1, *make_lines(90), SEND_DATE=None),
            make_order_record(2, 1, *make_lines(6, 6, 5, 0, None)),
            *(
                make_order_record(3, 1, *make_lines(91)),
                make_order_record(4, 2, *make_lines(6, 7)),
            ),
            make_order_record(5, 3, *make_lines(92)),
            *(
                make_item_record(6, 5, TORIHIKISAKI_ID=93),
                make_item_record(7, 6, TORIHIKISAKI_ID=94),
            ),
            *(
                make_item_record(8, 6, TORIHIKISAKI_ID=8),
                make_supplier_record(9, 8, TORIHIKISAKI_CD=None),
            ),
        ],
    ) == [("item", "6", 2, True), ("item", "7", 1, False), ("supplier", "8", 1, False)]


def test_reconciliation_uses_latest_eligible_record_and_excludes_coupons(run):
    line = {"QUANTITY": 2}
    assert run(
        "feed_ledger_reconciliation",
        "external_id feed_quantity ledger_quantity finding",
        ledger_setup=[
            {"id": SHOP_BACKEND_ID, "kind": "backend", "coupon_product_id": 9}
        ],
        trade_order=numbered(
            *({"backend_id": SHOP_BACKEND_ID, "external_id": key} for key in "1234")
        ),
        order_line=table(
            "id order_id product_id quantity", (1, 1, 1, 2), (2, 1, 9, 1), (3, 2, 1, 3)
        ),
        feed_response=[
            *(
                make_order_record(1, 1),
                make_order_record(2, 1, line),
                make_order_record(3, 1, SEND_DATE=None),
            ),
            *(make_order_record(4, 2, line), make_order_record(5, 5)),
            make_order_record(6, 3, line, CANCEL_DATE="2025-01-20 09:00:00"),
        ],
    ) == [
        ("1", 2, 2, "same"),
        ("2", 2, 3, "quantity_differs"),
        ("3", 2, 0, "cancel_differs"),
        ("4", None, 0, "not_in_feed"),
        ("5", 0, None, "not_in_ledger"),
    ]


def test_price_check_uses_version_effective_at_order_timestamp(run):
    noon = "2025-01-05 12:00:00"
    lines = [{"ITEM_ID": 1, "TEIKA": price} for price in (120, 110, None)] + [
        {"ITEM_ID": 2}
    ]
    assert run(
        "order_price_check",
        "line_no order_price list_price price_since",
        feed_response=[
            make_order_record(1, 1, *lines, REGIST_DATE=noon),
            make_item_record(2, 1, TEIKA=110, UPDATE_DATE=noon),
            make_item_record(3, 1, TEIKA=120, UPDATE_DATE=noon),
            make_item_record(4, 1, TEIKA=130, UPDATE_DATE="2025-01-05 12:00:01"),
            make_order_record(5, 2, *lines),
        ],
    ) == [(2, 110, 120, datetime(2025, 1, 5, 3))]


def test_forced_reimport_overwrites_up_to_date_products_even_with_nulls(run):
    synced_product = {
        "backend_id": SHOP_BACKEND_ID,
        "external_id": "1",
        "sync_ts": "2030-01-01",
    }
    assert run(
        "product_forced_reimport",
        "product_id rewritten uom name cost invoice_policy route_names",
        ledger_setup=numbered({"kind": "route", "name": "Buy"}),
        product=numbered(
            synced_product | {"cost": 5, "uom": "kg", "routes": ["Own"]}, {"routes": []}
        ),
        feed_response=[
            make_item_record(1, 1, UPDATE_DATE="2020-01-01 00:00:00"),
            make_item_record(2, 2),
        ],
    ) == [
        (1, True, "kg", "Lamp", None, "delivery", "Own"),
        (2, False, "unit", "Widget", None, None, ""),
    ]


def test_purchase_shortfalls_group_by_sale_name_and_match_origin_exactly(run):
    purchase = {"kind": "purchase", "state": "draft", "origin": "SO1"}
    assert run(
        "unpurchased_sales",
        ledger_setup=numbered(
            {"kind": "workflow", "name": "Storefront Sale Automatic"}
        ),
        partner=numbered({"is_supplier": True, "external_id": "8"}),
        product=numbered(
            {"routes": ["Make To Order", "Buy"], "source_supplier_id": "8"}
        ),
        trade_order=numbered(
            *(
                {},
                {"state": "draft", "workflow_id": 1},
                {"state": "draft"},
                {"is_cancelled": True},
            ),
            *(purchase, purchase | {"state": "cancel"}, purchase | {"origin": "so1"}),
            *({"name": "SO2"}, purchase | {"origin": "SO2"}),
        ),
        order_line=[{"id": id, "order_id": id, "quantity": 2} for id in range(1, 10)],
        stock_move=numbered(
            make_done_move(2, sale_line_id=1),
            make_done_move(0.5, sale_line_id=1, direction="incoming"),
        ),
    ) == [("SO1", 1, 1, False, 4, 2, 1.5)]


def test_poll_fails_when_pagination_is_incomplete(run):
    full_page = [{"ITEM_ID": 1}] * 100
    pages = [
        (1, 1, full_page),
        (1, 2, []),
        (2, 1, full_page),
        (2, 3, []),
        (3, 1, "[{"),
        (4, 1, full_page),
    ]
    feed = [
        make_response(id, "item", p[2], run_id=p[0], page=p[1])
        for id, p in enumerate(pages)
    ]
    failed_polls = run("failed_polls", "run_id readable_pages", feed_response=feed * 2)
    assert failed_polls == [(2, 2), (3, 0), (4, 1)]


def test_order_decoding_converts_to_utc_and_assigns_journal(run):
    journals = table(
        "id payment_kind", (1, "payment_slip"), (3, "credit_card"), (2, "credit_card")
    )
    card_order = make_order_record(
        1, 7, {}, {}, KESSAI_ID=61, CANCEL_DATE="2025-01-11 08:59:59.5"
    )
    slip_order = make_order_record(2, 7, CANCEL_DATE="0000-00-00 00:00:00")
    feed = [card_order, card_order, slip_order, make_order_record(3, 8, KESSAI_ID="61")]
    columns = "response_id line_count cancel_ts is_cancelled journal_id"
    assert run(
        "feed_order_decode", columns, ledger_setup=journals, feed_response=feed
    ) == [
        (1, 2, datetime(2025, 1, 10, 23, 59, 59, 500_000), True, 2),
        (2, 0, None, False, 1),
    ]


def test_order_lines_use_first_eligible_record(run):
    feed = [
        make_order_record(1, 7, {"ITEM_ID": 70, "QUANTITY": 9}, SEND_DATE=None),
        make_order_record(2, 7, {"ITEM_ID": 70, "QUANTITY": 2}, {"ITEM_ID": 71}),
        make_order_record(3, 7, {"ITEM_ID": 70, "QUANTITY": 5}),
        make_order_record(4, 8, {"ITEM_ID": 70, "QUANTITY": 1}),
    ]
    assert run(
        "feed_order_lines",
        "external_id line_no quantity product_id sale_id all_bound",
        product=table(
            "id backend_id external_id",
            (5, SHOP_BACKEND_ID, "70"),
            (6, SHOP_BACKEND_ID, "70"),
            (7, 22, "71"),
        ),
        trade_order=table("id backend_id external_id", (3, SHOP_BACKEND_ID, "8")),
        feed_response=feed,
    ) == [
        ("7", 1, 2, 5, None, False),
        ("7", 2, None, None, None, False),
        ("8", 1, 1, 5, 3, True),
    ]


def test_cancellation_reverses_done_pickings_and_booked_invoices_on_both_sides(run):
    sale = {"id": 1, "backend_id": SHOP_BACKEND_ID, "external_id": "7"}
    assert run(
        "order_cancellation",
        "action source_id",
        feed_response=[make_order_record(1, 7, CANCEL_DATE="2025-01-20 09:00:00")],
        trade_order=[
            sale,
            {"id": 2, "kind": "purchase", "name": "PO", "origin": "SO1"},
        ],
        order_line=table("id order_id", (1, 1), (2, 2)),
        stock_move=table(
            "id order_id picking_id picking_state reverses_id",
            *[
                (1, 1, 11, "done", None),
                (2, 1, 12, "assigned", None),
                (3, 2, 13, "done", None),
            ],
            *[(4, 1, 14, "done", None), (5, 1, 15, "done", 14)],
        ),
        invoice=[
            {"id": 21},
            {"id": 22, "state": "draft"},
            {"id": 23, "type": "in_invoice"},
        ],
        invoice_line=table(
            "id invoice_id sale_line_id purchase_line_id",
            *[(1, 21, 1, None), (2, 22, 1, None), (3, 23, None, 2)],
        ),
    ) == [
        ("customer_credit", 21),
        ("customer_return", 11),
        ("flag", 1),
        ("supplier_credit", 23),
        ("supplier_return", 13),
    ]
