"""Tests for feed parsing. The malformed bodies are synthetic and exercise each validation rule."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.books import (
    FIRST_FETCH_TS,
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    make_response,
)
from tests.support import rows, sorted_rows
from tillbook.feed.filters import filter_records, parse_condition
from tillbook.feed.freshness import compute_sync_decisions
from tillbook.feed.prices import build_price_history
from tillbook.feed.records import validate_records

VALID_BODY = make_order_record(0, 1)["body"]


def order_body(*lines: object, **fields: object) -> str:
    return make_order_record(0, 1, *lines, **fields)["body"]


def test_invalid_records_get_first_matching_rejection_reason(make_feed):
    bodies_by_reason = {
        None: [
            f" {VALID_BODY}\n",
            order_body(UNLISTED=[1], KESSAI_ID=None, ORDER_DISP_NO=""),
            order_body(
                {"QUANTITY": 1.5, "TEIKA": 1e3}, {}, CANCEL_DATE="0000-00-00 00:00:00"
            ),
        ],
        "not_an_object": [
            *(
                None,
                "",
                "null",
                "[]",
                '"text"',
                "<html>",
                f"[{VALID_BODY}]",
                VALID_BODY[:-1],
            ),
            *(VALID_BODY + "}", VALID_BODY * 2, VALID_BODY.replace('"', "'")),
            order_body(KESSAI_ID=float("nan")),
            *(VALID_BODY + ',"x":1', VALID_BODY + ',"_complete":true}garbage'),
            *('{"x":1},"_value":' + VALID_BODY, f"{VALID_BODY},{VALID_BODY}"),
            *(VALID_BODY + ",{}]}garbage", '{}],"_values":[{},' + VALID_BODY),
        ],
        "missing_field": ["{}", order_body(order_details=None, KESSAI_ID="61")],
        "wrong_type": [
            *(
                order_body(KESSAI_ID=value)
                for value in ("61", "", 1.5, True, 2**63, [61])
            ),
            *(
                order_body(COUPON_WARIBIKI=value)
                for value in ("500", 0.001, 10**16, 10**30, {})
            ),
            *(
                order_body(order_details=value)
                for value in ("[]", {}, [None], [7], [[]])
            ),
            order_body(ORDER_DISP_NO=12, SEND_DATE="soon"),
            order_body(SEND_DATE=20250110),
            *(
                order_body({"TEIKA": price})
                for price in (1.0000001, 1.00000000001, 1e-11)
            ),
            order_body({}, {"TEIKA": "100"}),
            order_body({"ITEM_ID": "1"}, {}),
            order_body({"ITEM_NAME": {"ja": "x"}}),
        ],
        "bad_time": [
            order_body(UPDATE_DATE=text)
            for text in (
                *(
                    "",
                    "soon",
                    "2025-02-30 00:00:00",
                    "2025-01-10",
                    "2025-01-10T09:00:00",
                ),
                *(
                    "2025-01-10 24:00:00",
                    "2025-01-10 09:00:00.1234567",
                    "2025-01-10 09:00:00\n",
                ),
            )
        ],
    }
    cases = [
        (reason, body) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    feed = make_feed(
        *(
            make_response(id, "order", body, external_id="1")
            for id, (_, body) in enumerate(cases)
        ),
        make_response(
            len(cases), "order", VALID_BODY, external_id="1", http_status=503
        ),
    )
    _, actual_reasons = zip(
        *sorted_rows(validate_records(feed, "order"), "response_id reason")
    )
    assert list(zip(actual_reasons, (body for _, body in cases))) == cases
    assert actual_reasons[-1] == "http_error"


def test_valid_fields_are_parsed_exactly(make_feed):
    body = order_body(
        {"ITEM_ID": 7, "ITEM_NAME": ' 灯"\\ ', "TEIKA": "PRICE"},
        SEND_DATE="2025-01-01 08:00:00.5",
        CANCEL_DATE="0000-00-00 00:00:00",
    ).replace('"PRICE"', "999999999999.999999")
    feed = make_feed(make_response(1, "order", body, external_id="1"))
    (order,) = validate_records(feed, "order").collect()
    assert (order.send_ts, order.cancel_ts) == (
        datetime(2024, 12, 31, 23, 0, 0, 500_000),
        None,
    )
    assert order.lines == [
        (None, "7", ' 灯"\\ ', None, Decimal("999999999999.999999"), None)
    ]


def test_order_is_eligible_only_when_header_flag_is_falsy(make_feed):
    falsy_flags = [None, 0, 0.0, False, "", [], {}]
    truthy_flags = [1, "0", " ", "false", True, [0]]
    feed = make_feed(
        *(
            make_order_record(id, 1, IS_TEIKI_HEADER_FLG=flag)
            for id, flag in enumerate(falsy_flags + truthy_flags)
        )
    )
    actual = sorted_rows(validate_records(feed, "order"), "response_id is_eligible")
    assert [eligible for _, eligible in actual] == [True] * len(falsy_flags) + [
        False
    ] * len(truthy_flags)


def page(response_id: int, run_id: int, page_number: int, size: int | None) -> dict:
    """Build a response with a page of item IDs, or with truncated JSON if ``size`` is None."""
    body = json.dumps(
        [{"ITEM_ID": page_number * 1000 + offset} for offset in range(size or 0)]
    )
    return make_response(
        response_id,
        "item",
        body[:-1] if size is None else body,
        run_id=run_id,
        page=page_number,
    )


@pytest.fixture
def short_stretches(monkeypatch):
    monkeypatch.setattr("tillbook.feed.freshness.RECORDS_PER_STRETCH", 8)


@pytest.fixture(scope="module")
def listings(make_feed):
    return make_feed(
        page(1, 1, 1, 0),
        *(page(2, 2, 1, 100), page(2, 2, 1, 100), page(3, 2, 2, 0)),
        *(page(4, 3, 1, 99), page(5, 3, 2, 100)),
        *(page(6, 4, 1, 5), page(7, 4, 1, 100), page(8, 4, 1, None), page(9, 4, 2, 50)),
        *(page(10, 5, 1, 100), page(11, 5, 3, 1)),
        page(12, 6, 1, 100),
        page(13, 7, 1, None),
    )


def test_filter_evaluates_only_latest_record_in_local_time(make_ledger, make_feed):
    conditions = [
        ["TORIHIKISAKI_ID", ">", 9],
        ["UPDATE_DATE", ">=", "2025-01-01 00:00:00"],
    ]
    filters = {
        "item": parse_condition({"all": [["TEIKA", ">=", 1000], {"any": conditions}]})
    }
    feed = make_feed(
        make_item_record(1, 1, TEIKA=1000, UPDATE_DATE="2025-01-01 00:00:00"),
        make_item_record(2, 2, TEIKA=1000, UPDATE_DATE="2024-12-31 23:59:59.9"),
        make_item_record(3, 3, TEIKA=1000, TORIHIKISAKI_ID=10),
        *(
            make_item_record(4, 4, TEIKA=1000, TORIHIKISAKI_ID=10),
            make_item_record(5, 4, TORIHIKISAKI_ID=10),
        ),
        make_order_record(6, 1, SEND_DATE=None),
    )
    filtered_df = filter_records(make_ledger(), feed, filters)
    assert sorted_rows(filtered_df, "response_id to_import") == [
        (1, True),
        (3, True),
        (6, False),
    ]
    with pytest.raises(ValueError, match="PRICE"):
        filter_records(
            make_ledger(), feed, {"item": parse_condition(["PRICE", "=", 1])}
        )


@pytest.mark.parametrize("typical_lag", [2, 15, 200])
def test_sync_decisions_match_sequential_reference(
    make_ledger, make_feed, spread_out, short_stretches, typical_lag
):
    rng = random.Random(typical_lag)
    sync_times = {
        1: FIRST_FETCH_TS + timedelta(minutes=120),
        2: None,
        3: FIRST_FETCH_TS + timedelta(days=9),
    }
    products = [
        {
            "id": item_id,
            "backend_id": SHOP_BACKEND_ID,
            "external_id": str(item_id),
            "sync_ts": sync_ts,
        }
        for item_id, sync_ts in sync_times.items()
    ]
    records, expected = [], []
    for id in range(600):
        item_id = rng.choice([1] * 5 + [4] * 3 + [2, 3, 3, 5])
        ingest_ts = FIRST_FETCH_TS + timedelta(minutes=id // 2 * 2)
        lag = timedelta(minutes=typical_lag + rng.randint(-4, 4))
        updated_ts = None if rng.random() < 0.01 else ingest_ts - lag
        local_ts = updated_ts and str(updated_ts + timedelta(hours=9))
        records.append(
            make_item_record(id, item_id, UPDATE_DATE=local_ts)
            | {"ingest_ts": ingest_ts}
        )

        is_stale = (
            updated_ts and sync_times.get(item_id) and updated_ts < sync_times[item_id]
        )
        action = "skip" if is_stale else "update" if item_id in sync_times else "bind"
        sync_times[item_id] = sync_times[item_id] if is_stale else ingest_ts
        expected.append((id, action, sync_times[item_id]))

    feed = make_feed(*rng.sample(records + records[:50], 650))
    decisions_df = compute_sync_decisions(
        make_ledger(product=products), validate_records(feed, "item")
    )
    assert sorted_rows(decisions_df, "response_id action sync_ts") == expected


def test_single_record_items_are_compared_with_stored_sync_ts(make_ledger, make_feed):
    last_sync_ts = datetime(2025, 1, 1)
    ingest_ts = datetime(2025, 1, 5)
    products = [
        {
            "id": item_id,
            "backend_id": SHOP_BACKEND_ID,
            "external_id": str(item_id),
            "sync_ts": sync_ts,
        }
        for item_id, sync_ts in {
            1: last_sync_ts,
            2: last_sync_ts,
            3: last_sync_ts,
            4: None,
        }.items()
    ]
    stale_ts = "2025-01-01 08:59:59"
    fresh_ts = "2025-01-01 09:00:00"
    records = [
        make_item_record(item_id, item_id, UPDATE_DATE=updated_ts)
        | {"ingest_ts": ingest_ts}
        for item_id, updated_ts in {
            1: stale_ts,
            2: fresh_ts,
            3: None,
            4: stale_ts,
            5: stale_ts,
        }.items()
    ]
    items_df = validate_records(make_feed(*records, records[-1]), "item")
    decisions_df = compute_sync_decisions(make_ledger(product=products), items_df)
    assert sorted_rows(decisions_df, "response_id action sync_ts") == [
        (1, "skip", last_sync_ts),
        (2, "update", ingest_ts),
        (3, "update", ingest_ts),
        (4, "update", ingest_ts),
        (5, "bind", ingest_ts),
    ]


def test_reverted_price_starts_new_version(make_feed, spread_out):
    prices = [(5, 100), (1, 100), (2, 100), (3, 90), (3, None), (4, None), (None, 1)]
    feed = make_feed(
        *(
            make_item_record(
                id, 1, TEIKA=price, UPDATE_DATE=day and f"2025-01-0{day} 09:00:00"
            )
            for id, (day, price) in enumerate(prices)
        )
    )
    history_df = build_price_history(validate_records(feed, "item"))
    actual_df = history_df.selectExpr(
        "version_no", "list_price", "day(valid_from)", "day(valid_to)"
    )
    assert sorted_rows(actual_df) == [
        (1, 100, 1, 3),
        (2, None, 3, 5),
        (3, 100, 5, None),
    ]
