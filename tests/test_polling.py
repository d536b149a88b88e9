"""Test polling against a fake shop API. No test here opens a network connection."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest

from tests.books import SHOP_BACKEND_ID, write_dump
from tests.support import rows, sorted_rows
from tillbook import cli
from tillbook.feed.filters import Compare
from tillbook.feed.polling import poll_shops
from tillbook.sources import shop_api
from tillbook.sources.shop_api import NO_RESPONSE, HttpFetch, Shop, ShopApi
from tillbook.sources.tables import FEED_RESPONSE

LISTING_SIZES = {"/suppliers": 0, "/items": 850, "/orders": 100}


def make_fake_shop(log_path: Path, outage_marker: Path):
    """Return a fake fetch function that logs each request.

    Item 7 is truncated on the first attempt, item 8 returns 404, and order detail requests
    raise while `outage_marker` exists.
    """

    def fetch(backend_id, path, parameters):
        is_retry = path == "/items/7" and '"/items/7"' in log_path.read_text()
        with log_path.open("a") as log_file:
            log_file.write(json.dumps({"path": path, **parameters}) + "\n")
        if path in LISTING_SIZES:
            offset = (int(parameters["page"]) - 1) * 100
            id_field = parameters["select"].split(",")[0]
            record_ids = range(LISTING_SIZES[path])[offset : offset + 100]
            return 200, json.dumps([{id_field: id} for id in record_ids])
        if path.startswith("/orders") and outage_marker.exists():
            raise RuntimeError("made-up crash")
        if path == "/items/8":
            return 404, None
        body = json.dumps({"ITEM_NAME": "Lamp", "order_details": []})
        return 200, body[:5] if path == "/items/7" and not is_retry else body

    return fetch


def test_failed_record_stays_pending_across_polls_of_other_shops(make_ledger, tmp_path):
    ledger = make_ledger(
        ledger_setup=[{"id": id, "kind": "backend"} for id in (SHOP_BACKEND_ID, 22)]
    )

    item_body = json.dumps({"ITEM_NAME": "Lamp"})

    def poll(
        shop_id: int, item_ids: list[int], failures: dict | None = None
    ) -> list[tuple]:
        def fetch(backend_id, path, parameters):
            if path == "/items" and parameters["page"] == "1":
                return 200, json.dumps([{"ITEM_ID": id} for id in item_ids])
            return (failures or {}).get(
                path, (200, "[]" if path in LISTING_SIZES else item_body)
            )

        api = ShopApi(fetch, connections=2, attempts=2, backoff_seconds=0)
        responses_df = poll_shops(ledger, api, str(tmp_path), backends=[shop_id])
        assert responses_df.where("page IS NOT NULL").count() == 3
        return sorted_rows(
            responses_df.where("page IS NULL"), "external_id http_status"
        )

    failures = {"/items/2": (429, None), "/items/4": (200, '{"error":"busy"}')}
    failures |= {"/items/5": (200, "null"), "/items/6": (404, None)}
    expected_first_poll = [
        ("1", 200),
        ("2", 429),
        ("2", 429),
        ("4", 200),
        ("5", 200),
        ("6", 404),
    ]
    assert poll(SHOP_BACKEND_ID, [1, 2, 4, 5, 6], failures) == expected_first_poll
    assert poll(22, []) == []
    assert poll(SHOP_BACKEND_ID, [3]) == [
        ("2", 200),
        ("3", 200),
        ("4", 200),
        ("5", 200),
    ]


def make_stub_api(bodies: dict[str, object]) -> ShopApi:
    """Build a stub API that echoes query filters, or else serves `bodies` by path (default [])."""

    def fetch(backend_id, path, parameters):
        if "query" in parameters:
            return 200, json.dumps([{"query": json.loads(parameters["query"])}])
        return 200, json.dumps(bodies.get(path, []))

    return ShopApi(fetch, connections=1)


def test_filter_is_sent_and_filtered_listing_is_excluded_from_imports(
    spark, make_ledger, tmp_path
):
    ledger = make_ledger(ledger_setup=[{"id": SHOP_BACKEND_ID, "kind": "backend"}])
    filters = {"item": Compare("TEIKA", ">=", 1000)}
    responses_df = poll_shops(ledger, make_stub_api({}), str(tmp_path), filters=filters)
    (echo,) = json.loads(responses_df.where("entity = 'item'").first().body)
    assert echo["query"] == [
        {"column": "TEIKA", "operator": "more_than_equals", "value": "1000"}
    ]
    feed_df = FEED_RESPONSE.read(spark, str(tmp_path))
    assert sorted_rows(feed_df, "entity") == [("order",), ("supplier",)]


def test_unauthorized_poll_writes_responses_and_fails(spark, tmp_path, monkeypatch):
    dump = write_dump(
        tmp_path / "dump", ledger_setup=[{"id": SHOP_BACKEND_ID, "kind": "backend"}]
    )
    shops_path = tmp_path / "shops.json"
    feed_dir = str(tmp_path / "feed")
    shops_path.write_text(
        json.dumps({SHOP_BACKEND_ID: {"url": "https://shop.example{path}"}})
    )
    monkeypatch.setattr(
        cli, "HttpFetch", lambda shops: lambda *request: (401, "expired")
    )
    with pytest.raises(SystemExit, match="3 calls were refused"):
        cli.main(
            ["poll", "--ledger", dump, "--feed", feed_dir, "--shops", str(shops_path)]
        )
    assert rows(FEED_RESPONSE.read(spark, feed_dir), "http_status") == [(401,)] * 3


def test_http_failures_are_returned_as_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    requests = []
    rate_limit_error = HTTPError("", 429, "", None, io.BytesIO(b"busy"))
    outcomes = [FakeResponse("灯".encode()), rate_limit_error, TimeoutError()]

    def fake_urlopen(request, timeout):
        requests.append(request)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(shop_api, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    shop = Shop(
        "https://shop.example/api{path}.json", {"Authorization": "Bearer made-up"}
    )
    responses = [
        HttpFetch({SHOP_BACKEND_ID: shop})(
            SHOP_BACKEND_ID, "/items/7?", {"select": "A,B"}
        )
        for _ in range(3)
    ]

    assert responses == [(200, "灯"), (429, "busy"), (NO_RESPONSE, None)]
    assert (
        requests[0].full_url == "https://shop.example/api/items/7%3F.json?select=A%2CB"
    )
    assert requests[0].unredirected_hdrs == shop.headers and "made-up" not in repr(shop)
