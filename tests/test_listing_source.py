"""Test the shop listings data source against a fake shop API."""

import json
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PythonException
from pyspark.sql.datasource import GreaterThan
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.books import SHOP_BACKEND_ID
from tests.support import rows, sorted_rows
from tillbook.feed.listing_source import (
    SCHEMA,
    FilteringReader,
    ListingError,
    ListingReader,
    ShopListings,
    _build_listing,
)
from tillbook.sources.shop_api import ShopApi

OLD_TS = "2024-01-01 00:00:00"
ITEMS = [
    {"ITEM_ID": id, "ITEM_NAME": "Lamp", "REGIST_DATE": OLD_TS} for id in range(330)
] + [
    {
        "ITEM_ID": 401,
        "ITEM_NAME": "A",
        "REGIST_DATE": OLD_TS,
        "UPDATE_DATE": "2025-01-01 09:00:00.75",
    },
    {
        "ITEM_ID": 402,
        "ITEM_NAME": "B",
        "REGIST_DATE": "2025-01-01 09:00:00.25",
        "UPDATE_DATE": OLD_TS,
    },
    {"ITEM_ID": 403, "ITEM_NAME": "", "REGIST_DATE": "2025-03-01 00:00:00"},
    {"ITEM_NAME": "灯 ", "UPDATE_DATE": "0000-00-00 00:00:00"},
    None,
]
SINCE_PREDICATE = "changed_ts >= TIMESTAMP_NTZ '2025-01-01 00:00:00.5'"


@pytest.fixture
def shop(spark, tmp_path):
    """Return listings from a fake shop that applies time filters, and a request log getter."""
    log_path, items = tmp_path / "calls", ITEMS

    def fetch(backend_id, path, parameters):
        with log_path.open("a") as log_file:
            log_file.write(json.dumps({"path": path, **parameters}) + "\n")
        records = items if path == "/items" else []
        for or_filter in json.loads(parameters.get("query", "[]")):
            bounds = [
                (cond["column"], cond["value"].replace("/", "-"))
                for cond in or_filter["operand"]
            ]
            records = [
                r
                for r in records
                if r and any(r.get(f, "") >= bound for f, bound in bounds)
            ]
        return 200, json.dumps(records[(int(parameters["page"]) - 1) * 100 :][:100])

    listings = ShopListings(
        spark, ShopApi(fetch), {SHOP_BACKEND_ID: ["supplier", "item"]}, readers=3
    )
    return listings, lambda: list(map(json.loads, log_path.read_text().splitlines()))


def make_reader(page_sizes: dict[int, int | None], readers: int) -> ListingReader:
    """Build a reader with the given page sizes. None yields HTTP 500; absent pages yield 404."""

    def fetch(backend_id, path, parameters):
        if (page := int(parameters["page"])) not in page_sizes:
            return 404, None
        return (
            (500, "")
            if page_sizes[page] is None
            else (200, json.dumps([{}] * page_sizes[page]))
        )

    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
    return ListingReader(
        fetch,
        [_build_listing(SHOP_BACKEND_ID, "item")],
        readers,
        ZoneInfo("Europe/Berlin"),
        schema,
    )


def read_page_sizes(
    sizes: list[int | None], readers: int, missing: int = 0
) -> list[tuple]:
    reader = make_reader(
        {n: size for n, size in enumerate(sizes, 1) if n != missing}, readers
    )
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return sorted((batch["page"][0].as_py(), len(batch)) for batch in batches)


@pytest.mark.parametrize("readers", [1, 2, 3, 7])
def test_pagination_stops_at_first_short_page_for_any_reader_count(spark, readers):
    for full_pages in range(10):
        for tail in ([0], [99], [5, 100], [5, None], [5, 7, 100]):
            expected = [
                (n, size)
                for n, size in enumerate([100] * full_pages + tail[:1], 1)
                if size
            ]
            assert read_page_sizes([100] * full_pages + tail, readers) == expected


@pytest.mark.parametrize("readers", [1, 2, 3, 7])
def test_failed_or_missing_page_before_end_of_listing_raises(spark, readers):
    for page in range(1, 10):
        with pytest.raises(ListingError, match=f"page {page} .* 404"):
            read_page_sizes([100] * 8 + [1], readers, missing=page)
        with pytest.raises(ListingError, match=f"page {page} .* 500"):
            read_page_sizes([100] * (page - 1) + [None, 100, 1], readers)


def test_short_page_followed_by_many_pages_raises(spark):
    with pytest.raises(ListingError, match="short page 2"):
        read_page_sizes([100, 5] + [100] * 20 + [1], readers=3)


def test_pushed_time_filter_accounts_for_dst_fall_back(spark, tmp_path):
    reader = FilteringReader(**vars(make_reader({}, 1)), journal=tmp_path / "journal")
    reader.pushFilters([GreaterThan(("changed_ts",), datetime(2024, 10, 27, 0, 45))])
    assert reader.since == datetime(2024, 10, 27, 1, 45)


def test_returns_one_row_per_listing_element(shop):
    listings, get_requests = shop
    actual = rows(listings.read(), "external_id name changed_ts")
    assert len(actual) == len(ITEMS) and not any(
        "query" in request for request in get_requests()
    )
    assert {row for row in actual if row[1] != "Lamp"} == {
        ("401", "A", datetime(2025, 1, 1, 0, 0, 0, 750_000)),
        ("402", "B", datetime(2025, 1, 1, 0, 0, 0, 250_000)),
        ("403", "", datetime(2025, 2, 28, 15)),
        (None, "灯 ", None),
        (None, None, None),
    }


def test_time_filter_is_pushed_down_and_spark_applies_residual_filters(shop):
    listings, get_requests = shop
    assert rows(
        listings.read().where(f"{SINCE_PREDICATE} AND name != ''"), "external_id"
    ) == [("401",)]
    assert {request["path"] for request in get_requests()} == {"/items"}
    for request in get_requests():
        (or_filter,) = json.loads(request["query"])
        assert or_filter["operator"] == "or" and int(request["page"]) <= 6
        bounds = {cond["column"]: cond["value"] for cond in or_filter["operand"]}
        assert bounds == dict.fromkeys(
            ["REGIST_DATE", "UPDATE_DATE"], "2025/01/01 09:00:00"
        )


def test_filters_that_cannot_be_pushed_down_still_apply(shop):
    listings, _ = shop
    filtered_df = listings.read().where(f"{SINCE_PREDICATE} OR external_id = '7'")
    assert sorted_rows(filtered_df, "external_id") == [("401",), ("403",), ("7",)]
    assert listings.read().where("entity = 'order'").count() == 0


def test_pushed_filters_do_not_leak_between_queries(shop):
    listings_df = shop[0].read()
    assert listings_df.where(SINCE_PREDICATE).count() == 2
    assert listings_df.count() == len(ITEMS)
    assert (
        listings_df.unionByName(listings_df.where(SINCE_PREDICATE)).count()
        == len(ITEMS) + 2
    )
    fresh_df = shop[0].read()
    assert (
        fresh_df.where(SINCE_PREDICATE).unionByName(fresh_df).count() == len(ITEMS) + 2
    )


def test_truncated_page_fails_query(spark):
    api = ShopApi(lambda *request: (200, '[{"ITEM_ID": 1}, {"IT'), backoff_seconds=0)
    with pytest.raises(
        PythonException, match="page 1 of the items of shop 21 is not whole JSON"
    ):
        ShopListings(
            spark, api, {SHOP_BACKEND_ID: ["item"]}, readers=1
        ).read().collect()
