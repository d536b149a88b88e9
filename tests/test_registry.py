"""Test the binding registry, a bucketed table that maps external IDs to ledger IDs."""

from datetime import datetime, timedelta

import pytest

from tests.books import (
    FIRST_FETCH_TS,
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    table,
)
from tests.support import physical_plan, rows, sorted_rows
from tillbook import Ledger
from tillbook.feed.orders import resolve_order_lines
from tillbook.feed.registry import BindingRegistry
from tillbook.plans.close import read_landed_records

SYNC_TS = datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def ledger(make_ledger):
    return make_ledger(
        partner=table(
            "id backend_id external_id sync_ts",
            *[
                (5, SHOP_BACKEND_ID, "50", SYNC_TS),
                (6, SHOP_BACKEND_ID, "50", None),
                (7, None, "51", None),
            ],
        ),
        product=table(
            "id code backend_id external_id",
            (1, "A", SHOP_BACKEND_ID, "70"),
            (2, "B", SHOP_BACKEND_ID, "071"),
        ),
        trade_order=table(
            "id kind backend_id external_id", (8, "purchase", SHOP_BACKEND_ID, "1")
        ),
    )


def test_usage_reports_unbound_unused_and_duplicate_keys(ledger, make_feed, tmp_path):
    order = make_order_record(
        1, 1, *({"ITEM_ID": id} for id in (70, 70, 71, 0, None)), SEND_DATE=None
    )
    feed = make_feed(
        *(order, order),
        *(
            make_item_record(2, 70, TORIHIKISAKI_ID=50),
            make_item_record(3, 0, TORIHIKISAKI_ID=0),
        ),
        make_item_record(4, 70, ITEM_NAME=None, TORIHIKISAKI_ID=51),
    )
    first_ts, second_ts, third_ts = (
        FIRST_FETCH_TS + timedelta(minutes=n) for n in (1, 2, 3)
    )
    assert sorted_rows(BindingRegistry.store(ledger, str(tmp_path)).usage(feed)) == [
        (SHOP_BACKEND_ID, "item", "0", None, None, 0, 1, third_ts),
        (SHOP_BACKEND_ID, "item", "071", 2, None, 1, 0, None),
        (SHOP_BACKEND_ID, "item", "70", 1, None, 1, 3, second_ts),
        (SHOP_BACKEND_ID, "item", "71", None, None, 0, 1, first_ts),
        (SHOP_BACKEND_ID, "order", "1", None, None, 0, 1, first_ts),
        (SHOP_BACKEND_ID, "supplier", "50", 5, SYNC_TS, 2, 1, second_ts),
    ]


@pytest.mark.parametrize("buckets", [3, 11])
def test_bucketed_table_is_not_shuffled_after_catalog_reset(
    spark, ledger, make_feed, spread_out, tmp_path, buckets
):
    folder = str(tmp_path / "it's 帳簿")
    BindingRegistry.store(ledger, folder, buckets)
    for catalog_table in spark.sql("SHOW TABLES LIKE 'binding_registry*'").collect():
        spark.sql(f"DROP TABLE {catalog_table.tableName}")
    registry = BindingRegistry.open(spark, folder)

    lines_df = spark.range(9000).selectExpr(
        f"{SHOP_BACKEND_ID}L backend_id", "IF(id > 1, '70', NULL) item"
    )
    resolved_df = registry.resolve(lines_df, "item", "item", "product_id")
    for df in (resolved_df, registry.usage(make_feed(make_item_record(1, 70)))):
        plan = physical_plan(df).splitlines()
        (scan_index,) = (i for i, line in enumerate(plan) if "Bucketed: true" in line)
        nodes_above = [
            line
            for line in plan[:scan_index]
            if "Filter" not in line and "Project" not in line
        ]
        assert (
            " Sort [" in nodes_above[-1]
        ), "an exchange would lie between the scan and the join's sort"
    assert sorted_rows(resolved_df.groupBy("product_id").count()) == [
        (None, 2),
        (1, 8998),
    ]


def test_order_lines_resolve_identically_from_registry_and_ledger(
    spark, data_folder, tmp_path
):
    ledger = Ledger.open(spark, data_folder)
    records = read_landed_records(spark, data_folder, "order")
    resolved_df = resolve_order_lines(
        ledger, records, BindingRegistry.store(ledger, str(tmp_path))
    )
    assert (
        sorted(rows(resolved_df))
        == sorted(rows(resolve_order_lines(ledger, records)))
        != []
    )
