"""Tests for incremental imports, caller-defined fields and refreshing bound parent records."""

from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.books import (
    FIRST_FETCH_TS,
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    make_supplier_record,
    table,
)
from tests.support import connect_duckdb, rows, sorted_rows
from tests.test_sync import LEDGER_SETUP_ROWS
from tillbook.plans.statements import expand_references
from tillbook.plans.sync import BATCH_BOUNDARIES, incremental_import
from tillbook.sync.parents import import_with_parents

SYNC_TS = datetime(2024, 6, 1)


@pytest.fixture
def ledger(make_ledger, tmp_path):
    binding_fields = {"backend_id": SHOP_BACKEND_ID, "sync_ts": SYNC_TS}
    products = table(
        "id code external_id", (2, "I60", "60"), (3, "I61", "61"), (4, "I62", "62")
    )
    suppliers = table("id external_id is_supplier", (2, "40", True), (3, "41", True))
    base_ledger = make_ledger(
        ledger_setup=LEDGER_SETUP_ROWS,
        partner=[{"id": 1}, *(row | binding_fields for row in suppliers)],
        product=[
            {"id": 1, "name": "Coupon"},
            *(row | binding_fields for row in products),
        ],
    )
    return base_ledger.branch(str(tmp_path / "ledger"))


RECORDS_SQL = """
SELECT
  (r.backend_id, r.entity, r.external_id) AS key, r.ingest_ts, r.id, r.reason, i.code, i.updated_ts,
  o.is_eligible, o.cancel_ts, [line.item_number FOR line IN o.lines] AS items
FROM @checked_records r
LEFT JOIN @sound_items i ON i.id = r.id
LEFT JOIN @sound_orders o ON o.id = r.id
ORDER BY r.ingest_ts, r.id
"""
BINDINGS_SQL = """
SELECT (b.backend_id, b.entity, b.external_id), ledger_id, p.sync_ts, s.is_cancelled
FROM @bound_keys b
LEFT JOIN product p ON p.id = ledger_id
LEFT JOIN trade_order s ON s.id = ledger_id
"""


class ReferenceImporter:
    """Sequential reference implementation that determines the import action for each key."""

    def __init__(self, connection) -> None:
        bindings = connection.sql(expand_references(BINDINGS_SQL)).fetchall()
        self.ids, self.synced, self.cancelled = (
            {row[0]: row[i] for row in bindings} for i in (1, 2, 3)
        )
        self.codes = dict(connection.sql("SELECT id, code FROM product").fetchall())

    def run(self, valid_records: dict[tuple, list[dict]]) -> dict[tuple, str]:
        id_by_code = {code: id for id, code in sorted(self.codes.items(), reverse=True)}
        existing_ids, actions = set(self.codes), {}
        latest_items = (
            records[-1] for key, records in valid_records.items() if key[1] == "item"
        )
        for item in sorted(
            latest_items, key=lambda item: (item["ingest_ts"], item["id"])
        ):
            key, code = item["key"], item["code"]
            timestamps = item["updated_ts"], self.synced.get(key)
            if all(timestamps) and timestamps[0] < timestamps[1]:
                actions[key] = "skipped"
                continue
            actions[key], new_id = "updated", max(self.codes) + 1
            if key not in self.ids:
                self.ids[key] = (
                    new_id if code is None else id_by_code.setdefault(code, new_id)
                )
                actions[key] = "adopted" if self.ids[key] in existing_ids else "created"
            self.codes[self.ids[key]], self.synced[key] = code, item["ingest_ts"]
        for key in valid_records.keys() - actions.keys():
            actions[key] = (
                self.order(key, valid_records[key])
                if key[1] == "order"
                else self.supplier(key)
            )
        return actions

    def supplier(self, key: tuple) -> str:
        was_bound, self.ids[key] = key in self.ids, 0
        return "updated" if was_bound else "created"

    def order(self, key: tuple, records: list[dict]) -> str:
        eligible = [record for record in records if record["is_eligible"]]
        has_cancellation = any(record["cancel_ts"] for record in eligible)
        if not eligible:
            return "ineligible"
        if key in self.ids and (self.cancelled[key] or not has_cancellation):
            return "skipped"
        item_keys = {(key[0], "item", id) for id in eligible[0]["items"]}
        if key not in self.ids and item_keys - self.ids.keys():
            return "rejected"
        was_bound, self.ids[key], self.cancelled[key] = (
            key in self.ids,
            0,
            has_cancellation,
        )
        return "cancelled" if was_bound else "imported"


def test_incremental_import_in_three_batches_matches_reference(spark, data_folder):
    connection = connect_duckdb(data_folder)
    validated = connection.sql(expand_references(RECORDS_SQL))
    batches = [defaultdict(list) for _ in range(3)]
    reference = ReferenceImporter(connection)
    for record in (dict(zip(validated.columns, row)) for row in validated.fetchall()):
        batches[bisect_right(BATCH_BOUNDARIES, record["ingest_ts"])][
            record["key"]
        ].append(record)

    expected, pending_retry = [], {}
    for run_no, batch in enumerate(batches, 1):
        keys = {*batch, *pending_retry}
        valid_records = {
            key: pending_retry.get(key, []) + [r for r in batch[key] if not r["reason"]]
            for key in keys
        }
        actions = reference.run(
            {key: records for key, records in valid_records.items() if records}
        )
        pending_retry = {
            key: valid_records[key]
            for key, action in actions.items()
            if action == "rejected"
        }
        expected += [
            (run_no, *key, actions.get(key, "rejected"), len(batch[key]))
            for key in keys
        ]
    assert sorted_rows(incremental_import(spark, data_folder)) == sorted(expected)


@pytest.mark.parametrize("refresh", [False, True])
def test_bound_parents_are_refreshed_only_when_requested(ledger, make_feed, refresh):
    feed = make_feed(
        make_order_record(1, 1, *({"ITEM_ID": id} for id in (60, 60, 61, 62, 70))),
        make_order_record(2, 2, *({"ITEM_ID": id} for id in (60, 71, 0))),
        make_item_record(3, 60, TORIHIKISAKI_ID=40),
        make_item_record(4, 61, TORIHIKISAKI_ID=41, UPDATE_DATE="2024-01-01 00:00:00"),
        *(make_item_record(5, 70, TORIHIKISAKI_ID=50), make_item_record(6, 99)),
        *(make_supplier_record(7, 40), make_supplier_record(8, 41)),
    )
    ledger, parents_df = import_with_parents(ledger, feed, refresh).publish()

    def get_ingest_ts(response_id: int) -> datetime:
        return FIRST_FETCH_TS + timedelta(minutes=response_id)

    expected_unbound = [
        ("50", None, "unavailable", None, 1, None),
        ("70", 5, "created", None, 1, get_ingest_ts(5)),
        ("71", None, "unavailable", None, 1, None),
    ]
    expected_bound = [
        ("40", 7, "updated", 2, 1, get_ingest_ts(7)),
        ("60", 3, "updated", 2, 2, get_ingest_ts(3)),
        ("61", 4, "skipped", 3, 1, SYNC_TS),
        ("62", None, "unavailable", 4, 1, SYNC_TS),
    ]
    assert sorted_rows(parents_df.drop("backend_id", "entity")) == sorted(
        expected_unbound + expected_bound * refresh
    )
    assert rows(ledger.sales, "name") == [("W1",)]
    assert rows(ledger["quarantine"], "response_id reason") == [(2, "unknown_item")]
    assert ledger["product"].where("name = 'Lamp'").count() == 1 + refresh
    assert ledger["unrepaired_key"].count() == 2 + refresh
