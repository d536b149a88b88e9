"""Tests that streaming results match batch results despite reordering, restarts and replays."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.books import (
    make_item_record,
    make_order_record,
    make_response,
    write_dump,
    write_rows,
)
from tests.support import sorted_rows
from tillbook import Ledger
from tillbook.session import get_shared_folder
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import FEED_RESPONSE, PAYMENT, QUARANTINE, STOCK_MOVE
from tillbook.streaming import backlog, feed
from tillbook.streaming.runner import (
    ROCKSDB_STATE_CONF,
    read_file_stream,
    replay_as_stream,
)
from tillbook.sync.outcome import Outcome

CANCEL_FIELDS = {"CANCEL_DATE": "2025-01-20 09:00:00"}
LANDED_ROWS = {
    FEED_RESPONSE: [
        *(
            make_item_record(id, id % 3, TEIKA=None if id > 6 else id // 4)
            for id in range(9)
        ),
        make_item_record(70, 1, TEIKA="made-up wrong type"),
        *(
            make_order_record(80, 1, {"QUANTITY": 2}),
            make_order_record(81, 1, **CANCEL_FIELDS),
            make_order_record(82, 1),
        ),
        *(
            make_order_record(83, 2, **CANCEL_FIELDS),
            make_order_record(84, 2, {"QUANTITY": 5}),
        ),
        *(
            make_order_record(85, 3, FREE_ITEM1="", **CANCEL_FIELDS),
            make_order_record(86, 3, {}),
        ),
        make_order_record(87, 4, SEND_DATE=None),
        make_response(200, "item", None, page=1, http_status=503),
        make_response(
            75, "item", [{"ITEM_ID": 2}, {"ITEM_ID": 9}, {"ITEM_ID": 9}], page=1
        ),
        *(
            make_order_record(88, 5, {"ITEM_ID": 7}, {"ITEM_ID": 8}),
            make_order_record(89, 5, {"ITEM_ID": 6}),
        ),
        *(
            make_item_record(90, 7, ITEM_NAME=None),
            make_item_record(91, 7, TORIHIKISAKI_ID=3),
        ),
        make_response(201, "banner", "灯", external_id="1"),
    ]
    * 3,
    PAYMENT: [
        {
            "id": id,
            "amount": id,
            "payment_type": "outbound" if id % 4 == 0 else "inbound",
        }
        | ({"currency": "USD"} if id == 5 else {"state": "draft"} if id == 6 else {})
        for id in range(1, 13)
    ],
    STOCK_MOVE: [
        {"id": line * 10 + step, "sale_line_id": line, "partner_id": line % 2}
        | {"scheduled_ts": datetime(2024, 3, 9, 15) + timedelta(hours=hours)}
        | ({"direction": "incoming", "picking_id": 2, "reverses_id": 1} if step else {})
        for line in range(4)
        for step, hours in enumerate([0, 0, -1, 720, 721])
    ],
}

# Selected columns and expected final rows for each stream, computed by hand from LANDED_ROWS.
EXPECTED_RESULTS = {
    "replay_dedup_stream": (
        "entity external_id",
        [
            *(("item", id) for id in "00111122277"),
            *(("order", id) for id in "1112233455"),
        ],
    ),
    "item_upsert_stream": (
        "external_id response_id list_price",
        [("0", 6, 1), ("1", 7, None), ("2", 8, None), ("7", 91, None)],
    ),
    "order_lifecycle_stream": (
        "external_id status quantity",
        [("1", "cancelled", 2), ("2", "born_cancelled", 0), ("3", "live", 0)]
        + [("4", "waiting", None), ("5", "live", 0)],
    ),
    "feed_health_stream": (
        "entity response_count page_count record_count http_errors unsound_records",
        [("banner", 1, 0, 0, 0, 0), ("item", 1, 1, 0, 1, 0), ("item", 4, 1, 3, 0, 2)]
        + [("item", 9, 0, 9, 0, 0), ("order", 10, 0, 10, 0, 0)],
    ),
    "fetch_backlog_stream": (
        "entity external_id needed_by failed_attempts times_listed",
        [("item", "1", 0, 1, 0), ("item", "2", 0, 0, 1), ("item", "8", 1, 0, 0)]
        + [("item", "9", 0, 0, 2), ("supplier", "3", 1, 0, 0)],
    ),
    # Orders 1, 3 and 5 have a line without a known item, and order 4 was never shipped.
    "storefront_sync_stream": (
        "entity external_id is_cancelled",
        [("item", id, False) for id in "0127"] + [("order", "2", True)],
    ),
    "invoice_residual_stream": ("invoice_id residual", [(0, 100), (1, -114), (2, 90)]),
}


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    return write_dump(
        tmp_path_factory.mktemp("dump"),
        invoice=[
            {"id": id, "type": invoice_type, "amount_total": 100}
            for id, invoice_type in enumerate(
                ["out_invoice", "out_refund", "out_invoice", "in_invoice"]
            )
        ],
        invoice_payment=[
            {"invoice_id": invoice_id, "payment_id": id}
            for id in range(13)
            for invoice_id in {id % 3, 3}
        ],
        **{table.name: rows for table, rows in LANDED_ROWS.items()},
    )


def test_invalid_items_are_quarantined_once_and_session_conf_is_restored(
    spark, tmp_path
):
    landing_path = str(tmp_path / "landing")
    output_path = str(tmp_path / "out")
    for file_index in range(2):
        write_rows(
            FEED_RESPONSE,
            LANDED_ROWS[FEED_RESPONSE],
            Path(landing_path, f"{file_index}.parquet"),
        )
    feed.upsert_items(
        replay_as_stream(spark, FEED_RESPONSE, landing_path, batches=2), output_path
    )

    snapshot = Snapshot.open(spark, output_path)
    assert snapshot.version == 2
    quarantined = sorted_rows(snapshot.read(QUARANTINE), "response_id reason")
    assert quarantined == [(70, "wrong_type"), (90, "missing_field")]
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_CONF)
    assert list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("batches/*/1/rows-*")
    )


def test_single_file_batch_is_parsed_with_default_parallelism(
    spark, dump, tmp_path, monkeypatch
):
    partition_counts = []

    def capture_partition_count(ledger, batch_df, run_time):
        partition_counts.append(
            feed.validate_records(batch_df, "order").rdd.getNumPartitions()
        )
        return Outcome(ledger, batch_df)

    monkeypatch.setattr(feed, "sync_feed", capture_partition_count)
    write_rows(
        FEED_RESPONSE, LANDED_ROWS[FEED_RESPONSE], tmp_path / "landing" / "0.parquet"
    )
    stream_df = read_file_stream(spark, FEED_RESPONSE, str(tmp_path / "landing"))
    ledger = Ledger.open(spark, dump).branch(str(tmp_path / "ledger"))
    feed.sync_stream(stream_df, ledger, datetime(2025, 2, 1))
    assert partition_counts == [spark.sparkContext.defaultParallelism]
