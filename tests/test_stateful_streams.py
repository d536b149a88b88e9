"""Tests for the order state machine (against a Python reference) and watermark deduplication."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.books import (
    FIRST_FETCH_TS,
    SHOP_BACKEND_ID,
    make_item_record,
    make_order_record,
    table,
    write_rows,
)
from tests.support import connect_duckdb, rows, sorted_rows
from tillbook.plans.statements import load_statement
from tillbook.plans.streaming import overlap_dedup_stream
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import FEED_RESPONSE
from tillbook.streaming import runner
from tillbook.streaming.order_actions import log_order_actions
from tillbook.streaming.overlap import (
    LATE_RECORD,
    STATE_METRICS,
    EMITTED_RECORD,
    deduplicate_within_watermark,
)
from tillbook.streaming.runner import read_file_stream

CANCEL_TS = datetime(2025, 1, 20)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes responses to a new landing file and streams the folder."""
    landing_path = tmp_path / "landing"

    def land_responses(*responses: dict):
        write_rows(
            FEED_RESPONSE,
            list(responses),
            landing_path / f"{len(list(landing_path.glob('*')))}.parquet",
        )
        return read_file_stream(spark, FEED_RESPONSE, str(landing_path))

    return land_responses


def interrupt_first_batch(job, after_publishing: bool) -> None:
    """Run ``job`` and inject a failure just before or after its first batch is published."""

    def inject_failure(snapshot, original_publish=Snapshot.publish):
        if after_publishing:
            original_publish(snapshot)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Snapshot, "publish", inject_failure)
        job()


def reference_actions(records: list[dict], states: dict[str, str]) -> list[tuple]:
    action_log = []
    for record in records:
        key = record["external_id"]
        body = json.loads(record["body"])
        state = states.get(key, "unknown")
        cancel_ts = CANCEL_TS if "CANCEL_DATE" in body else None
        if not body["SEND_DATE"]:
            action = "ignore"
        elif state == "unknown":
            action = "import"
            state = "cancelled" if cancel_ts else "live"
        elif state == "live" and cancel_ts:
            action, state = "cancel", "cancelled"
        else:
            action = "skip"
        states[key] = state
        state_changed = action in ("import", "cancel")
        action_log.append(
            (
                record["id"],
                SHOP_BACKEND_ID,
                key,
                action,
                state,
                cancel_ts if state_changed else None,
            )
        )
    return sorted(action_log)


def test_orders_are_imported_and_cancelled_exactly_once_across_restarts(
    make_ledger, land, tmp_path
):
    rng, records = random.Random(5), []
    for id in range(1, 301):
        fields = {"CANCEL_DATE": "2025-01-20 09:00:00"} if rng.random() < 0.2 else {}
        fields |= {"SEND_DATE": None} if rng.random() < 0.3 else {}
        records.append(
            make_order_record(id, rng.randrange(60) if id % 3 else 7, **fields)
        )
    sales = [
        (1, SHOP_BACKEND_ID, "1", False),
        (2, SHOP_BACKEND_ID, "2", True),
        (3, SHOP_BACKEND_ID, "1", True),
    ]
    ledger = make_ledger(
        trade_order=table("id backend_id external_id is_cancelled", *sales)
    )
    late_record = make_order_record(0, 7)
    invalid_record = make_order_record(999, 8, order_details=None)

    def run_stream(*responses: dict):
        shuffled = rng.sample(responses, len(responses))
        return log_order_actions(land(*shuffled), ledger, str(tmp_path / "log"))

    interrupt_first_batch(
        lambda: run_stream(*records[:100], *records[:9], invalid_record),
        after_publishing=True,
    )
    interrupt_first_batch(lambda: run_stream(*records[90:200]), after_publishing=False)
    actions_df = run_stream(*records[200:], *records[:150], late_record)

    expected = reference_actions(
        [*records[:200], late_record, *records[200:]], {"1": "live", "2": "cancelled"}
    )
    assert sorted_rows(actions_df) == expected
    assert {row[3] for row in expected} == {"ignore", "import", "cancel", "skip"}


@pytest.fixture
def queries(monkeypatch):
    """Capture the streaming queries run during the test."""
    captured_queries = []
    original_await = runner._await_batches

    def capture_query_and_await(query, finished):
        captured_queries.append(query)
        original_await(query, finished)

    monkeypatch.setattr(runner, "_await_batches", capture_query_and_await)
    return captured_queries


def test_order_state_store_disables_rocksdb_preallocation(
    make_ledger, land, tmp_path, queries
):
    log_order_actions(
        land(make_order_record(1, 7)), make_ledger(), str(tmp_path / "log")
    )
    stream_conf = queries[0]._jsq.streamingQuery().sparkSessionForStream().conf()
    assert (
        stream_conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate")
        == "false"
    )


def test_order_stream_parses_json_once_and_updates_state_in_jvm(
    make_ledger, land, tmp_path, queries
):
    log_order_actions(
        land(make_order_record(1, 7)), make_ledger(), str(tmp_path / "log")
    )
    plan = queries[0]._jsq.explainInternal(False)
    assert plan.count("inline(array(from_json(") == 1 and "Pandas" not in plan


def test_each_run_scans_new_orders_once(make_ledger, land, tmp_path, queries):
    ledger = make_ledger(
        trade_order=table("id backend_id external_id", (1, SHOP_BACKEND_ID, "1"))
    )
    for ids in ((1, 2, 3), (4, 5)):
        stream_df = land(*(make_order_record(id, id % 2) for id in ids))
        log_order_actions(stream_df, ledger, str(tmp_path / "log"))
    assert [query.lastProgress.numInputRows for query in queries] == [3, 2]
    plans = [query._jsq.explainInternal(False) for query in queries]
    assert [plan.count("ReusedExchange") for plan in plans] == [2, 2]


def test_handles_malformed_records_and_ledger_changes_between_runs(
    make_ledger, land, tmp_path
):
    cancel_fields = {"CANCEL_DATE": "2025-01-20 09:00:00"}
    folder = str(tmp_path / "log")
    # Deliberately malformed: null backend_id, external_id, body and ingest_ts, then a reused id.
    first_batch = [
        make_order_record(1, 1),
        make_order_record(2, 2, SEND_DATE=None),
        make_order_record(3, 3) | {"backend_id": None},
        make_order_record(4, 4) | {"external_id": None},
        make_order_record(5, 5) | {"body": None},
        make_order_record(6, 6) | {"ingest_ts": None},
        make_order_record(7, 6),
    ]
    second_batch = [
        make_order_record(8, 1, **cancel_fields),
        make_order_record(9, 2),
        make_order_record(7, 6, **cancel_fields),
    ]
    sales = [(1, SHOP_BACKEND_ID, "1", True), (2, SHOP_BACKEND_ID, "2", None)]

    assert rows(log_order_actions(land(), make_ledger(), folder)) == []
    log_order_actions(land(*first_batch), make_ledger(), folder)
    updated_ledger = make_ledger(
        trade_order=table("id backend_id external_id is_cancelled", *sales)
    )
    actions_df = log_order_actions(
        land(*second_batch, make_order_record(10, 6)), updated_ledger, folder
    )
    assert sorted_rows(actions_df, "response_id action state") == [
        (1, "import", "live"),
        (2, "ignore", "unknown"),
        (6, "skip", "unknown"),
        (7, "import", "live"),
        (8, "cancel", "cancelled"),
        (9, "skip", "live"),
        (10, "skip", "cancelled"),
    ]


def test_dedup_evicts_expired_state_without_losing_records(land, tmp_path):
    folder = str(tmp_path / "out")
    watermark_delay = timedelta(hours=10)

    def make_record(id: int, item_id: int, hour: int) -> dict:
        overrides = {"ingest_ts": FIRST_FETCH_TS + timedelta(hours=hour)}
        return (
            make_item_record(id, item_id, UPDATE_DATE="1999-01-01 00:00:00") | overrides
        )

    first_batch = [
        make_record(1, 1, 0),
        make_record(1, 1, 0),
        make_record(2, 2, 1),
        make_record(3, 3, 2),
    ]
    interrupt_first_batch(
        lambda: deduplicate_within_watermark(
            land(*first_batch), folder, watermark_delay
        ),
        after_publishing=True,
    )
    deduplicate_within_watermark(
        land(make_record(4, 1, 9), make_record(5, 4, 50)), folder, watermark_delay
    )
    snapshot = deduplicate_within_watermark(
        land(
            make_record(1, 1, 0),
            make_record(6, 1, 51),
            make_record(7, 4, 52),
            make_record(8, 5, 3),
        ),
        folder,
        watermark_delay,
    )

    emitted = sorted_rows(snapshot.read(EMITTED_RECORD), "id body")
    assert [id for id, _ in emitted] == [1, 2, 3, 5, 6] and emitted[0][
        1
    ] == first_batch[0]["body"]
    assert rows(snapshot.read(LATE_RECORD), "id") == [(8,)]
    state_sizes, evicted_counts = zip(
        *(row[1:] for row in sorted_rows(snapshot.read(STATE_METRICS)))
    )
    assert (max(state_sizes), state_sizes[-1], sum(evicted_counts)) == (4, 2, 3)


def test_dedup_emits_every_sample_record_with_duplicates_at_least_48_hours_apart(
    spark, data_folder
):
    columns = "backend_id entity external_id body_sha256 ingest_ts response_id"
    emitted = sorted(rows(overlap_dedup_stream(spark, data_folder), columns))
    expected_keys = (
        connect_duckdb(data_folder)
        .sql(load_statement("replay_dedup_stream"))
        .fetchall()
    )
    assert {row[:4] for row in emitted} == set(expected_keys)
    assert len({row[5] for row in emitted}) == len(emitted)
    for _, duplicates in groupby(emitted, key=lambda row: row[:4]):
        assert all(b[4] - a[4] >= timedelta(hours=48) for a, b in pairwise(duplicates))
