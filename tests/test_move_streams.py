"""Test streaming queries over stock moves against hand-calculated results."""

from datetime import date

import pytest

from tests.books import write_rows
from tests.support import sorted_rows
from tillbook.sources.tables import STOCK_MOVE
from tillbook.streaming.moves import match_returns, track_store_shipments
from tillbook.streaming.runner import read_file_stream


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes moves to a new landing file and streams all files so far."""
    landing_dir = tmp_path / "landing"

    def append_moves(*moves: dict):
        write_rows(STOCK_MOVE, list(moves), landing_dir / f"{moves[0]['id']}.parquet")
        return read_file_stream(spark, STOCK_MOVE, str(landing_dir))

    return append_moves


def make_shipment(id: int, scheduled_ts: str, quantity: int, **columns: object) -> dict:
    lines = [
        {"state": "done", "qty_done": quantity},
        {"state": "cancel", "qty_done": 100},
    ]
    return {
        "id": id,
        "sale_line_id": 1,
        "scheduled_ts": scheduled_ts,
        "move_lines": lines,
    } | columns


def make_return(id: int, scheduled_ts: str, quantity: int, **columns: object) -> dict:
    defaults = {"direction": "incoming", "picking_id": 9, "reverses_id": 1}
    return make_shipment(id, scheduled_ts, quantity, **defaults | columns)


def test_returns_match_shipments_within_thirty_days_in_any_arrival_order(
    land, tmp_path
):
    def ingest_and_match(*moves: dict) -> list[tuple]:
        matched_df = match_returns(land(*moves), str(tmp_path / "state"))
        return sorted_rows(
            matched_df, "return_move_id shipment_move_id shipped_qty returned_qty"
        )

    assert ingest_and_match(
        make_shipment(1, "2024-03-01", 5),
        make_return(10, "2024-03-01", 1),
        make_return(11, "2024-02-29 23:59:59", 1),
        make_return(12, "2024-03-20", 3, reverses_id=2),
    ) == [(10, 1, 5, 1)]
    assert ingest_and_match(
        make_shipment(2, "2024-03-05", 7, picking_id=2),
        make_return(13, "2024-03-31", 2),
        make_return(14, "2024-03-31 00:00:01", 1),
        make_return(15, "2024-03-02", 1, sale_line_id=2),
        make_return(16, "2024-03-02", 1, state="cancel"),
    ) == [(10, 1, 5, 1), (12, 2, 7, 3), (13, 1, 5, 2)]


def test_late_move_updates_all_seven_sliding_windows_covering_its_local_date(
    land, tmp_path
):
    state_dir = str(tmp_path / "state")
    # 15:00 UTC is midnight in Tokyo, so this ships on 12 March and the return below is on the 10th.
    track_store_shipments(land(make_shipment(1, "2024-03-11 15:00", 5)), state_dir)
    stream_df = land(
        make_return(2, "2024-03-10 14:59", 2),
        make_shipment(3, "2024-03-10", 9, partner_id=None),
        make_shipment(4, "2024-03-10", 9, sale_line_id=None),
        make_shipment(5, "2024-03-10", 9, direction="internal"),
    )
    windows_df = track_store_shipments(stream_df, state_dir)
    assert sorted_rows(
        windows_df, "window_start move_count shipped_qty returned_qty"
    ) == [
        *((date(2024, 3, day), 1, 0, 2) for day in (4, 5)),
        *((date(2024, 3, day), 2, 5, 2) for day in range(6, 11)),
        *((date(2024, 3, day), 1, 5, 0) for day in (11, 12)),
    ]
