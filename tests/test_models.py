"""Test model quality against baselines, absence of data leakage, and handling of sparse data."""

from datetime import date

import numpy as np
import pytest

from tests.books import table
from tests.support import rows, sorted_rows
from tillbook import Ledger
from tillbook.models.cancellation import assess_cancellation_risk
from tillbook.models.demand import forecast_demand
from tillbook.models.payment_delay import forecast_payment_delays
from tillbook.models.quality import QUALITY
from tillbook.models.segments import segment_stores
from tillbook.sources.snapshot import Snapshot

OCTOBER = date(2024, 10, 1)


@pytest.fixture(scope="module")
def sample(spark, data_folder):
    return Ledger.open(spark, data_folder)


def read_quality_metrics(spark, folder):
    return Snapshot.open(spark, str(folder)).read(QUALITY).first()


def test_cancellation_risk_auc_beats_payment_method_baseline(spark, sample, tmp_path):
    scored_df = assess_cancellation_risk(sample, OCTOBER, str(tmp_path))
    cancelled, risk = np.array(rows(scored_df, "is_cancelled risk")).T
    pairwise_diffs = np.subtract.outer(risk[cancelled == 1], risk[cancelled == 0])
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.model == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)
    assert metrics.model > metrics.baseline > 0.5


def test_cancellation_risk_has_no_label_leakage(make_ledger, tmp_path):
    history = [
        {
            "id": id,
            "journal_id": id % 2,
            "is_cancelled": id % 4 == 1,
            "date_order": "2024-05-01",
        }
        for id in range(40)
    ]

    def score_sales(training: list[dict], **outcome: object) -> list[tuple]:
        holdout = table("id journal_id", (100, 0), (101, 1), (102, None), (103, 404))
        holdout = [
            sale | outcome | {"date_order": "2024-09-30 15:00:00"} for sale in holdout
        ]
        ledger = make_ledger(
            trade_order=[sale | {"backend_id": 21} for sale in training + holdout]
        )
        return sorted_rows(
            assess_cancellation_risk(ledger, OCTOBER, str(tmp_path)), "sale_id risk"
        )

    scores = score_sales(history)
    assert scores == score_sales(history, is_cancelled=True, state="cancel")
    assert len(scores) == 4 and 0 <= scores[0][1] < scores[1][1] <= 1
    assert {risk for _, risk in score_sales(history[:1])} == {0.0}
    assert {risk for _, risk in score_sales([])} == {0.5}


def test_payment_delay_mae_beats_partner_baseline(spark, sample, tmp_path):
    predictions_df = forecast_payment_delays(sample, date(2024, 8, 1), str(tmp_path))
    actual, forecast = np.array(rows(predictions_df, "actual_days predicted_days")).T
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.model == pytest.approx(np.abs(actual - forecast).mean())
    assert metrics.model < metrics.baseline


def test_unseen_partner_falls_back_to_coarser_groups(make_ledger, tmp_path):
    invoices = table(
        "id partner_id mid date_invoice",
        (1, 1, None, "2024-09-01"),
        (2, 2, None, "2024-09-21"),
        (3, 1, None, "2024-10-01"),
        (4, 2, "m", "2024-10-01"),
        (5, 3, None, "2024-10-01"),
        (6, None, "m", "2024-10-09"),
    )
    ledger = make_ledger(
        invoice=invoices,
        payment=[{"id": 1, "payment_date": "2024-10-01"}],
        invoice_payment=[
            {"invoice_id": invoice["id"], "payment_id": 1} for invoice in invoices
        ],
    )
    predictions_df = forecast_payment_delays(ledger, OCTOBER, str(tmp_path))
    assert sorted_rows(predictions_df) == [
        (3, 0, 30),
        (4, 0, 10),
        (5, 0, 20),
        (6, -8, 20),
    ]


def test_demand_rmse_is_no_worse_than_recent_average_baseline(spark, sample, tmp_path):
    forecasts_df = forecast_demand(sample, date(2024, 12, 2), str(tmp_path))
    actual, forecast = np.array(
        rows(forecasts_df, "actual_qty forecast_qty"), dtype=float
    ).T
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.model == pytest.approx(np.sqrt(np.mean((actual - forecast) ** 2)))
    assert metrics.model <= metrics.baseline and forecast.min() >= 0


def test_demand_forecasts_use_history_only(make_ledger, tmp_path):
    ledger = make_ledger(
        trade_order=table(
            "id date_order", (1, "2024-09-30 14:59:59"), (2, "2024-09-30 15:00:00")
        ),
        order_line=table(
            "id order_id product_id quantity",
            (1, 1, 1, 55),
            (2, 2, 1, 900),
            (3, 2, 2, 5),
            (4, 1, 3, -3),
        ),
    )
    forecasts_df = forecast_demand(ledger, OCTOBER, str(tmp_path), weeks=2)
    assert sorted_rows(forecasts_df) == [
        (1, OCTOBER, 900, 2.0),
        (1, date(2024, 10, 8), 0, 2.0),
        (3, OCTOBER, 0, 0.0),
        (3, date(2024, 10, 8), 0, 0.0),
    ]


def test_segments_have_lower_inertia_than_shipment_quartiles(spark, sample, tmp_path):
    stores = np.array(sorted_rows(segment_stores(sample, str(tmp_path))))
    log_features = np.log1p(stores[:, 1:4])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_inertia(clusters: list[np.ndarray]) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    shipment_quartiles = np.array_split(
        points[np.argsort(stores[:, 1], kind="stable")], 4
    )
    assert set(stores[:, 4]) == {1, 2, 3, 4}
    segments = [points[stores[:, 4] == segment_id] for segment_id in (1, 2, 3, 4)]
    assert compute_inertia(segments) < compute_inertia(shipment_quartiles)
    centroids = np.array([segment.mean(axis=0) for segment in segments])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest + 1 == stores[:, 4]).all(), "one more pass moves no store"
    assert np.shape(Snapshot.open(spark, str(tmp_path)).notes["centres"]) == (4, 3)


@pytest.mark.parametrize(
    "shipments, segments",
    [([], 0), ([2], 1), ([3] * 9, 1), ([1] * 30 + [5, 20, 60], 4)],
)
def test_identical_stores_share_a_segment_and_segment_count_is_maximal(
    make_ledger, tmp_path, shipments, segments
):
    stores = [store for store, count in enumerate(shipments) for _ in range(count)]
    moves = [
        {"id": id, "partner_id": store, "sale_line_id": 1}
        for id, store in enumerate(stores)
    ]
    segmented_df = segment_stores(make_ledger(stock_move=moves), str(tmp_path))
    assignments = set(rows(segmented_df, "shipment_count segment"))
    assert len(assignments) == len({segment for _, segment in assignments}) == segments
