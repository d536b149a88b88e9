"""End-to-end CLI tests, from an input dump to an exported report."""

import json

import pytest

from tests.books import SHOP_BACKEND_ID, make_order_record, write_dump, write_rows
from tests.support import rows
from tillbook.cli import main
from tillbook.reports.month_end import list_published_reports
from tillbook.sources.snapshot import Snapshot
from tillbook.sources.tables import FEED_RESPONSE
from tillbook.streaming.order_actions import ORDER_ACTION
from tillbook.streaming.overlap import EMITTED_RECORD


@pytest.fixture
def dump(tmp_path):
    return write_dump(
        tmp_path / "dump",
        invoice=[{"id": 1, "amount_total": 5000}],
        payment=[
            {"id": 1, "amount": 1200},
            {"id": 2, "amount": 1, "payment_date": "2023-01-01"},
        ],
        invoice_payment=[{"invoice_id": 1, "payment_id": id} for id in (1, 2)],
    )


def test_runs_plan_by_name(spark, dump, tmp_path):
    main(
        ["plan", "invoice_total_audit", "--data", dump, "--out", str(tmp_path / "out")]
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "invoice_id difference") == [
        (1, 5000)
    ]


def test_month_end_publishes_only_requested_month(spark, dump, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["month-end", "--ledger", dump, "--out", output_dir, "--months", "2024-01"])
    published = rows(
        list_published_reports(spark, output_dir), "report company month row_count"
    )
    assert published == [("payment", "JP01", "2024-01", 1)]


def test_reads_listings_from_shop_api_and_files(spark, tmp_path, monkeypatch, capsys):
    # The shop and its response page are synthetic.
    shops_path = tmp_path / "shops.json"
    output_dir = str(tmp_path / "out")
    page = '[{"ITEM_ID": 7}]'
    shops_path.write_text(
        json.dumps({SHOP_BACKEND_ID: {"url": "https://shop.example{path}"}})
    )
    monkeypatch.setattr(
        "tillbook.cli.HttpFetch", lambda shops: lambda *request: (200, page)
    )
    main(
        [
            "listings",
            "--shops",
            str(shops_path),
            "--out",
            output_dir,
            "--where",
            "entity = 'item'",
        ]
    )
    assert rows(spark.read.parquet(output_dir), "page external_id") == [(1, "7")]

    (tmp_path / "pages" / "item").mkdir(parents=True)
    (tmp_path / "pages" / "item" / f"{SHOP_BACKEND_ID}_1_1_0_1.json").write_text(page)
    main(
        ["intake", "--pages", str(tmp_path / "pages"), "--out", str(tmp_path / "taken")]
    )
    assert "used|1|" in capsys.readouterr().out.replace(" ", "")


def test_feed_commands_resolve_bindings_log_actions_and_deduplicate(
    spark, dump, tmp_path, capsys
):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    write_rows(
        FEED_RESPONSE,
        [make_order_record(1, 5), make_order_record(2, 5)],
        f"{feed_dir}/0.parquet",
    )
    main(
        [
            "bindings",
            "--ledger",
            dump,
            "--feed",
            feed_dir,
            "--out",
            str(tmp_path / "bindings"),
        ]
    )
    assert "|1|0|0|" in capsys.readouterr().out.replace(" ", "")

    main(["order-actions", "--ledger", dump, "--feed", feed_dir, "--out", output_dir])
    main(["drop-overlap", "--feed", feed_dir, "--out", output_dir, "--hours", "1.5"])
    snapshot = Snapshot.open(spark, output_dir)
    assert dict(rows(snapshot.read(ORDER_ACTION), "response_id action")) == {
        1: "import",
        2: "skip",
    }
    assert snapshot.read(EMITTED_RECORD).count() == 1
