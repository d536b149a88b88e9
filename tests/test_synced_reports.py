"""Tests for a full backfill of the sample feed, validated with SQL on the published ledger."""

import pytest

from tests.support import connect_duckdb, sorted_rows
from tillbook.plans import sync
from tillbook.plans.close import working_ledger
from tillbook.plans.statements import load_statement
from tillbook.sources.tables import LEDGER_TABLES


@pytest.fixture(scope="module")
def synced(spark, data_folder):
    """Return the reports DataFrame and a DuckDB connection over the published ledger."""
    ledger = working_ledger(spark, data_folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sync, "working_ledger", lambda *_: ledger)
        reports_df = sync.synced_ledger_reports(spark, data_folder)

    conn = connect_duckdb(data_folder)
    conn.execute("CREATE TABLE old_order AS FROM trade_order")
    published = ledger.latest()
    for name in published.tables:
        conn.from_arrow(published[name].toArrow()).create_view(name, replace=True)
    return reports_df, conn


@pytest.mark.parametrize(
    "report, direction, line",
    [("delivery", "outgoing", "sale"), ("receipt", "incoming", "purchase")],
)
def test_reports_match_published_ledger(synced, report, direction, line):
    reports_df, conn = synced
    actual_df = reports_df.where(f"report = '{report}'").drop("report")
    expected = conn.sql(
        f"""WITH seeds AS (FROM ({load_statement("done_moves")}) WHERE direction = '{direction}'),
                 entries AS ({load_statement(f"{line}_line_entries")}),
                 options AS (SELECT true AS keep_unbilled, true AS any_store)
            SELECT {", ".join(actual_df.columns)} FROM ({load_statement(f"{report}_report_rows")})
            ORDER BY row_no"""
    )
    assert sorted_rows(actual_df) == expected.fetchall()
    assert not actual_df.where("invoice_number LIKE 'AUTO-CN/%'").isEmpty()


@pytest.mark.parametrize(
    "work", ["derive_purchases", "derive_returns", "derive_credit_notes"]
)
def test_sync_leaves_no_pending_derivations(synced, work):
    assert synced[1].sql(load_statement(work)).fetchall() == []


def test_new_cancelled_sales_net_to_zero_and_ids_stay_unique(synced):
    _, conn = synced
    balances = conn.sql(
        f"""SELECT DISTINCT balanced FROM ({load_statement("cancellation_balance_audit")})
            WHERE sale_id NOT IN (SELECT id FROM old_order)"""
    )
    assert balances.fetchall() == [(True,)]
    for name, table in LEDGER_TABLES.items():
        if "id" in table.columns:
            duplicate_ids = conn.sql(
                f"SELECT id FROM {name} GROUP BY id HAVING count(*) > 1"
            )
            assert duplicate_ids.fetchall() == []
