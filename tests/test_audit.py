"""Tests for audits that plain SQL cannot express, and edge cases for the other audits."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.books import table, write_dump
from tests.support import connect_duckdb, physical_plan, rows, sorted_rows
from tillbook.audit.families import trace_refund_chains
from tillbook.audit.invoices import draw_audit_sample, find_numbering_gaps
from tillbook.audit.links import check_referential_integrity
from tillbook.audit.payments import find_duplicate_payments
from tillbook.plans.audit import document_families, origin_link_audit


@pytest.fixture(scope="module", params=["odd rows", "sample data"])
def folder(request, tmp_path_factory):
    if request.param == "sample data":
        return request.getfixturevalue("data_folder")
    names = ["SO1", "SO1", "SO2", " so2", "ガ3", "ß", "", "SO4"]
    origins = [
        "SO1",
        "SO2",
        "ｓｏ２　",
        "so1, SO2 ,so1,,",
        "ｶﾞ３",
        "SS",
        " ",
        "SO2，SO4",
        "",
        None,
    ]
    return write_dump(
        tmp_path_factory.mktemp("dump"),
        trade_order=[{"id": id, "name": name} for id, name in enumerate(names)]
        + [{"id": 2**63 - 1, "kind": "purchase", "name": "SO2", "origin": "SO1"}],
        order_line=table("id order_id", (1, 1), (2, 7), (3, 404)),
        invoice=[
            {
                "id": id,
                "origin": origin,
                "refund_invoice_id": {2: 3, 3: 2, 4: 404, 5: 404}.get(id),
            }
            for id, origin in enumerate(origins)
        ],
        invoice_line=table(
            "id invoice_id sale_line_id",
            (1, 3, 1),
            (2, 404, 1),
            (3, 404, 2),
            (4, 6, 3),
            (5, 7, 3),
        ),
    )


def test_origin_link_audit_matches_brute_force(spark, folder):
    def normalize_name(text: str) -> str:
        uppercase_map = str.maketrans(ascii_lowercase, ascii_uppercase)
        return unicodedata.normalize("NFKC", text).translate(uppercase_map).strip(" ")

    connection = connect_duckdb(folder)
    sales = connection.sql(
        "SELECT id, name FROM trade_order WHERE kind = 'sale'"
    ).fetchall()
    normalized_sales = [(id, normalize_name(name)) for id, name in sales]
    documents = connection.sql(
        """SELECT 'invoice', id, origin FROM invoice WHERE type = 'out_invoice' AND origin <> ''
           UNION ALL
           SELECT kind, id, origin FROM trade_order WHERE kind = 'purchase' AND origin <> ''"""
    )
    expected = []
    for kind, document_id, origin in documents.fetchall():
        exact_matches = [id for id, name in sales if name == origin]
        if len(exact_matches) != 1:
            origin_names = set(map(normalize_name, origin.split(","))) - {""}
            matches = exact_matches or [
                id for id, name in normalized_sales if name in origin_names
            ]
            finding = (
                "ambiguous" if exact_matches else "repairable" if matches else "unknown"
            )
            expected.append(
                (kind, document_id, finding, len(matches), min(matches, default=None))
            )
    assert sorted_rows(origin_link_audit(spark, folder)) == sorted(expected)


def test_document_families_match_reference_connected_components(spark, folder):
    connection = connect_duckdb(folder)
    documents = connection.sql(
        "SELECT 'order', id FROM trade_order UNION SELECT 'invoice', id FROM invoice"
    )
    components = {document: {document} for document in documents.fetchall()}
    edges = connection.sql(
        """SELECT 'order', p.id, 'order', s.id FROM trade_order p JOIN trade_order s
             ON p.kind = 'purchase' AND s.kind = 'sale' AND s.name = p.origin
           UNION SELECT 'invoice', invoice_id, 'order', order_id FROM order_line JOIN (
             SELECT invoice_id, unnest([sale_line_id, purchase_line_id]) AS id FROM invoice_line
           ) USING (id)
           UNION SELECT 'invoice', id, 'invoice', refund_invoice_id FROM invoice"""
    )
    for edge in edges.fetchall():
        if edge[:2] in components and edge[2:] in components:
            smaller, larger = sorted(
                (components[edge[:2]], components[edge[2:]]), key=len
            )
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)

    def get_min_id(members: set, kind: str) -> int | None:
        return min(
            (id for member_kind, id in members if member_kind == kind), default=None
        )

    assert sorted_rows(document_families(spark, folder)) == [
        (
            *document,
            get_min_id(members, "order"),
            get_min_id(members, "invoice"),
            len(members),
        )
        for document, members in sorted(components.items())
    ]


def test_refund_chains_are_netted_and_cycles_have_no_root(make_ledger):
    invoices = table(
        "id refund_invoice_id type state amount_total",
        (1, 404, "out_invoice", "paid", 100),
        (2, 1, "out_refund", "open", 30),
        (3, 2, "out_invoice", "draft", 7),
        (4, 4, "out_invoice", "open", 1),
        (5, 4, "out_refund", "open", 1),
    )
    assert sorted_rows(trace_refund_chains(make_ledger(invoice=invoices))) == [
        *((id, 1, id - 1, 3, 70) for id in (1, 2, 3)),
        *((id, None, None, None, None) for id in (4, 5)),
    ]


def test_numbering_gaps_parse_only_ascii_serials_as_integers(make_ledger, spread_out):
    ignored = [f"A/{'1' * 19}", "A/３", "A/4\n", None]
    numbers = ["A/1", "A/001", "A/2", f"A/{'9' * 18}", "/1", "/3", *ignored]
    ledger = make_ledger(
        invoice=[{"id": id, "number": n} for id, n in enumerate(numbers)]
    )
    assert sorted_rows(find_numbering_gaps(ledger)) == [
        ("", 2, 2, "gap", 0),
        ("A", 1, 1, "repeat", 2),
        ("A", 3, 10**18 - 2, "gap", 0),
    ]


def test_duplicate_payments_are_grouped_by_date_gap_and_invoice_set(
    make_ledger, spread_out
):
    days = [1, 4, 7, 11, 11, 11, 12, 12]
    ledger = make_ledger(
        payment=[
            {"id": id, "payment_date": f"2024-01-{day:02}"}
            for id, day in enumerate(days)
        ],
        invoice_payment=table(
            "payment_id invoice_id", (5, 1), (5, 2), (6, 1), (7, 2), (7, 1), (7, 1)
        ),
    )
    actual = sorted_rows(
        find_duplicate_payments(ledger), "payment_id original_id days_after"
    )
    assert actual == [(1, 0, 3), (2, 0, 6), (4, 3, 0), (7, 5, 1)]


def test_audit_sample_is_complete_weighted_unbiased_and_deterministic(make_ledger):
    invoices = [
        *({"id": id} for id in range(2000)),
        *({"id": id, "type": "in_invoice"} for id in range(2000, 2007)),
        {"id": 3000, "amount_total": 10_000, "currency": "USD", "exchange_rate": 100},
        {"id": 3001, "amount_total": 1_000_000, "currency": "USD", "exchange_rate": 0},
        {"id": 3002, "amount_total": 1_000_000, "state": "draft"},
    ]
    sample_df = draw_audit_sample(make_ledger(invoice=invoices))
    assert sorted_rows(sample_df.groupBy("type", "is_large", "weight").count()) == [
        ("in_invoice", False, 1.0, 7),
        ("out_invoice", False, 40.0, 50),
        ("out_invoice", True, 1.0, 2),
    ]
    ((mean_id,),) = rows(sample_df.where("weight > 1").selectExpr("avg(invoice_id)"))
    assert abs(mean_id - 1000) < 300

    reordered_ledger = make_ledger(invoice=invoices[::-1])
    assert sorted_rows(draw_audit_sample(reordered_ledger)) == sorted_rows(sample_df)
    assert sorted_rows(draw_audit_sample(reordered_ledger, seed=1)) != sorted_rows(
        sample_df
    )


def test_referential_integrity_counts_per_foreign_key_without_join_or_sort(
    make_ledger, spread_out
):
    ledger = make_ledger(
        invoice=table("id refund_invoice_id", (1, None), (2, 1), (3, 9)),
        invoice_payment=table("invoice_id payment_id", (1, 5), (8, 5), (8, 4), (9, 4)),
    )
    audit_df = check_referential_integrity(ledger)
    assert "Join" not in physical_plan(audit_df) and "Sort" not in physical_plan(
        audit_df
    )
    assert sorted_rows(audit_df) == [
        ("invoice.partner_id", 3, 0, 0, None),
        ("invoice.refund_invoice_id", 3, 1, 1, 9),
        ("invoice_payment.invoice_id", 4, 0, 3, 8),
        ("invoice_payment.payment_id", 4, 0, 4, 4),
        ("ledger_setup.coupon_product_id", 1, 1, 0, None),
        ("ledger_setup.sale_partner_id", 1, 1, 0, None),
    ]
