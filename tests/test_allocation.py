"""Tests for payment allocation against a sequential reference implementation."""

import random
from datetime import date

from tests.books import write_dump
from tests.support import connect_duckdb, sorted_rows
from tillbook import Ledger
from tillbook.finance.allocation import allocate_payments
from tillbook.plans.finance import payment_allocation

ORDERED_LINKS_SQL = """
    SELECT p.id, i.id, p.amount, i.amount_total
    FROM (SELECT DISTINCT * FROM invoice_payment)
    JOIN payment p ON p.id = payment_id AND p.state = 'posted' AND p.payment_type = 'inbound'
    JOIN invoice i ON i.id = invoice_id AND i.type = 'out_invoice' AND i.currency = p.currency
    WHERE i.state IN ('open', 'in_payment', 'paid') AND p.amount > 0 AND i.amount_total > 0
    ORDER BY p.payment_date, p.create_ts, p.id, i.date_invoice NULLS LAST, i.id
"""


def reference_allocations(dump_dir: str) -> list[tuple]:
    outstanding, unallocated, result = {}, {}, []
    for payment_id, invoice_id, amount, total in (
        connect_duckdb(dump_dir).sql(ORDERED_LINKS_SQL).fetchall()
    ):
        allocated = min(
            outstanding.setdefault(invoice_id, total),
            unallocated.setdefault(payment_id, amount),
        )
        outstanding[invoice_id] -= allocated
        unallocated[payment_id] -= allocated
        result.append(
            (
                payment_id,
                invoice_id,
                allocated,
                outstanding[invoice_id],
                unallocated[payment_id],
            )
        )
    return sorted(result)


def test_many_to_many_allocation_across_partitions_matches_reference(
    spark, spread_out, tmp_path
):
    """Cover a payment linked to 30 invoices, an invoice with 20 payments, and small components."""
    rng = random.Random(5)
    links = {(invoice_id, 10) for invoice_id in range(30)} | {
        (3, payment_id) for payment_id in range(20)
    }
    links |= {(invoice_id, invoice_id // 2 + 10) for invoice_id in range(40, 50)} | {
        (999, 1),
        (1, 999),
    }
    dump_dir = write_dump(
        tmp_path,
        invoice=[
            {
                "id": id,
                "amount_total": 700 if id == 3 else rng.choice([0, 10.01, 40, 40, 90]),
                "date_invoice": rng.choice([None, date(2024, 1, 1), date(2024, 1, 2)]),
            }
            for id in range(50)
        ],
        payment=[
            {
                "id": id,
                "amount": 900 if id == 10 else rng.choice([25.5, 60, 60]),
                "payment_date": date(2024, 2, rng.randint(1, 3)),
                "currency": "USD" if id == 2 else "JPY",
            }
            for id in range(35)
        ],
        invoice_payment=[{"invoice_id": i, "payment_id": p} for i, p in links],
    )
    assert sorted_rows(
        allocate_payments(Ledger.open(spark, dump_dir))
    ) == reference_allocations(dump_dir)


def test_overpayment_propagates_through_long_chain(spark, spread_out, tmp_path):
    ids = range(2000)
    dump_dir = write_dump(
        tmp_path,
        invoice=[{"id": id, "amount_total": 100} for id in ids],
        payment=[{"id": id, "amount": 100 if id else 130} for id in ids],
        invoice_payment=[
            {"payment_id": id, "invoice_id": id + offset}
            for id in ids
            for offset in (0, 1)
        ],
    )
    assert sorted_rows(
        allocate_payments(Ledger.open(spark, dump_dir))
    ) == reference_allocations(dump_dir)


def test_sample_ledger_allocation_matches_reference(spark, data_folder):
    assert sorted_rows(payment_allocation(spark, data_folder)) == reference_allocations(
        data_folder
    )
