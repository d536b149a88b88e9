"""Test stock valuation against a sequential reference, and estimates against exact counts."""

import random

import numpy as np

from tests.support import connect_duckdb, rows, sorted_rows
from tillbook.inventory.levels import compute_moving_average_cost
from tillbook.inventory.sketches import (
    find_frequent_products,
    build_monthly_reach_sketches,
    estimate_reach,
)
from tillbook.plans.finance import approx_payment_delay_quantiles
from tillbook.plans.statements import load_statement


def test_moving_average_cost_matches_sequential_reference_with_skew(
    make_ledger, spread_out
):
    rng = random.Random(6)
    prices = {1: 100.0, 2: 37.5, 3: 980.0}
    moves, expected, state_by_product = [], [], {}
    for id in range(900):
        product = rng.choice([1, 1, 1, 2, 3])
        quantity = rng.randint(1, 9)
        is_incoming = rng.random() < 0.55
        line_id = rng.choice([1, 2, 3, 4, 404, None])
        moves.append(
            {"id": id, "product_id": product, "purchase_line_id": line_id}
            | {"direction": "incoming" if is_incoming else "outgoing"}
            | {"move_lines": [{"state": "done", "qty_done": quantity}]}
        )
        stock, avg_cost = state_by_product.get(product, (0, np.nan))
        if is_incoming and line_id in prices:
            valued_qty = 0 if stock <= 0 or np.isnan(avg_cost) else stock
            avg_cost = (
                valued_qty * np.nan_to_num(avg_cost) + quantity * prices[line_id]
            ) / (valued_qty + quantity)
        state_by_product[product] = (
            stock + (quantity if is_incoming else -quantity),
            avg_cost,
        )
        expected.append((id, *state_by_product[product]))

    ledger = make_ledger(
        stock_move=rng.sample(moves, len(moves)),
        trade_order=[{"id": 1}, {"id": 2, "currency": "USD"}],
        order_line=[{"id": id, "price_unit": price} for id, price in prices.items()]
        + [{"id": 4, "order_id": 2}],
    )
    actual = sorted_rows(
        compute_moving_average_cost(ledger), "move_id stock_after average_cost"
    )
    np.testing.assert_allclose(np.array(actual, dtype=float), expected, rtol=1e-12)


def test_monthly_sketches_merge_without_double_counting(make_ledger):
    moves = [
        {"id": id, "sale_line_id": 1, "order_id": id // 2, "partner_id": None}
        | {"product_id": id % 3, "scheduled_ts": f"2024-0{1 + id % 2}-15"}
        for id in range(30_000)
    ]
    estimates = sorted_rows(
        estimate_reach(build_monthly_reach_sketches(make_ledger(stock_move=moves)))
    )
    assert [row[1:5] for row in estimates] == [
        ("2024-01", 15_000, 0, 3),
        ("2024-02", 15_000, 0, 3),
        ("all", 30_000, 0, 3),
    ]
    np.testing.assert_allclose([row[5] for row in estimates], 15_000, rtol=0.02)


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(make_ledger):
    counts = {1: 5000, 2: 200, 3: 159}
    products = [id for id, count in counts.items() for _ in range(count)]
    products += range(10, 10 + 40_000 - len(products))
    random.Random(7).shuffle(products)
    ledger = make_ledger(
        stock_move=[{"id": id, "product_id": p} for id, p in enumerate(products)]
    )

    estimates = dict(rows(find_frequent_products(ledger), "product_id estimated_moves"))
    assert estimates.keys() == {1, 2}
    assert all(abs(estimate - counts[id]) <= 40 for id, estimate in estimates.items())


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_folder):
    delays = connect_duckdb(data_folder).sql(
        f"""SELECT journal_id, list(payment_date - date_invoice)
            FROM ({load_statement("posted_links")}) JOIN ({load_statement("booked_invoices")}) i
              ON i.id = invoice_id AND type = 'out_invoice' AND date_invoice IS NOT NULL
            WHERE payment_type = 'inbound' GROUP BY ALL ORDER BY ALL"""
    )
    actual = sorted_rows(approx_payment_delay_quantiles(spark, data_folder))
    for (journal, days), row in zip(delays.fetchall(), actual, strict=True):
        assert row[:2] == (journal, len(days))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            count_lt = sum(d < estimate for d in days)
            count_le = sum(d <= estimate for d in days)
            assert count_lt < count_le
            assert count_lt - 1 <= (quantile + 0.001) * len(days)
            assert count_le + 1 >= (quantile - 0.001) * len(days)
