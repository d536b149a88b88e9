"""Tests for money and date expressions against exact arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from tests.support import rows
from tillbook.functions.dates import (
    format_date,
    epoch_micros,
    local_date,
    within_local_days,
)
from tillbook.functions.money import (
    divide_rounded,
    document_in_home_currency,
    line_in_home_currency,
    net_of_tax,
    subtotal,
    tax_on,
    tax_percent,
)
from tillbook.functions.stock import done_quantity, has_done_line


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(3)
    pairs = [
        (Decimal(rng.randint(-(10**20), 10**20)) / 10**5, Decimal(divisor) / 1000)
        for divisor in rng.sample(range(1, 10**7), 300)
    ]
    halfway_cases = [("1", "200"), ("-1", "200"), ("1", "-200"), ("0", "3")]
    just_under_half = [("4999999999999.99999", "1000000000000000")]
    pairs += [(Decimal(a), Decimal(b)) for a, b in halfway_cases + just_under_half]

    def reference_divide(a: Decimal, b: Decimal) -> Decimal:
        cents = Fraction(a) / Fraction(b) * 100
        return (
            Decimal(math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1))
            / 100
        )

    df = spark.createDataFrame(pairs, "a decimal(38,5), b decimal(28,3)")
    assert rows(df.select(divide_rounded("a", "b", 2))) == [
        (reference_divide(*pair),) for pair in pairs
    ]


def test_net_of_tax_removes_tax_from_gross_price(spark):
    df = spark.sql(
        """VALUES (1100.00, array(10.0)), (-500.00, array(7.8, NULL, 2.2)), (500.00, NULL),
                  (500.00, array(-100.0)) AS t(gross, taxes)"""
    )
    net_prices = [
        price for (price,) in rows(df.select(net_of_tax("gross", tax_percent("taxes"))))
    ]
    assert net_prices == [1000, Decimal("-454.545455"), 500, None]


def test_line_subtotal_is_rounded_before_tax(spark):
    amount = subtotal("0.5", "0.09")
    assert rows(spark.range(1).select(amount, tax_on(amount, "10"))) == [
        (Decimal("0.05"), Decimal("0.01"))
    ]


def test_documents_and_lines_handle_missing_exchange_rates_differently(spark):
    df = spark.sql("""VALUES ('JPY', 9.0), ('USD', 110.5), ('USD', 0.0), ('USD', NULL)
           AS t(currency, exchange_rate)""")
    converted_df = df.select(
        document_in_home_currency("2", "JPY"), line_in_home_currency("2", "JPY")
    )
    assert rows(converted_df) == [(2, 2), (221, 221), (0, 2), (None, 2)]


def test_within_local_days_handles_dst_transition(spark):
    times = [
        "03-30 22:59:59",
        "03-30 23:00:00",
        "03-31 21:59:59.999999",
        "03-31 22:00:00",
    ]
    df = spark.createDataFrame(
        [(datetime.fromisoformat(f"2024-{time}"),) for time in times],
        "utc timestamp_ntz",
    )
    day = date(2024, 3, 31)
    actual_df = df.select(within_local_days("utc", day, day, "Europe/Berlin"))
    assert rows(actual_df) == [(False,), (True,), (True,), (False,)]


def test_format_date_uses_local_calendar_year(spark):
    df = spark.sql("VALUES (TIMESTAMP_NTZ '2024-12-29 15:00:00'), (NULL) AS t(utc)")
    formatted_df = df.select(format_date(local_date("utc", "Asia/Tokyo"), "yyyy/MM/dd"))
    assert rows(formatted_df) == [("2024/12/30",), ("",)]


def test_epoch_micros_treats_timestamp_in_session_dst_gap_as_utc(spark):
    micros = epoch_micros("TIMESTAMP_NTZ '2024-03-10 02:30:00.5'")
    assert rows(spark.sql(f"SELECT {micros}")) == [(1_710_037_800_500_000,)]


def test_counts_only_done_move_lines(spark):
    lines = [
        [("done", 2.0), ("cancel", 5.0), None, ("done", None), ("done", 1.5)],
        [],
        None,
    ]
    schema = "move_lines array<struct<state string, qty_done double>>"
    actual_df = spark.createDataFrame(zip(lines), schema).select(
        done_quantity(), has_done_line()
    )
    assert rows(actual_df) == [(3.5, True), (0, False), (0, False)]
