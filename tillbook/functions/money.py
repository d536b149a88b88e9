"""Exact decimal arithmetic for amounts, exchange rates and taxes.

Spark reduces the scale when a result's precision would exceed 38 digits, so sums and products are
cast back to the types below before further arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import Expression, as_column, sum_array

MONEY = "decimal(18,2)"
PRICE = "decimal(18,6)"
RATE = "decimal(16,8)"
PERCENT = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,2)"
CONVERTED_MONEY = "decimal(28,10)"
QUANTITY_TIMES_PRICE = "decimal(38,9)"


def document_in_home_currency(amount: Expression, home_currency: str) -> Column:
    """Convert an invoice or payment amount using its ``currency`` and ``exchange_rate``.

    The rate is applied as is: a zero rate yields 0 and a null rate yields null.
    """
    amount = as_column(amount)
    converted = F.when(F.col("currency") == home_currency, amount)
    return converted.otherwise(amount * F.col("exchange_rate")).cast(CONVERTED_MONEY)


def line_rate() -> Column:
    """Return the ``exchange_rate`` for invoice lines, defaulting to 1 when it is null or 0."""
    return F.expr(f"CAST(coalesce(nullif(exchange_rate, 0), 1) AS {RATE})")


def line_in_home_currency(amount: Expression, home_currency: str) -> Column:
    """Convert an invoice line amount, treating a null ``currency`` as the home currency."""
    amount = as_column(amount)
    converted = F.when(F.col("currency") != home_currency, amount * line_rate())
    return converted.otherwise(amount).cast(CONVERTED_MONEY)


def line_tax() -> Column:
    """Return the tax amount of an invoice line."""
    return F.expr("price_total - price_subtotal")


def tax_percent(taxes: str) -> Column:
    """Sum an array of tax percentages without compounding, returning 0 if there are none."""
    return sum_array(taxes, PERCENT)


def divide_rounded(dividend: Expression, divisor: Expression, scale: int) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the divisor is 0.

    Decimal division already rounds, and double rounding can be off by one in the last digit.
    Subtracting the remainder first makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    denominator = F.abs(divisor) * 2
    numerator = F.abs(dividend) * (2 * 10**scale) + F.abs(divisor)
    unscaled = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    ).cast("decimal(30,0)")
    magnitude = unscaled / 10**scale
    return F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(
        F.negate(magnitude)
    )


def net_of_tax(gross: Expression, percent: Expression) -> Column:
    """Return the tax-exclusive unit price for ``gross``, or null if undefined or out of range."""
    return divide_rounded(as_column(gross) * 100, as_column(percent) + 100, 6).try_cast(
        PRICE
    )


def subtotal(quantity: Expression, price: Expression) -> Column:
    """Compute an invoice line's pre-tax subtotal, rounded to cents."""
    return F.round(as_column(quantity) * as_column(price), 2).cast(MONEY)


def tax_on(amount: Expression, percent: Expression) -> Column:
    """Compute the tax on a line's subtotal, rounded to cents."""
    tax_cents = F.round(as_column(amount) * as_column(percent), 0)
    return (tax_cents / 100).cast(MONEY)
