"""Column expressions for stock move quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import sum_array

QUANTITY = "decimal(18,3)"
QUANTITY_TOTAL = "decimal(28,3)"


def done_quantity() -> Column:
    """Sum ``qty_done`` over a move's ``move_lines`` in the ``done`` state."""
    # Zip two field arrays instead of reading whole structs, so schema pruning skips lot numbers.
    quantities = "zip_with(move_lines.state, move_lines.qty_done, (s, qty) -> IF(s = 'done', qty, 0))"
    return sum_array(quantities, QUANTITY_TOTAL)


def has_done_line() -> Column:
    """Check whether any of a move's ``move_lines`` is in the ``done`` state."""
    return F.expr("coalesce(array_contains(move_lines.state, 'done'), false)")


def done_lines(quantity: str) -> Column:
    """Build a ``move_lines`` array with a single ``done`` line for the full ``quantity``."""
    return F.expr(f"""array(named_struct('lot', CAST(NULL AS string), 'state', 'done',
                               'qty_done', CAST({quantity} AS {QUANTITY})))""")
