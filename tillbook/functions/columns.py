"""Shared helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a ``Column``; return a ``Column`` unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def total(value: Expression, data_type: str, where: Expression | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    filtered = (
        as_column(value)
        if where is None
        else F.when(as_column(where), as_column(value))
    )
    return F.zeroifnull(F.sum(filtered)).cast(data_type)


def sum_array(values: str, data_type: str) -> Column:
    """Sum the non-null elements of an array, returning 0 for a null or empty array."""
    return F.expr(
        f"""aggregate(coalesce({values}, array()), CAST(0 AS {data_type}),
                      (so_far, value) -> CAST(so_far + coalesce(value, 0) AS {data_type}))"""
    )


def single_value_or(value: Expression, default: object = None) -> Column:
    """Return a group's only distinct non-null value, or ``default`` if it has none or several."""
    min_value = F.min(as_column(value))
    max_value = F.max(as_column(value))
    return F.when(min_value == max_value, min_value).otherwise(default)


def apply_sign(value: Expression, positive_if: Expression) -> Column:
    """Return ``value`` when ``positive_if`` is true and its negation otherwise."""
    return F.when(as_column(positive_if), as_column(value)).otherwise(
        F.negate(as_column(value))
    )


def nulls_last(col_name: str) -> list[Column]:
    """Return nulls-last sort keys for contexts that only sort ascending, such as structs."""
    return [F.isnull(col_name), F.col(col_name)]


def map_labels(value: Expression, labels: Mapping[str, str], default: Column) -> Column:
    """Map ``value`` to its label using a small literal map, falling back to ``default``."""
    if not labels:
        return default
    label_map = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.coalesce(F.try_element_at(label_map, as_column(value)), default)
