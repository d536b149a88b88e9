"""Helpers to union DataFrames and deduplicate rows by key.

Deduplication uses partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import Keys, key_list


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``, with nulls sorted first."""
    return _select_row_per_key(rows, key_list(keys), order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Keys, order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``, with nulls sorted first."""
    return _select_row_per_key(rows, key_list(keys), order, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: list[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
