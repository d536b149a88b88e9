"""Joins that stay eligible for skew handling by adaptive query execution (AQE).

Spark splits a skewed join partition only when both sides come directly from a shuffle and no
downstream operator relies on the join's partitioning. A join to an aggregate on the same key, or a
join followed by one, violates these conditions, so a hot key ends up in a single task. These joins
hide the keys' partitioning from the planner to restore both conditions. They do not force a join
strategy: a side that Spark finds small enough is still broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to ``table``."""
    keys = key_list(on)
    # greatest(key, NULL) equals the key, but hides its partitioning from the planner.
    key_exprs = {key: F.expr(f"greatest(`{key}`, NULL)") for key in keys}
    return (
        rows.withColumns(key_exprs)
        .join(table.withColumns(key_exprs), keys, how)
        .withColumns(key_exprs)
    )


def lookup_sparse(rows: DataFrame, table: DataFrame, on: str, row_id: str) -> DataFrame:
    """Left join on a frequently null key, salting null keys by ``row_id`` to avoid skew."""
    salted_rows = rows.withColumn(
        "_spread", F.expr(f"IF({on} IS NULL, xxhash64({row_id}), 0)")
    )
    # A literal 0 would be constant-folded out of the join keys.
    salted_table = table.withColumn("_spread", F.expr(f"bigint({on} IS NULL)"))
    return salted_rows.join(salted_table, [on, "_spread"], "left").drop("_spread")


def semi_join(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``others``. Either side may have duplicate keys."""
    return lookup(rows, others.select(*key_list(on)).distinct(), on, "left_semi")


def lacking(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Anti join ``rows`` to ``others``, keeping null keys. Either side may have duplicate keys."""
    return lookup(rows, others.select(*key_list(on)).distinct(), on, "left_anti")


def upsert(
    target: DataFrame, changes: DataFrame, on: Keys, keep: Sequence[str] = ()
) -> DataFrame:
    """Merge ``changes`` into ``target``. Keys must be unique on both sides.

    Columns in ``changes`` overwrite the target's values, even with null; other columns are
    unchanged. Columns named in ``keep`` are set only on insert.
    """
    return _apply_changes(target, changes, key_list(on), "full", keep)


def update(target: DataFrame, changes: DataFrame, on: Keys) -> DataFrame:
    """Like ``upsert``, but without inserts, so a small change set avoids shuffling ``target``."""
    return _apply_changes(target, changes, key_list(on), "left", keep=())


def _apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    how: str,
    keep: Sequence[str],
) -> DataFrame:
    update_columns = [name for name in changes.columns if name not in keys]
    source = changes.select(*keys, F.struct(*update_columns).alias("_change"))
    merged = target.withColumn("_stored", F.lit(True)).join(source, keys, how)

    def build_merge_expr(name: str) -> str:
        if name not in update_columns:
            return f"`{name}`"
        condition = "_stored IS NULL" if name in keep else "_change IS NOT NULL"
        return f"IF({condition}, _change.`{name}`, `{name}`) AS `{name}`"

    return merged.selectExpr(*map(build_merge_expr, target.columns))
