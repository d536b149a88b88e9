"""Skew-resistant row numbers and running aggregates over groups of any size.

A window function sends a whole group to one task, which does not scale to the largest customer's
statement or to numbering an entire report. This module sorts the rows instead, so Spark splits them
into evenly sized range partitions ("slices") regardless of group size. Windows run within each
slice, and groups that span a slice boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.columns import Expression, as_column
from tillbook.operators.joins import Keys, key_list
from tillbook.session import checkpoint, materialize
from tillbook.sources.files import read_in_file_order

SLICE = "_slice"
SEQUENCE = "_sequence"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation split into a per-slice result and a cross-slice correction.

    Attributes:
        inside: computes the local value within one slice.
        summary: the partial aggregate that a slice contributes to the group's other slices.
        outside: computes a slice's carry-over value from the other slices' summaries.
        combine: merges the local and carry-over values into the final result.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    outside: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Expression, data_type: str = "bigint") -> WindowMeasure:
    """Sum ``value`` up to and including each row, treating nulls as 0."""
    value = as_column(value)

    def add(local: Column, carry: Column) -> Column:
        local_sum, carry_sum = (
            F.zeroifnull(column.cast(data_type)) for column in (local, carry)
        )
        return (local_sum + carry_sum).cast(data_type)

    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=add,
    )


def running_count(condition: str = "true") -> WindowMeasure:
    """Count the rows matching ``condition`` up to and including each row."""
    return running_sum(f"IF({condition}, 1, 0)")


def latest(value: Expression) -> WindowMeasure:
    """Forward-fill ``value`` with the last non-null value at or before each row."""
    value = as_column(value)
    return WindowMeasure(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col(SEQUENCE))),
        outside=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def lag_row(*columns: str) -> WindowMeasure:
    """Get the previous row's ``columns`` as a struct, or null on a group's first row."""
    return _adjacent_row(columns, F.lag, F.max_by)


def lead_row(*columns: str) -> WindowMeasure:
    """Get the next row's ``columns`` as a struct, or null on a group's last row."""
    return _adjacent_row(columns, F.lead, F.min_by)


def _adjacent_row(
    columns: Sequence[str], offset_func: Callable, agg_func: Callable
) -> WindowMeasure:
    row = F.struct(*columns)
    return WindowMeasure(
        inside=lambda window: offset_func(row).over(window),
        summary=agg_func(row, SEQUENCE),
        outside=lambda summary, window: offset_func(summary).over(window),
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


@dataclass(frozen=True)
class OrderedRows:
    """A globally sorted DataFrame with its partition metadata.

    Attributes:
        sliced: the rows, each with its slice id and a monotonically increasing sequence number.
        keys: the grouping columns; if empty, all rows form one group.
        count: the number of rows that were sorted.
        shifts: per-slice offsets that convert a sequence number to a global row number.
        split_groups: hashes of the groups that span a slice boundary, at most one per slice.
        is_clustered: whether each partition of ``sliced`` already holds exactly one slice.
    """

    sliced: DataFrame
    keys: list[str]
    count: int
    shifts: list[int]
    split_groups: frozenset[int]
    is_clustered: bool = False

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        order: Sequence[Column | str],
        per: Keys = (),
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> OrderedRows:
        """Sort ``rows`` within the groups defined by ``per``. The ordering must have no ties.

        Spark samples the data to choose range boundaries, so the sorted rows are persisted with
        ``store`` to keep those boundaries stable.
        """
        keys = key_list(per)
        sliced = store(
            rows.orderBy(*keys, *order).selectExpr(
                "*",
                f"spark_partition_id() AS {SLICE}",
                f"monotonically_increasing_id() AS {SEQUENCE}",
            )
        )
        slice_stats = sliced.groupBy(SLICE).agg(
            F.expr("count(*) AS size"),
            F.expr(f"min({SEQUENCE}) AS start"),
            F.expr(f"min_by({_group_hash(keys)}, {SEQUENCE}) AS head"),
            F.expr(f"max_by({_group_hash(keys)}, {SEQUENCE}) AS tail"),
        )
        slices = sorted(slice_stats.collect())

        count = 0
        offsets = [0] * (slices[-1][SLICE] + 1 if slices else 0)
        for stats in slices:
            offsets[stats[SLICE]] = count + 1 - stats.start
            count += stats.size
        split_groups = frozenset(
            left.tail for left, right in pairwise(slices) if left.tail == right.head
        )
        return cls(sliced, keys, count, offsets, split_groups)

    @property
    def rows(self) -> DataFrame:
        """The rows without the internal slice and sequence columns."""
        return self.sliced.drop(SLICE, SEQUENCE)

    def numbered(self, name: str) -> OrderedRows:
        """Add a 1-based row number relative to all the rows that were originally sorted."""
        offsets = f"from_json('{json.dumps(self.shifts)}', 'array<bigint>')"
        return self.with_columns(**{name: f"{SEQUENCE} + {offsets}[{SLICE}]"})

    def with_columns(self, **columns: Expression) -> OrderedRows:
        """Add columns computed from row-level expressions."""
        new_columns = {name: as_column(value) for name, value in columns.items()}
        return replace(self, sliced=self.sliced.withColumns(new_columns))

    def where(self, condition: Expression) -> OrderedRows:
        """Filter the rows; later scans see only those matching ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_rows(self, sliced: DataFrame) -> OrderedRows:
        """Wrap rows derived from ``self.sliced``, which must retain their slice and sequence."""
        return replace(self, sliced=sliced, is_clustered=False)

    def crossing(self) -> OrderedRows:
        """Keep only the groups that span a slice boundary."""
        return self.where(self._crosses())

    def not_crossing(self) -> OrderedRows:
        """Keep only the groups contained in a single slice."""
        return self.where(f"NOT {self._crosses()}")

    def scan(self, **measures: WindowMeasure) -> OrderedRows:
        """Add one column per measure, evaluated over each group in sort order."""
        window = Window.partitionBy(SLICE, *self.keys).orderBy(SEQUENCE)
        local_values = {
            name: measure.inside(window) for name, measure in measures.items()
        }
        scanned = self._slice_per_task().withColumns(local_values)

        if self.split_groups:
            scanned = scanned.withColumn("_group", self._group()).join(
                F.broadcast(self._carried(measures)), [SLICE, "_group"], "left"
            )
            carry = {name: F.col(f"_outside.{name}") for name in measures}
        else:
            carry = dict.fromkeys(measures, F.lit(None))
        combined = {
            name: m.combine(F.col(name), carry[name]) for name, m in measures.items()
        }
        scanned = scanned.withColumns(combined).drop("_group", "_outside")
        return replace(self, sliced=scanned, is_clustered=True)

    def map_slices(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        columns: Sequence[str],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each slice, passing ``columns`` as Arrow batches in sort order."""
        sorted_rows = (
            self._slice_per_task()
            .sortWithinPartitions(SEQUENCE)
            .select(SLICE, *columns)
        )
        return sorted_rows.mapInArrow(func, schema)

    def _crosses(self) -> str:
        hashes = ", ".join(f"{value}L" for value in sorted(self.split_groups))
        return f"{_group_hash(self.keys)} IN ({hashes})" if hashes else "false"

    def _slice_per_task(self) -> DataFrame:
        """Repartition by slice id if needed. The shuffle is cheap because slices move intact."""
        if self.is_clustered:
            return self.sliced
        return self.sliced.repartitionById(len(self.shifts) + 1, SLICE)

    def _group(self) -> Column:
        """Combine the grouping columns into a single null-safe join key."""
        return F.struct(*self.keys) if self.keys else F.lit(0)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute carry-over values for groups that span slices, at most two rows per slice."""
        summaries = (
            self.crossing()
            .sliced.groupBy(SLICE, self._group().alias("_group"))
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        )
        window = Window.partitionBy("_group").orderBy(SLICE)
        carry = [
            measure.outside(name, window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(SLICE, "_group", F.struct(*carry).alias("_outside"))


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``per`` group. Without groups, the output is sorted."""
    if per:
        return OrderedRows.by(rows, order, per).scan(**{name: running_count()}).rows
    return OrderedRows.by(rows, order, store=checkpoint).numbered(name).rows


def number_large_groups(
    rows: DataFrame, order: Sequence[Column | str], name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Like ``number_rows``, but for few enough groups to broadcast one row per group.

    The rows are sorted and materialized once. The output is ordered by group, then by ``order``,
    and can be read repeatedly without another shuffle.
    """
    if not per:
        return number_rows(rows, order, name)
    id_columns = {
        SLICE: F.spark_partition_id(),
        SEQUENCE: F.monotonically_increasing_id(),
    }
    sliced = materialize(
        rows.orderBy(*per, *order).withColumns(id_columns), compression="zstd"
    )
    group_key = F.struct(*per).alias("_group")
    # A group's rows within a slice have consecutive sequence numbers, so they share one offset.
    group_stats = sliced.groupBy(SLICE, group_key).agg(
        F.expr("count(*) AS size"), F.expr(f"min({SEQUENCE}) AS start")
    )
    prior_count = F.sum("size").over(
        _cumulative_frame(Window.partitionBy("_group").orderBy(SLICE), -1)
    )
    offset = (F.zeroifnull(prior_count) + 1 - F.col("start")).alias("_shift")
    offsets = materialize(group_stats.select(SLICE, "_group", offset))
    return (
        read_in_file_order(sliced)
        .select("*", group_key)
        .join(F.broadcast(offsets), [SLICE, "_group"], "left")
        .withColumn(name, F.col(SEQUENCE) + F.col("_shift"))
        .drop(SLICE, SEQUENCE, "_group", "_shift")
    )
