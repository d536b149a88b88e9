"""Replay fetched item records in order to decide which ones overwrite a product.

A record is accepted unless its update time is before the item's sync time. Accepting it sets the
sync time to the record's fetch time. Each decision depends on the previous ones in a way that
window functions cannot express, so each slice of the sorted records is replayed in Python.

When an item spans slices, its records are split into chunks (the ``stretch`` column), and each
chunk is reduced to an outcome table that maps an input sync time to an output sync time. Scanning
those tables in order gives each slice its initial sync time, and no task holds more than one chunk
in memory. Items with a single record need no replay and are handled in the JVM.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.feed.bindings import get_bindings
from tillbook.feed.records import KEY, sound
from tillbook.functions.dates import EPOCH, epoch_micros
from tillbook.operators.ordered import SEQUENCE, SLICE, OrderedRows
from tillbook.session import materialize, register_pickle_by_value
from tillbook.sources.ledger import Ledger

register_pickle_by_value(__name__)

# Sentinels for null timestamps, in epoch microseconds, chosen so the record is always accepted.
NEVER_SYNCED, UNKNOWN_UPDATE = -(2**62), 2**62

RECORDS_PER_STRETCH = 1 << 16


def compute_sync_decisions(ledger: Ledger, items: DataFrame) -> DataFrame:
    """Return each valid item record's action (``bind``, ``update``, ``skip``) and new sync time."""
    fetches = sound(items).selectExpr(
        *KEY,
        "response_id",
        f"{epoch_micros('ingest_ts')} AS fetched",
        f"coalesce({epoch_micros('updated_ts')}, {UNKNOWN_UPDATE}) AS updated",
    )
    fetches = materialize(fetches.distinct())
    counts_with_bindings = (
        fetches.groupBy(*KEY).count().join(get_bindings(ledger, "item"), KEY, "left")
    )
    initial_state = materialize(
        counts_with_bindings.selectExpr(
            *KEY,
            "count = 1 AS is_single",
            "ledger_id IS NOT NULL AS is_bound",
            f"coalesce({epoch_micros('sync_ts')}, {NEVER_SYNCED}) AS opening",
        )
    )
    single_fetches = fetches.join(initial_state.where("is_single"), KEY)
    repeated_fetches = fetches.join(
        initial_state.where("NOT is_single").drop("is_single"), KEY
    )
    decisions = _decide_single(single_fetches).unionByName(
        _decide_in_order(repeated_fetches)
    )
    sync_ts_expr = f"timestampadd(MICROSECOND, synced, {EPOCH}) AS sync_ts"
    return decisions.selectExpr("response_id", *KEY, "action", sync_ts_expr)


def _decide_single(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "response_id",
        *KEY,
        "IF(updated < opening, 'skip', IF(is_bound, 'update', 'bind')) AS action",
        "IF(updated < opening, opening, fetched) AS synced",
    )


def _decide_in_order(df: DataFrame) -> DataFrame:
    ordered = OrderedRows.by(df, ["fetched", "response_id"], per=KEY)
    return ordered.map_slices(
        partial(_replay_slice, _get_boundary_sync_times(ordered)),
        df.columns,
        "response_id bigint, backend_id bigint, external_id string, action string, synced bigint",
    )


def _replay_slice(
    carried: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the action and resulting sync time for each record in one slice.

    If the first item continues from an earlier slice, it resumes from the sync time in ``carried``.
    """
    current_key = sync_ts = None
    for batch in filter(len, batches):
        actions, sync_times = [], []
        columns = [SLICE, *KEY, "is_bound", "opening", "updated", "fetched"]
        records = zip(*batch.select(columns).to_pydict().values())
        for slice_id, *key, is_bound, initial_ts, updated_ts, fetched_ts in records:
            action = "update"
            if current_key is None and slice_id in carried:
                sync_ts = carried[slice_id]
            elif key != current_key:
                sync_ts = initial_ts
                action = "update" if is_bound else "bind"
            current_key = key
            if updated_ts < sync_ts:
                action = "skip"
            else:
                sync_ts = fetched_ts
            actions.append(action)
            sync_times.append(sync_ts)
        decisions = batch.select(["response_id", *KEY]).append_column(
            "action", pa.array(actions)
        )
        yield decisions.append_column("synced", pa.array(sync_times, pa.int64()))


def _get_boundary_sync_times(ordered: OrderedRows) -> dict[int, int]:
    """Return the initial sync time of each slice that starts partway through an item's records."""
    if not ordered.split_groups:
        return {}
    outcomes = (
        ordered.crossing()
        .sliced.withColumn("stretch", F.expr(f"{SEQUENCE} DIV {RECORDS_PER_STRETCH}"))
        .groupBy("stretch", *KEY)
        .applyInArrow(
            _build_outcome_table,
            f"{SLICE} int, stretch bigint, backend_id bigint, external_id string, "
            "opening bigint, updated bigint, outcome bigint",
        )
    )
    sorted_outcomes = outcomes.repartition(*KEY).sortWithinPartitions(
        *KEY, "stretch", "updated"
    )
    return dict(
        sorted_outcomes.mapInArrow(
            _propagate_sync_times, "piece bigint, synced bigint"
        ).collect()
    )


def _build_outcome_table(records: pa.Table) -> pa.Table:
    """Build a lookup from input to output sync time for one chunk of an item's records.

    The output is the ``outcome`` of the first row whose ``updated`` is at or after the input. If no
    row matches, the sync time is unchanged. Adjacent rows with the same outcome are merged.
    """
    records = records.sort_by(SEQUENCE)
    updated_ts = records["updated"].to_numpy()
    fetched_ts = records["fetched"].to_numpy()
    index = np.arange(len(updated_ts))

    # After record j, the next one accepted is the first with an update time >= j's fetch time.
    superseded_count = np.minimum(
        np.searchsorted(fetched_ts, updated_ts, side="right"), index
    )
    successor = np.searchsorted(
        np.maximum.accumulate(superseded_count), index, side="right"
    )
    last_accepted = np.where(successor < len(index), successor, index)
    while not np.array_equal(last_accepted, next_hop := last_accepted[last_accepted]):
        last_accepted = next_hop

    # A record can be accepted first only if its update time exceeds that of every earlier record.
    candidates = np.unique(np.maximum.accumulate(updated_ts), return_index=True)[1]
    output_ts = fetched_ts[last_accepted[candidates]]
    is_run_end = np.append(output_ts[:-1] != output_ts[1:], True)
    table = records.select([SLICE, "stretch", *KEY, "opening", "updated"]).take(
        candidates[is_run_end]
    )
    return table.append_column("outcome", pa.array(output_ts[is_run_end]))


def _propagate_sync_times(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply each item's outcome tables in order and yield its sync time at each slice boundary."""
    current_key = prev_slice_id = applied_chunk_id = sync_ts = None
    for batch in batches:
        for slice_id, chunk_id, *key, initial_ts, updated_ts, output_ts in zip(
            *batch.to_pydict().values()
        ):
            if key != current_key:
                current_key = key
                sync_ts = initial_ts
                applied_chunk_id = None
            elif slice_id != prev_slice_id:
                yield pa.record_batch({"piece": [slice_id], "synced": [sync_ts]})
            prev_slice_id = slice_id
            if chunk_id != applied_chunk_id and updated_ts >= sync_ts:
                applied_chunk_id, sync_ts = chunk_id, output_ts
