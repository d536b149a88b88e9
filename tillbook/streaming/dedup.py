"""Stream deduplication that tolerates heavily skewed keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Emit one row per key, in the batch where the key first arrives.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key, so
    each task first deduplicates its own rows. Only the keys leave the JVM for that step. A streaming
    aggregation would also combine map-side, but it would keep whole rows in state indefinitely.
    """
    return first_in_task(stream, keys).dropDuplicates(keys)


def first_in_task(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop most duplicates before a shuffle by keeping each key's first row per Arrow batch."""
    return rows.where(
        F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()(
            F.struct(*keys)
        )
    )


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    table = pa.Table.from_struct_array(keys)
    indices = np.arange(len(keys))
    groups = table.append_column("_place", [indices]).group_by(
        table.column_names, use_threads=False
    )
    first_indices = groups.aggregate([("_place", "min")])["_place_min"].to_numpy()
    return pa.array(np.isin(indices, first_indices))
