"""Linear recurrences of the form ``x = factor * previous x + addend`` over sorted rows.

Each step is an affine transform, and affine transforms compose. Every slice therefore reduces to a
single step. These steps give each slice's initial value, so all slices can be scanned in parallel.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.operators.ordered import SLICE, OrderedRows
from tillbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

STEP_COLUMNS = ["factor", "addend"]


def linear_recurrence(
    ordered: OrderedRows, name: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` plus a ``name`` column holding the recurrence value after each row.

    The input must have non-null double columns ``factor`` and ``addend``. A factor of 0 resets the
    value; within a group, results are valid only from the first reset onward.
    """
    initial_values = {}
    if ordered.split_groups:
        schema = f"{SLICE} bigint, factor double, addend double"
        value = 0.0
        for step in sorted(
            ordered.crossing().map_slices(_reduce_slice, STEP_COLUMNS, schema).collect()
        ):
            initial_values[step[SLICE]] = value
            value = step.factor * value + step.addend
    schema = ordered.sliced.select(*columns).schema.add(name, "double")
    return ordered.map_slices(
        partial(_scan_slice, initial_values, name), [*columns, *STEP_COLUMNS], schema
    )


def _compose_steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compose the batch's steps up to and including each row, using a prefix scan."""
    factor, addend = (batch[column].to_numpy().copy() for column in STEP_COLUMNS)
    stride = 1
    while stride < len(factor):
        addend[stride:] += factor[stride:] * addend[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return factor, addend


def _reduce_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = {"factor": 1.0, "addend": 0.0}
    for batch in filter(len, batches):
        factor, addend = (coefficients[-1] for coefficients in _compose_steps(batch))
        acc = {
            SLICE: batch[SLICE][0].as_py(),
            "factor": factor * acc["factor"],
            "addend": factor * acc["addend"] + addend,
        }
    if SLICE in acc:
        yield pa.RecordBatch.from_pylist([acc])


def _scan_slice(
    entering: dict[int, float], name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    values = None
    for batch in filter(len, batches):
        initial_value = (
            entering.get(batch[SLICE][0].as_py(), 0.0) if values is None else values[-1]
        )
        factor, addend = _compose_steps(batch)
        values = factor * initial_value + addend
        yield batch.drop_columns([SLICE, *STEP_COLUMNS]).append_column(
            name, pa.array(values)
        )
