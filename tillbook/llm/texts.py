"""Helpers for applying NumPy functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import lengths_to_offsets

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    A batch holds 10,000 texts by default and is copied several times in off-heap memory. The
    setting is not restored because the caller's job may run later. It does not affect results.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain earlier tasks' peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    release_memory()
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def map_slices(
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    column: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap ``func`` for ``mapInArrow`` to run on slices with at most ``max_bytes`` in ``column``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk])
                for chunk in iter_text_slices(batch[column], max_bytes)
            )

    return process_batches


def with_text_columns(
    df: DataFrame, func: Callable[[pa.Array], list], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the columns computed by ``func``, given as DDL in ``added_schema``."""
    limit_arrow_batch_size(df.sparkSession)
    passthrough_df = df.drop("text")
    schema = StructType(
        passthrough_df.schema.fields + StructType.fromDDL(added_schema).fields
    )
    column_names = passthrough_df.columns
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                columns = [
                    *batch[chunk].select(column_names).columns,
                    *func(batch["text"][chunk]),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(run, return_type)


def document_key(documents: DataFrame) -> Column:
    """Build a join key that identifies documents even when ``doc_id`` is null or duplicated."""
    doc_id = documents["doc_id"]
    text = documents["text"]
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))
