"""Bin packing of documents into as few fixed-length training sequences as possible."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.complements import plan_patterns
from tillbook.llm.tokenizing import tokenize_pieces
from tillbook.operators.ordered import OrderedRows
from tillbook.session import materialize

_SLOT_SCHEMA = (
    "length long, first long, last long, copies long, sequence_id long, offset long"
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only a histogram of piece lengths is collected to the driver. The plan built from it maps the
    n-th piece of each length to a slot, and a range-partitioned sort numbers the pieces. The packing
    is therefore global, yet each task sees only its own partition, even when lengths are skewed.

    Pieces of equal length are ordered by ``doc_id`` and ``piece``, null ids first. Duplicate rows
    each get their own slot, and empty input produces no rows. Other columns are passed through,
    except that an existing ``sequence_id`` or ``offset`` is overwritten.

    Args:
        pieces: rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows_with_id = materialize(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    sort_keys = rows_with_id.select("row.length", "row.doc_id", "row.piece", "row_id")

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _plan_slots(counts, capacity), _SLOT_SCHEMA
    )

    numbered = OrderedRows.by(sort_keys, sort_keys.columns).numbered("position").rows
    assignments = (
        numbered.join(F.broadcast(slots), "length")
        .where("position BETWEEN first AND last")
        .selectExpr(
            "row_id",
            "sequence_id + (position - first) DIV copies AS sequence_id",
            "offset + (position - first) % copies * length AS offset",
        )
    )
    return rows_with_id.join(assignments, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def _plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Return the range of sorted piece positions assigned to each packing pattern and length."""
    lengths = sorted(counts)
    next_position = dict(zip(lengths, accumulate(map(counts.get, lengths), initial=1)))
    slots, sequence_id = [], 0
    for pattern in plan_patterns(counts, capacity):
        offset = 0
        for length, copies in pattern.pieces.items():
            start = next_position[length]
            next_position[length] += copies * pattern.repeats
            slots.append(
                (length, start, next_position[length] - 1, copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pattern.repeats
    return slots


def pack_documents(
    documents: DataFrame, capacity: int = 2048, **tokenize_kwargs
) -> DataFrame:
    """Tokenize ``documents`` and pack them into training sequences.

    Extra keyword arguments are forwarded to ``tokenize_pieces``.

    Returns:
        ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned integers, without padding)
        and the arrays ``doc_ids``, ``pieces`` and ``offsets``, ordered by offset, which a trainer
        can use to mask cross-document attention.
    """
    packed = pack_pieces(
        tokenize_pieces(documents, capacity=capacity, **tokenize_kwargs), capacity
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
        ).alias("parts"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.piece AS pieces",
        "parts.offset AS offsets",
    )
