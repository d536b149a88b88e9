"""Partial token alignments for byte ranges of a text, and composition of adjacent ranges.

A token belongs to the range in which it ends. An alignment group closes at a shared boundary, where
tokens from both tokenizers end at the same byte. Each range therefore yields a three-part fragment:
the ``prefix`` up to its first shared boundary, whose group may have started in an earlier range;
the ``closed`` groups; and the ``suffix``, whose group ends in a later range. A range with no shared
boundary has only a suffix. Composition is associative, so fragments can be merged in any grouping
that preserves their order.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.token_bytes import ENDS_A, ENDS_B, ENDS_BOTH, PairEncoder
from tillbook.operators.groups import union_all
from tillbook.session import materialize

_TOKENS_TYPE = "struct<a_ids: binary, b_ids: binary, steps: binary>"
FRAGMENT_TYPE = (
    f"struct<prefix: {_TOKENS_TYPE}, closed: {_TOKENS_TYPE}, suffix: {_TOKENS_TYPE}>"
)


class Tokens(NamedTuple):
    """Consecutive tokens from both tokenizers, as encoded by ``PairEncoder``."""

    a_ids: bytes | None
    b_ids: bytes | None
    steps: bytes | None

    def split(self, n_steps: int, id_bytes: int) -> tuple["Tokens", "Tokens"]:
        """Split into the tokens that end within the first ``n_steps`` steps and the remainder."""
        a_offset = (n_steps - self.steps.count(ENDS_B, 0, n_steps)) * id_bytes
        b_offset = (n_steps - self.steps.count(ENDS_A, 0, n_steps)) * id_bytes
        return (
            Tokens(self.a_ids[:a_offset], self.b_ids[:b_offset], self.steps[:n_steps]),
            Tokens(self.a_ids[a_offset:], self.b_ids[b_offset:], self.steps[n_steps:]),
        )


def build_fragment(
    tokens: Tokens, encoder: PairEncoder, byte_range: tuple[int, int] | None = None
) -> tuple[Tokens, Tokens, Tokens]:
    """Build a fragment from ``tokens``, optionally limited to ``byte_range``. Nulls propagate."""
    if tokens.steps is None:
        return tokens, tokens, tokens
    id_bytes = np.dtype(encoder.id_type).itemsize
    if byte_range:
        sides = ((encoder.a, tokens.a_ids), (encoder.b, tokens.b_ids))
        ends = [
            np.cumsum(side.sizes(np.frombuffer(ids, encoder.id_type)))
            for side, ids in sides
        ]
        start_step, end_step = np.searchsorted(
            np.union1d(*ends), byte_range, "right"
        ).tolist()
        tokens = tokens.split(end_step, id_bytes)[0].split(start_step, id_bytes)[1]
    prefix, rest = tokens.split(tokens.steps.find(ENDS_BOTH) + 1, id_bytes)
    return prefix, *rest.split(rest.steps.rfind(ENDS_BOTH) + 1, id_bytes)


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges. A null in either propagates to the result."""

    def make_fragment(
        prefix: list[Column], closed: list[Column], suffix: list[Column]
    ) -> Column:
        parts = {"prefix": prefix, "closed": closed, "suffix": suffix}
        return F.struct(*(_joined(*spans).alias(name) for name, spans in parts.items()))

    boundary = [left.suffix, right.prefix]
    left_is_open, right_is_open = (
        F.length(side.prefix.steps) == 0 for side in (left, right)
    )
    return (
        F.when(
            right_is_open,
            make_fragment([left.prefix], [left.closed], [left.suffix, right.suffix]),
        )
        .when(left_is_open, make_fragment(boundary, [right.closed], [right.suffix]))
        .otherwise(
            make_fragment(
                [left.prefix], [left.closed, *boundary, right.closed], [right.suffix]
            )
        )
    )


def finalize_fragment(fragment: Column) -> Column:
    """Flatten a full text's fragment into tokens. The text's start and end close the edge groups."""
    return _joined(fragment.prefix, fragment.closed, fragment.suffix)


def reduce_fragments(fragments: DataFrame, fan_in: int) -> DataFrame:
    """Tree-reduce each document's fragments in ``chunk`` order.

    ``chunks`` is the document's fragment count. All columns other than ``chunk``, ``chunks`` and
    ``fragment`` form the document key. Each merge combines at most ``fan_in`` adjacent fragments,
    and fully merged documents skip the remaining levels.
    """
    key_cols = [
        name
        for name in fragments.columns
        if name not in ("chunk", "chunks", "fragment")
    ]
    parent_cols = [
        F.expr(f"chunk div {fan_in} AS chunk"),
        F.expr(f"ceil(chunks / {fan_in}) AS chunks"),
    ]
    sorted_children = F.expr(
        "array_sort(collect_list(struct(chunk, fragment))).fragment AS children"
    )
    composed = F.aggregate(
        F.slice("children", 2, fan_in), F.col("children")[0], compose
    )
    completed_dfs = []
    while True:
        fragments = materialize(fragments)
        completed_dfs.append(fragments.where("chunks = 1").drop("chunk", "chunks"))
        if (pending_df := fragments.where("chunks > 1")).isEmpty():
            return union_all(*completed_dfs)
        grouped_df = pending_df.groupBy(*key_cols, *parent_cols).agg(sorted_children)
        fragments = grouped_df.withColumn("fragment", composed).drop("children")


def _joined(*spans: Column) -> Column:
    return F.struct(
        *(
            F.concat(*(span[name] for span in spans)).alias(name)
            for name in Tokens._fields
        )
    )
