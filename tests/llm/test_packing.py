"""Tests for tokenization and sequence packing against the uncached tokenizer and brute force."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, sort_null_safe, generate_text, table
from tillbook.llm import plans
from tillbook.llm.complements import SumIndex, plan_patterns
from tillbook.llm.packing import pack_documents, pack_pieces
from tillbook.llm.tokenizing import DEFAULT_TOKENIZER, CachingEncoder

COUNTS = st.dictionaries(st.integers(1, 24), st.integers(1, 5), max_size=8)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "ΟΔΟΣ Σ é ́ İx",
    "a<|endoftext|>b it's 's\xa012\x1c3",
    "x" * 300,
]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@given(COUNTS, st.integers(0, 24))
@settings(deadline=None, database=None)
def test_sum_index_finds_smallest_available_complement(counts, gap):
    pieces = list(Counter(counts).elements())
    sizes = [n for n in (1, 2, 3) if gap in map(sum, itertools.combinations(pieces, n))]
    complement = SumIndex(counts, 24).take_complement(gap)
    assert len(complement) == min(sizes, default=0)
    assert Counter(complement) <= Counter(counts) and sum(complement) == (
        gap if sizes else 0
    )


@given(COUNTS)
@settings(deadline=None, database=None)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for gap, pieces, repeats in plan_patterns(counts, 24):
        assert gap == 24 - sum(pieces.elements()) >= 0
        assigned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert assigned_counts == counts


def count_planned_sequences(counts: dict[int, int], capacity: int) -> int:
    return sum(pattern.repeats for pattern in plan_patterns(counts, capacity))


def brute_force_min_sequences(
    pieces: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying each piece in every open sequence and a new one."""
    if not pieces:
        return len(loads)
    return min(
        brute_force_min_sequences(
            pieces[1:], capacity, (*loads[:i], load + pieces[0], *loads[i + 1 :])
        )
        for i, load in enumerate((*loads, 0))
        if load + pieces[0] <= capacity
    )


def test_plans_almost_always_match_brute_force_optimum():
    rng = random.Random(0)
    cases = [rng.choices(range(2, 20), k=rng.randint(1, 9)) for _ in range(300)]
    excess = Counter(
        count_planned_sequences(Counter(case), 24) - brute_force_min_sequences(case, 24)
        for case in cases
    )
    assert set(excess) <= {0, 1} and excess[0] >= 0.97 * len(cases)


def test_complement_search_outperforms_best_fit_decreasing():
    # Best-fit decreasing packs the two length-4 pieces together and then needs a third sequence.
    assert count_planned_sequences({4: 2, 3: 4}, 10) == 2


def test_residual_pieces_fill_gaps_before_opening_new_sequences():
    assert count_planned_sequences({1100: 100, 512: 100}, 2048) == 100


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_is_near_lower_bound_at_any_scale(scale):
    rng = random.Random(0)
    sampled_counts = Counter(
        min(int(rng.lognormvariate(6.3, 0.9)) + 1, 2048) for _ in range(20_000)
    )
    counts = {length: count * scale for length, count in sampled_counts.items()}
    assert (
        count_planned_sequences(counts, 2048)
        <= 1.001 * sum(k * n for k, n in counts.items()) / 2048 + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_caching_preserves_token_ids(name, by_word, max_bytes):
    encoder = CachingEncoder(tokenizer_file(name).read_text("utf-8"), max_bytes)
    assert encoder.by_word == by_word
    for seed in range(3):
        texts = [generate_text(seed, 200), *EDGE_CASE_TEXTS]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(t or "", add_special_tokens=False).ids
            for t in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packing_preserves_all_document_tokens(spark, spread_out):
    rows = [(n, generate_text(n, n % 30)) for n in range(60)]
    rows += [(7, generate_text(7, 7))] * 30 + [
        (None, "no id"),
        (99, generate_text(99, 3000)),
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, start // 64, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    actual = []
    for sequence in pack_documents(
        make_documents_df(spark, rows), capacity=64, id_bytes=2
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u2")
        assert len(ids) == sequence.n_tokens <= 64
        parts = [part.tolist() for part in np.split(ids, sequence.offsets[1:])]
        actual += zip(sequence.doc_ids, sequence.pieces, parts, strict=True)
    assert sort_null_safe(actual) == sort_null_safe(expected)


def test_pack_pieces_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces_df = table(
        spark, [(1, 0, 6), (2, 0, 4)], "doc_id long, piece int, length long"
    )
    packed_rows = (
        pack_pieces(pieces_df, 10)
        .select("doc_id", "row", "sequence_id", "offset")
        .collect()
    )
    assert sort_null_safe(packed_rows) == [(1, "x", 0, 0), (2, "x", 0, 6)]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 5)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_packs_without_gaps(spark, data_folder):
    texts = dict(
        plans.read_table(spark, data_folder, "documents")["doc_id", "text"].collect()
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    sequence_lengths = defaultdict(int)
    encoded = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array(e.ids + [0], "<u4") for doc_id, e in zip(texts, encoded)
    }
    for piece in plans.packed_pieces(spark, data_folder).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= total_tokens / 2048 + 2
