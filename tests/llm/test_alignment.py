"""Test token alignment against a reference that encodes whole texts and compares byte ranges."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, sort_null_safe, generate_text
from tillbook.llm import plans
from tillbook.llm.alignment import align_tokens
from tillbook.llm.fragments import FRAGMENT_TYPE, Tokens, compose, build_fragment
from tillbook.llm.token_bytes import ByteTokenizer, PairEncoder, read_tokenizer_file

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x00\x1c\x85\xa0 　'.,é日🙂7",
    "'s",
    "the",
    "ing",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a",
    "a▁b",
    "x <|endoftext|> </s>",
    "supercalifragilistic" * 40,
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_proto=read_tokenizer_file(TOKENIZER_FILES[1])
    )


def reference_alignment(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Return a text's alignment groups as (A ids, B ids) and links between overlapping tokens."""
    if not text or "▁" in text:
        return [], []
    tok_a, tok_b = tokenizers()
    encoding = tok_a.encode(" " + text, add_special_tokens=False)
    b_ids = tok_b.encode(text)
    pieces = (tok_b.id_to_piece(id_).replace("▁", " ").encode() for id_ in b_ids)
    a_ids = encoding.ids
    a_ends = [0, *accumulate(map(len, encoding.tokens))]
    b_ends = [
        0,
        *accumulate(
            1 if tok_b.is_byte(id_) else len(p) for id_, p in zip(b_ids, pieces)
        ),
    ]

    def slice_ids(ids: list[int], ends: list[int], start: int, end: int) -> list[int]:
        return ids[bisect_right(ends, start) - 1 : bisect_left(ends, end)]

    spans = pairwise(sorted({*a_ends} & {*b_ends}))
    groups = [
        (slice_ids(a_ids, a_ends, *span), slice_ids(b_ids, b_ends, *span))
        for span in spans
    ]
    a_spans = zip(a_ids, pairwise(a_ends))
    return groups, [
        (a, b) for a, span in a_spans for b in slice_ids(b_ids, b_ends, *span)
    ]


def format_groups(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_summary(rows: list[tuple]) -> list[tuple]:
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = {
        a_id: count for (a_id, _), count in sorted(counts.items(), key=lambda kv: kv[1])
    }
    return sort_null_safe(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups, links in aligned
    )


def edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(2, 100) + "▁" + generate_text(3, 100),
    ]
    return [
        *enumerate(texts),
        (None, generate_text(4, 30)),
        (7, generate_text(1, 200)),
        (7, generate_text(1, 200)),
    ]


@pytest.mark.parametrize("chunk_bytes, max_broadcast", [(1 << 16, 1 << 21), (5, 0)])
def test_result_is_independent_of_chunk_size_and_join_strategy(
    spark, chunk_bytes, max_broadcast
):
    rows = edge_case_rows()
    aligned = align_tokens(
        make_documents_df(spark, rows), chunk_bytes=chunk_bytes, fan_in=5
    )
    digest = aligned.group_digest().alias("digest")
    summary_df = aligned.summary(
        aligned.link_counts(), digest, max_broadcast=max_broadcast
    )
    assert sort_null_safe(summary_df.collect()) == reference_summary(rows)
    expected = [
        (doc_id, format_groups(reference_alignment(text)[0])) for doc_id, text in rows
    ]
    group_text_df = aligned.rows.select("doc_id", aligned.group_text())
    assert sort_null_safe(group_text_df.collect()) == sort_null_safe(expected)


def test_fragment_composition_is_associative_and_matches_full_range(spark):
    encoder = PairEncoder(
        *(ByteTokenizer.load(read_tokenizer_file(file)) for file in TOKENIZER_FILES)
    )
    text = " unbelievableness 日本語 1234567 antidisestablishmentarianism".encode()
    tokens = Tokens(*(column[0].as_py() for column in encoder.encode(pa.array([text]))))
    rng, rows = random.Random(2), []
    for _ in range(300):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=4))
        spans = [*pairwise(boundaries), (boundaries[0], boundaries[3])]
        rows.append([build_fragment(tokens, encoder, span) for span in spans])
    assert any(row[0][2].steps and row[1][0].steps for row in rows)

    df = spark.createDataFrame(
        rows, ", ".join(f"{name} {FRAGMENT_TYPE}" for name in "xyzw")
    )
    x, y, z, expected = map(F.col, "xyzw")
    matches = (compose(compose(x, y), z) == expected) & (
        compose(x, compose(y, z)) == expected
    )
    assert df.where(matches).count() == len(rows)


def test_whitespace_is_not_merged_across_adjacent_texts():
    encoder = PairEncoder(
        *(ByteTokenizer.load(read_tokenizer_file(file)) for file in TOKENIZER_FILES)
    )
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 9))) for _ in range(5000)
    ]
    columns = encoder.encode(pa.array([f" {text}".encode() for text in texts]))
    for text, *id_buffers in zip(
        texts, *(column.to_pylist() for column in columns[:2])
    ):
        expected = [sum(ids, []) for ids in zip(*reference_alignment(text)[0])]
        assert [memoryview(ids).cast("H").tolist() for ids in id_buffers] == expected


def test_word_cache_eviction_does_not_change_token_ids():
    tokenizer_pair = [
        ByteTokenizer.load(read_tokenizer_file(file)) for file in TOKENIZER_FILES
    ]
    default = PairEncoder(*tokenizer_pair)
    limited = PairEncoder(*tokenizer_pair, max_bytes=500)
    assert default.by_word
    for seed in range(5):
        texts = pa.array([f" {generate_text(seed, 80)}".encode(), b"", b" \xff"])
        assert limited.encode(texts) == default.encode(texts)
    assert default.encode(texts)[2].to_pylist()[1:] == [b"", None]


def test_summarizes_long_text_with_link_counts_from_another_corpus(spark):
    rows = [(1, generate_text(5, 60_000))]
    aligned = align_tokens(make_documents_df(spark, rows))
    empty = align_tokens(make_documents_df(spark, []))
    actual = aligned.summary(
        empty.link_counts(), aligned.group_digest().alias("digest")
    ).first()
    expected = reference_summary(rows)[0]
    assert tuple(actual) == (*expected[:5], 0, 0, expected[7])
    assert empty.summary(aligned.link_counts()).collect() == []


def test_rejects_tokenizer_that_drops_bytes(spark):
    with pytest.raises(ValueError, match="bytes"):
        align_tokens(make_documents_df(spark, []), tokenizer_a="word_bpe_49k.json")


def test_sample_corpus_matches_reference(spark, data_folder):
    rows = (
        plans.read_table(spark, data_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_null_safe(
        plans.token_alignments(spark, data_folder).collect()
    ) == reference_summary(rows)
