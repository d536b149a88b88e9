"""Tests for vectorized tokenization and word hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_split_words
from tillbook.llm.shingles import shingle_sets
from tillbook.llm.texts import iter_text_slices, with_text_columns
from tillbook.llm.words import split_terms, split_words

TEXTS = st.lists(st.none() | st.text("aAbé\0 \t\n\x0b\xa0", max_size=90), max_size=8)


def to_word_lists(words) -> list[list[bytes]]:
    tokens = [
        bytes(words.data[start:][:size])
        for start, size in zip(words.starts, words.lengths)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_match_regex_reference_and_hash_without_collisions(texts):
    texts = [*texts, "x" * 70 + "a " + "x" * 70 + "b"]
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert to_word_lists(words) == [reference_split_words(text) for text in texts]

    tokens = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingle_set_sizes_match_distinct_ngram_counts(texts):
    _, offsets = shingle_sets(pa.array(texts, pa.string()), 3)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = reference_split_words(text)
        starts = range(max(len(words) - 2, 1 if words else 0))
        assert end - start == len({tuple(words[i : i + 3]) for i in starts})


def test_terms_ignore_case_and_punctuation_in_any_script():
    actual = to_word_lists(
        split_terms(pa.array(["“ÉTÉ”—it's 42°!", None, "日本語。ok"]))
    )
    assert [[term.decode() for term in terms] for terms in actual] == [
        ["été", "it", "s", "42"],
        [],
        ["日", "本", "語", "ok"],
    ]


def test_split_terms_handles_invalid_utf8():
    invalid_utf8 = pa.array([b"Good \xff\xfe word \xe3"], pa.binary()).view(pa.string())
    assert to_word_lists(split_terms(invalid_utf8)) == [[b"good", b"word"]]


def test_slices_respect_text_boundaries():
    texts = pa.array(["aa", None, "bb", "c" * 50, "d"])
    assert list(iter_text_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array) -> list:
        return [pa.repeat(texts.get_total_buffer_size(), len(texts))]

    df = spark.range(0, 400, 1, 1).selectExpr("repeat('x', 100000) AS text")
    assert (
        with_text_columns(df, get_batch_bytes, "size long").groupBy().max().first()[0]
        < 10**7
    )
