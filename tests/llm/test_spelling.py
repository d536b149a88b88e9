"""Tests for spelling variant grouping against a brute-force edit distance search."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import make_documents_df, sort_null_safe, table
from tillbook.llm.spelling import (
    _assign_buckets,
    count_words,
    group_variants,
    extract_words,
)


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_null_safe(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def vocabulary(spark, rows):
    return table(spark, list(rows), "word string, n long")


def test_resolves_preferred_forms_roots_and_ties(spark):
    counts = {
        "house": 40,
        "mouse": 40,
        "houses": 12,
        "housses": 6,
        "louse": 20,
        "horse": 21,
    }
    assert sort_null_safe(
        group_variants(vocabulary(spark, counts.items())).collect()
    ) == [
        ("horse", None, "horse", 21, 1, None),
        ("house", None, "house", 40, 4, None),
        ("houses", "house", "house", 12, 2, 40),
        ("housses", "houses", "house", 6, 1, 12),
        ("louse", "house", "house", 20, 2, 40),
        ("mouse", None, "mouse", 40, 2, None),
    ]


@pytest.mark.parametrize("max_bucket, block_size", [(1024, 128), (6, 4)])
def test_dense_vocabulary_matches_reference_for_any_word_length(
    spark, spread_out, max_bucket, block_size
):
    rng = random.Random(max_bucket)
    words = {"".join(rng.choices("aabé𝄞", k=rng.randrange(8))) for _ in range(1500)}
    words |= {"z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1499, "\0", "a\0"}
    counts = {word: 2 ** rng.randrange(8) for word in sorted(words)}
    variants_df = group_variants(
        vocabulary(spark, counts.items()), 2, max_bucket, block_size
    )
    assert sort_null_safe(variants_df.collect()) == reference_variants(counts)


def test_bucketing_avoids_all_pairs_comparison_for_shared_prefix(spark):
    words = [
        ("internationalis" + "".join(suffix), 3)
        for suffix in product("abcdefgh", repeat=4)
    ]
    words_df = spark.createDataFrame(words, "word string, n long")
    bucket_sizes = [
        row["count"]
        for row in _assign_buckets(words_df, 64).groupBy("bucket").count().collect()
    ]
    assert max(bucket_sizes) <= 64 and sum(bucket_sizes) <= 4 * len(words)
    assert {
        row.n_near for row in group_variants(words_df, max_bucket=64).collect()
    } == {4 * 7}


def test_word_extraction_handles_edge_cases(spark):
    rows = [
        (1, "Élans, ÉLANS élans;a×b÷c"),
        (1, "Élans"),
        (None, "STRAßE1straße\nstraßeŁ"),
    ]
    rows += [(2, None), (3, ""), (4, "tiny " * 50_000 + "a×b÷c a×b÷c")]
    words_df = extract_words(make_documents_df(spark, rows))
    assert Counter(row.word for row in words_df.collect())["élans"] == 1
    assert dict(count_words(words_df).collect()) == {
        "Élans": 3,
        "straße": 3,
        "a×b÷c": 3,
    }


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [("colour", 2), ("colour", 2), ("color", 8), (None, 9), ("colors", None)]
    assert sort_null_safe(group_variants(vocabulary(spark, rows)).collect()) == [
        ("color", None, "color", 8, 1, None),
        ("colour", "color", "color", 4, 1, 8),
    ]
    assert (
        group_variants(
            count_words(extract_words(make_documents_df(spark, [])))
        ).collect()
        == []
    )
