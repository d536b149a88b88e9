"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_null_safe,
    reference_component_ids,
    generate_text,
    reference_split_words,
)
from tillbook.llm import plans
from tillbook.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    build_lsh_entries,
)
from tillbook.llm.set_links import confirm_links
from tillbook.llm.shingles import half_keys, shingle_sets


def shingles(text: str | None) -> set[tuple]:
    words = reference_split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))
    }


def similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]


def brute_force_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]
    component_ids = reference_component_ids(ids, similar_pairs(sets, threshold_pct))
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(ids, sets, component_ids)
    ]


def test_half_key_collision_rate_matches_theory():
    texts = [
        text
        for n in range(300)
        for text in (generate_text(n, 200), replace_words(generate_text(n, 200), n, 4))
    ]
    keys = half_keys(*shingle_sets(pa.array(texts), 5), count=24, hashes=4)
    sets = [shingles(text) for text in texts]
    expected = np.mean(
        [(len(a & b) / len(a | b)) ** 4 for a, b in zip(sets[::2], sets[1::2])]
    )
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(expected, abs=0.02)


def test_lsh_table_keys_are_pairs_of_shared_half_keys(spark):
    assert MinHashConfig(0.85).n_half_keys == 24
    rows = [(1, 1, [1, 2, 4, 8]), (2, 1, [1, 2, 4, 16]), (3, 1, [1, 32, 64, 128])]
    nodes_df = spark.createDataFrame(
        rows, "node long, copies long, half_keys array<long>"
    )
    entries = build_lsh_entries(nodes_df).select("node", "table_key").collect()
    assert sorted(entries) == [(node, key) for node in (1, 2) for key in (3, 5, 6)]


def test_clusters_chains_and_edge_cases_match_brute_force(spark, spread_out):
    base_text = generate_text(0, 150)
    chain = [generate_text(1, 100)]
    for step in range(25):
        chain.append(replace_words(chain[-1], step, 1))
    texts = [
        replace_words(base_text, seed, seed % 5 + 1, ["the"]) for seed in range(250)
    ]
    texts += chain + [base_text] * 150
    # These pairs share 17 and 16 of 20 shingles: exactly at the threshold and just below it.
    texts += [
        generate_text(2, 24),
        generate_text(2, 21),
        generate_text(3, 24),
        generate_text(3, 20),
    ]
    texts += [None, None, "", " \n", "Two words", "two\tWORDS", "two", "É a", "é a"]
    texts += [
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), 0, 200),
        generate_text(4, 30_000),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, generate_text(5, 30)),
        (None, base_text),
        (None, generate_text(6, 9)),
    ]

    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(0.85, block_size=16)
    )
    assert sort_null_safe(result_df.collect()) == sort_null_safe(
        brute_force_dedup(rows, 85)
    )


def test_links_outliers_despite_dissimilar_leader_and_small_blocks(spark):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(16), rng.randint(8, 13))) | {100 + n // 2}
        for n in range(120)
    ]
    members_df = spark.createDataFrame(
        [(0, n) for n in range(120)], "leader long, node long"
    )
    rows = [(node, sorted(shingle_set)) for node, shingle_set in enumerate(sets)]
    shingles_df = spark.createDataFrame(rows, "node long, shingles array<long>")

    links = confirm_links(
        members_df, shingles_df, Fraction(68, 100), block_size=10
    ).collect()
    expected = reference_component_ids(list(range(120)), similar_pairs(sets, 68))
    assert 10 < len(set(expected)) < 110
    assert reference_component_ids(list(range(120)), links) == expected


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(0, 200)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
    ]
    docs_df = make_documents_df(
        spark,
        [*expected, (1, text), (2, replace_words(text, 0, 1)), (None, text), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_null_safe(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_null_safe(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_folder):
    rows = (
        plans.read_table(spark, data_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = plans.near_duplicate_texts(spark, data_folder).collect()
    assert sort_null_safe(actual) == sort_null_safe(brute_force_dedup(rows, 85))
