"""Tests for the maximum-entropy model: normalization, gradients, exact counts and held-out gain."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    WORDS,
    make_documents_df,
    generate_text,
    reference_split_words,
)
from tillbook.llm import plans
from tillbook.llm.arrays import GOLDEN_GAMMA, mix64
from tillbook.llm.language_model import (
    TrainingConfig,
    pack_counts,
    train_and_score,
    unpack_counts,
)
from tillbook.llm.maxent import MaxEnt, Sequences
from tillbook.llm.words import split_words

SMALL_TRAINING_CONFIG = TrainingConfig(width=9, hash_bits=12, steps=3, max_frequent=100)


def random_model() -> MaxEnt:
    rng = np.random.default_rng(0)
    weights = rng.normal(scale=0.5, size=(256, 3)).astype(np.float32)
    mass = rng.uniform(1, 9, (3, 3))
    return MaxEnt(((1,), (1, 2)), ((2,),), mass, rng.uniform(1, 9, (3, 3, 3)), weights)


def test_conditional_probabilities_sum_to_one():
    leaves = [
        (symbol, word) for symbol in range(9) for word in range(1 if symbol < 6 else 9)
    ]
    symbols, words = (
        np.array([[(4, 40), (7, 70), leaf] for leaf in leaves]).reshape(-1, 2).T
    )
    log_probs = random_model().log10_probabilities(
        Sequences(symbols, words, np.arange(0, 100, 3))
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, rel=1e-5)
    assert np.ptp(log_probs[::3]) < 1e-6, "a sequence does not see the one before it"


def test_feature_counts_estimate_gradient():
    model = random_model()
    sequence = np.array([4, 7, 1, 4], np.uint16)
    n_copies = 50_000
    counts = np.zeros((2, model.weights.size), np.int64)
    seeds = np.random.default_rng(1).integers(-(2**62), 2**62, n_copies)
    tiled = np.tile(sequence, n_copies)
    model.count_features(
        Sequences(tiled, tiled, np.arange(n_copies + 1) * 4), seeds, counts
    )
    batch = Sequences(sequence, sequence, np.array([0, 4]))

    def log_likelihood(weight_index: int, delta: float) -> float:
        weights = model.weights.copy()
        weights.flat[weight_index] += delta
        log_probs = replace(model, weights=weights).log10_probabilities(batch)
        return log_probs.sum() * math.log(10)

    numerical_gradient = [
        (log_likelihood(i, 0.01) - log_likelihood(i, -0.01)) / 0.02
        for i in range(counts.shape[1])
    ]
    assert (counts[0] - counts[1]) / n_copies == pytest.approx(
        numerical_gradient, abs=0.015
    )


@pytest.mark.parametrize("largest", [15, 16, 2**32 - 1])
def test_packed_counts_round_trip(largest):
    counts = np.array([[0, 15, largest], [largest, 1, 14]], np.uint32)
    assert np.array_equal(unpack_counts(pack_counts(counts), 3), counts)


def test_counts_and_base_scores_are_exact_on_edge_cases(spark, spread_out):
    rows = [(n, generate_text(n, 40) + f" Rare{n // 2} the THE") for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, generate_text(63, 50_000)),
        rows[1],
        (None, "É é"),
    ]
    tokenized_docs = [[*reference_split_words(text), None] for _, text in rows]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for held_out, tokens in zip(held_out_mask, tokenized_docs)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    _, scores = train_and_score(
        make_documents_df(spark, rows), F.col("doc_id") % 3 == 0, SMALL_TRAINING_CONFIG
    )
    scores = scores.collect()
    assert len(scores) == len(rows)
    scores_by_id = {row.doc_id: row for row in scores}
    for (doc_id, _), held_out, tokens in zip(rows, held_out_mask, tokenized_docs):
        n_known = sum(token in counts for token in tokens)
        assert scores_by_id[doc_id][1:5] == (
            held_out,
            len(tokens),
            n_known,
            counts.total(),
        )
        expected_base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert scores_by_id[doc_id].base_score == pytest.approx(
            expected_base_score, rel=1e-9
        )
        assert -math.inf < scores_by_id[doc_id].score < 0


def test_trained_scores_match_reference(spark):
    rows = [(n, generate_text(n, 30) + f" only{n}") for n in range(40)] + [(40, None)]
    model, scores_df = train_and_score(
        make_documents_df(spark, rows), F.col("doc_id") % 4 == 0, SMALL_TRAINING_CONFIG
    )
    encoded = model.vocabulary.encode(
        make_documents_df(spark, rows).select("doc_id", "text")
    ).collect()
    symbols = {
        row.doc_id: np.frombuffer(row.symbols, "<u2").tolist() for row in encoded
    }
    word_hashes = {
        doc_id: [*(split_words(pa.array([text or ""])).hashes() % 2**32).tolist(), 0]
        for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id in word_hashes
        if doc_id % 4
        for token in zip(symbols[doc_id], word_hashes[doc_id])
    )
    assert model.maxent.leaf_mass.shape == (27, 9, 9)

    def tree_path(symbol: int, word: int) -> tuple:
        return divmod(symbol, 9) + (divmod(word % 81, 9) if symbol >= 54 else ())

    oov_pseudocounts = [
        ((symbol, word), 0.5 / 81) for symbol in range(54, 81) for word in range(81)
    ]
    mass = Counter()
    for token, count in [
        *((token, count + 0.5) for token, count in counts.items()),
        *oov_pseudocounts,
    ]:
        for level in range(len(tree_path(*token))):
            mass[tree_path(*token)[: level + 1]] += count
    internal_nodes = sorted(
        {(), *((n,) for n in range(9)), *(node[:-1] for node in mass)}
    )
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(internal_nodes, key=len))
    }

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def log10_probability(doc_id: int, pos: int) -> float:
        features = [
            (word_hashes[doc_id], template)
            for template in SMALL_TRAINING_CONFIG.templates
        ]
        features += [
            (symbols[doc_id], template)
            for template in SMALL_TRAINING_CONFIG.symbol_templates
        ]
        keys = []
        for template_id, (values, template) in enumerate(features, 1):
            key = hash64(template_id)
            for distance in template:
                key = key * int(GOLDEN_GAMMA) + (
                    values[pos - distance] + 1 if pos >= distance else 0
                )
            keys.append(hash64(key))
        token = symbols[doc_id][pos], word_hashes[doc_id][pos]
        probability = (counts[token] + 0.5) / mass[tree_path(*token)]
        for level, target_child in enumerate(tree_path(*token)):
            node = tree_path(*token)[:level]
            buckets = [(key ^ hash64(node_ids[node])) >> 52 for key in keys]
            logits = sum(
                model.maxent.weights[bucket] * model.maxent.unit for bucket in buckets
            )
            unnormalized_probs = [
                mass[(*node, child)] * math.exp(logits[child]) for child in range(9)
            ]
            probability *= unnormalized_probs[target_child] / sum(unnormalized_probs)
        return math.log10(probability)

    expected = {
        doc_id: sum(
            log10_probability(doc_id, pos) for pos in range(len(word_hashes[doc_id]))
        )
        for doc_id in word_hashes
    }
    assert dict(scores_df["doc_id", "score"].collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_distinguishes_rare_words_with_same_symbol(spark):
    phrases = ["rail station waits", "wild stallion runs"]
    texts = [generate_text(n, 400) for n in range(200)] + phrases * 60
    model, _ = train_and_score(
        make_documents_df(spark, list(enumerate(texts))),
        F.lit(False),
        SMALL_TRAINING_CONFIG,
    )
    eval_docs = ["rail station", "rail stallion", "station waits", "station runs"]
    eval_docs = make_documents_df(spark, list(enumerate(eval_docs))).select(
        "doc_id", "text"
    )
    station, stallion = model.vocabulary.encode(eval_docs).orderBy("doc_id").take(2)
    assert station.symbols == stallion.symbols
    scores = [row.score for row in model.score(eval_docs).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_weight_table_grows_with_vocabulary_up_to_memory_limit():
    sizes = [
        TrainingConfig(max_weights=1 << 26).table_rows(n)
        for n in (0, 100_000, 10**6, 10**9)
    ]
    assert sizes == [1 << 16, 1 << 17, 1 << 20, 1 << 20]


def make_periodic_text(seed: int) -> str:
    """Generate text that repeats every three words, a pattern only a skip-gram feature captures."""
    return " ".join(random.Random(seed).choices(WORDS[:20], k=3) * 10)


def test_learns_skip_gram_features_independently_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, make_periodic_text(n)) for n in range(1500)]
    )
    config = replace(SMALL_TRAINING_CONFIG, templates=((1,), (3,)), symbol_templates=())
    model, _ = train_and_score(docs_df, F.lit(False), config)
    repartitioned_model, _ = train_and_score(
        docs_df.repartition(5), F.lit(False), config
    )
    assert np.array_equal(model.maxent.weights, repartitioned_model.maxent.weights)

    words = make_periodic_text(-1).split()
    shuffled_words = random.Random(0).sample(words, 30)
    unseen_df = make_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(shuffled_words))]
    )
    ordered, shuffled = model.score(unseen_df).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > max(shuffled.score, ordered.base_score) + 15


def test_zero_weight_model_matches_base_model(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 4000)) for n in range(10)])
    _, scores_df = train_and_score(
        docs_df, F.col("doc_id") == 0, replace(SMALL_TRAINING_CONFIG, steps=1, rate=0)
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-4)
        for row in scores_df.collect()
    )


def test_handles_empty_training_set(spark):
    config = replace(SMALL_TRAINING_CONFIG, steps=1)
    assert (
        train_and_score(make_documents_df(spark, []), F.lit(False), config)[1].collect()
        == []
    )
    row = train_and_score(make_documents_df(spark, [(1, "a b")]), F.lit(True), config)[
        1
    ].first()
    assert row[2:5] == (3, 0, 0) and row.base_score == pytest.approx(0)


def test_outperforms_unigram_baseline_on_held_out_text(spark, data_folder):
    held_out_df = plans.language_model_scores(spark, data_folder).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.15
    )
