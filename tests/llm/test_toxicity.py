"""Tests for the maximal segment scan and calibrated toxicity scorer. The insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_null_safe,
    generate_text,
    table,
)
from tillbook.llm import plans
from tillbook.llm.lexicon import CAUTION, CONFIDENCE_Z, PRIOR, STEM_BYTES, count_terms
from tillbook.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity,
)
from tillbook.llm.words import split_terms

INSULTS = ["zorblax", "quimwit", "xanfrog", "yelpwort"]
TOXIC_TEXT = "Zorblax, you QUIMWIT xanfrog!"
NEUTRAL_TEXT = "wombat xylophone yodel zeppelin"


def brute_force_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    right_segments = brute_force_segments(scores[b:], offset + b)
    return [
        *brute_force_segments(scores[:a], offset),
        (offset + a, b - a, sum(scores[a:b])),
        *right_segments,
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(deadline=None, database=None, max_examples=500)
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insult_counts = [rng.randint(2, 5) * (n < 60) for n in range(400)]
    rows = [
        (n, replace_words(generate_text(n, 150), n, count, INSULTS))
        for n, count in enumerate(insult_counts)
    ]
    duplicate_rows = [(n, f"{NEUTRAL_TEXT} {rows[0][1]}") for n in range(400, 600)]
    label_rows = [(n, int(n < 60 or n >= 400)) for n in range(600)] + [
        (600, 0),
        (601, None),
        (None, 1),
    ]
    edge_case_rows = [(600, None), (601, ""), (None, TOXIC_TEXT), rows[70]]
    return train_toxicity(
        make_documents_df(spark, rows + duplicate_rows + edge_case_rows),
        labels(spark, label_rows),
    )


def test_term_log_odds_match_reference(spark):
    rng = random.Random(1)
    inflections = [
        insult + suffix
        for insult in INSULTS
        for suffix in ("", "", "", "s", "ed", "ly")
    ]
    texts = [
        replace_words(
            generate_text(n, 30), n, 3 if n < 60 else int(n % 20 == 0), inflections
        )
        for n in range(300)
    ]
    rows = [(text, int(n < 60), rng.randrange(5), 1.0) for n, text in enumerate(texts)]
    counts = count_terms(
        spark.createDataFrame(rows, "text string, label int, fold int, weight double")
    )

    def extract_keys(text: str) -> set:
        return {
            key for word in text.split() for key in (word, word.encode()[:STEM_BYTES])
        }

    doc_freq = Counter(key for text in texts for key in extract_keys(text))
    words = sorted(
        key for key in doc_freq if isinstance(key, str) and doc_freq[key] > 1
    )

    def reference_weights(held_out_fold: int | None) -> list[float]:
        train_rows = [row for row in rows if row[2] != held_out_fold]
        clean_counts, toxic_counts = (
            Counter(k for r in train_rows if r[1] == y for k in extract_keys(r[0]))
            for y in (0, 1)
        )
        base_log_odds = math.log(
            (toxic_counts.total() + 1) / (clean_counts.total() + 1)
        )

        def estimate_weight(key, prior_mean: float, z_score: float) -> float:
            prior_prob = 1 / (1 + math.exp(-base_log_odds - prior_mean))
            a = toxic_counts[key] + PRIOR * prior_prob
            b = clean_counts[key] + PRIOR * (1 - prior_prob)
            weight = (
                math.log(a / b) - base_log_odds - z_score * math.sqrt(1 / a + 1 / b)
            )
            return weight if weight >= CONFIDENCE_Z else 0

        stem_weights = (
            estimate_weight(word.encode()[:STEM_BYTES], 0, CAUTION) for word in words
        )
        return [
            max(estimate_weight(w, 0, CAUTION), min(estimate_weight(w, s, 0), s))
            for w, s in zip(words, stem_weights)
        ]

    for fold in (None, 0, 4):
        actual = counts.lexicon(fold).weigh(split_terms(pa.array([" ".join(words)])))
        assert (
            actual == pytest.approx(reference_weights(fold))
            and np.count_nonzero(actual) > 10
        )


def test_e_values_and_score_match_reference(spark, model):
    text = f"{generate_text(1, 20)} {TOXIC_TEXT} {generate_text(2, 90)} zorblax xanfrog {generate_text(3, 9)}"
    scores = (model.lexicon.weigh(split_terms(pa.array([text]))) - model.drift).tolist()
    all_e_values = [
        model.rate
        * len(scores)
        * math.exp(-model.decay * (score - CONFIDENCE_Z + model.drift))
        for *_, score in brute_force_segments(scores)
    ]
    e_values = [value for value in all_e_values if value < model.max_e_value]
    log_odds = model.curve[0] + model.curve[1] * math.log(
        1 - sum(map(math.log, e_values))
    )
    _, score, passages = score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert [passage.e_value for passage in passages] == pytest.approx(e_values) != []
    assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 100_000)} {TOXIC_TEXT} {generate_text(2, 50_000)} {TOXIC_TEXT}"
    _, score, passages = score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert score > 0.5
    assert [passage[:2] for passage in passages] == [(100_000, 4), (150_004, 4)]


def test_e_value_scales_with_text_length(spark, model):
    rows = [
        (size, f"{TOXIC_TEXT} {generate_text(1, size - 4)}") for size in (100, 10_000)
    ]
    short_doc, long_doc = (
        score_toxicity(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert long_doc.passages[0].e_value == pytest.approx(
        100 * short_doc.passages[0].e_value
    )
    assert long_doc.score < short_doc.score


def test_handles_edge_cases_inflections_and_cooccurring_neutral_terms(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 200_000)),
        (4, NEUTRAL_TEXT),
        (4, NEUTRAL_TEXT),
    ]
    clean_rows.append((None, generate_text(5, 80)))
    toxic_rows = [
        (6, TOXIC_TEXT),
        (6, TOXIC_TEXT),
        (None, TOXIC_TEXT),
        (7, "zorblaxes and quimwits and xanfrogs"),
    ]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_null_safe(
        filtered_df.select("doc_id", "text").collect()
    ) == sort_null_safe(clean_rows)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_untrained_model_drops_no_documents(spark):
    untrained_model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert (
        drop_toxic(make_documents_df(spark, [(1, TOXIC_TEXT)]), untrained_model).count()
        == 1
    )


def test_held_out_accuracy(spark, data_folder):
    labels_df = plans.read_table(spark, data_folder, "labels")
    held_out_df = (
        plans.toxicity_scores(spark, data_folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.95
