"""Tests for the quality classifier: gradients, attention weights and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, sort_null_safe, generate_text, table
from tillbook.llm import plans
from tillbook.llm.learning import sample_by_label
from tillbook.llm.passages import N_STATISTICS, split_passages
from tillbook.llm.quality import (
    QualityModel,
    drop_low_quality,
    initial_weights,
    score_quality,
    train_quality,
)

# Synthetic spam, exactly one passage long.
SPAM = " ".join(["BUY!!! $$$ NOW!!! ###"] * 4)


def make_text_with_spam(seed: int, n_passages: int, spam_index: int) -> str:
    return f"{generate_text(seed, 16 * spam_index)} {SPAM} {generate_text(-seed, 16 * (n_passages - spam_index - 1))}"


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 16 * (n % 9 + 1))
                if n % 2
                else make_text_with_spam(n, 8, n % 7)
            ),
        )
        for n in range(300)
    ]
    rows += [(300, None), (301, ""), (None, SPAM), rows[0]]
    label_rows = [(n, n % 2) for n in range(302)] + [(None, 1), (5, None), (999, 0)]
    return train_quality(
        make_documents_df(spark, rows), labels(spark, label_rows), passage_words=16
    )


def test_scores_and_attention_match_reference(spark, model):
    texts = [generate_text(1, 40), make_text_with_spam(2, 5, 3), "one"]
    weights = model.weights
    for row in score_quality(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect():
        bags = split_passages(pa.array([texts[row.doc_id]]), model.passage_words)
        encodings, attention_scores = [], []
        for i, statistics in enumerate(bags.statistics):
            buckets = bags.buckets[bags.word_offsets[i] : bags.word_offsets[i + 1]]
            mean_embedding = sum(
                weights["embedding"][bucket] for bucket in buckets
            ) / len(buckets)
            scaled_stats = [
                min(max(z, -6), 6) for z in (statistics - model.centre) / model.spread
            ]
            encoding = np.tanh(
                [*mean_embedding, *scaled_stats] @ weights["encoder"]
                + weights["encoder_bias"]
            )
            gated = np.tanh(encoding @ weights["content"]) / (
                1 + np.exp(-encoding @ weights["gate"])
            )
            encodings.append(encoding)
            attention_scores.append(np.exp(gated @ weights["attention"]))
        attention = [score / sum(attention_scores) for score in attention_scores]
        pooled = sum(
            weight * encoding for weight, encoding in zip(attention, encodings)
        )
        logit = pooled @ weights["output"] + weights["output_bias"][0]
        assert row.attention == pytest.approx(attention, rel=1e-3)
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-3)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: rng.normal(scale=0.4, size=v.shape) for k, v in initial_weights(rng).items()
    }
    net = QualityModel(weights, np.zeros(N_STATISTICS), np.ones(N_STATISTICS), 16)
    bags = split_passages(
        pa.array([generate_text(1, 40), make_text_with_spam(2, 3, 1), "one"]), 16
    )
    targets = np.array([1, 0, 1])
    sample_weights = np.array([0.5, 2.0, 1.0])

    def loss() -> float:
        score = net.forward(bags).score
        return -sample_weights @ np.log(np.where(targets, score, 1 - score))

    for name, gradient in net.gradients(bags, targets, sample_weights).items():
        loss_before = loss()
        perturbation = rng.normal(scale=1e-7, size=gradient.shape)
        weights[name] += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_attention_locates_spam_passage_using_only_document_labels(spark, model):
    rows = [
        (spam_index, make_text_with_spam(1000 + spam_index, 10, spam_index))
        for spam_index in range(10)
    ]
    for spam_index, score, attention in score_quality(
        make_documents_df(spark, rows), model
    ).collect():
        assert score < 0.3 and np.argmax(attention) == spam_index
        assert sum(attention) == pytest.approx(1)


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    high_quality_rows = [
        (1, generate_text(1, 200_000)),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ]
    docs_df = make_documents_df(
        spark, [*high_quality_rows, (4, None), (5, ""), (6, " \n"), (7, SPAM)]
    )
    scores = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    assert [scores[doc_id][1:] for doc_id in (4, 5, 6)] == [(0.0, [])] * 3
    assert len(scores[1].attention) == 200_000 // 16

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_null_safe(
        filtered_df.select("doc_id", "text").collect()
    ) == sort_null_safe(high_quality_rows)
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = train_quality(make_documents_df(spark, []), labels(spark, []))
    assert (
        score_quality(make_documents_df(spark, [(1, SPAM)]), untrained_model)
        .first()
        .score
        == 0.5
    )


def test_sampling_caps_rows_per_label_and_skips_conflicting_labels(spark):
    docs_df = make_documents_df(spark, [(n, "text") for n in range(30)] * 2)
    labels_df = labels(spark, [(n, int(n < 24)) for n in range(40)] + [(0, 0), (1, 1)])
    sample = sample_by_label(docs_df, labels_df, "quality", per_label=10)
    assert dict(sample.rows.groupBy("label").count().collect()) == {0: 6, 1: 10}
    assert sample.totals.tolist() == [6, 23]


def test_held_out_accuracy(spark, data_folder):
    labels_df = plans.read_table(spark, data_folder, "labels")
    held_out_df = (
        plans.quality_scores(spark, data_folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97
