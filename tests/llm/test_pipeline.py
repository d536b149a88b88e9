"""Tests for each corpus pipeline stage, using the sample corpus plus injected documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, replace_words
from tillbook.llm import plans
from tillbook.session import materialize


def test_each_stage_removes_expected_documents(spark, data_folder):
    sample_df = plans.read_table(spark, data_folder, "documents")
    labelled_df = sample_df.join(
        plans.read_table(spark, data_folder, "labels"), "doc_id"
    )
    clean_rows = labelled_df.where(
        "quality = 1 AND toxic = 0 AND text IS NOT NULL"
    ).collect()
    # Reverse the word order to get new texts. The low-quality and toxic content is synthetic.
    long_docs = [
        row.text.split()
        for row in clean_rows
        if row.lang == "en" and len(row.text) > 2000
    ]
    a, b, c, d = list(dict.fromkeys(" ".join(reversed(words)) for words in long_docs))[
        :4
    ]
    benchmark_text = plans.read_table(spark, data_folder, "benchmark").first().text
    injected_by_stage = {
        "quality": [(-1, "!! ".join(a.upper().split())), (-2, None), (-3, "")],
        "toxicity": [(-4, f"{b} you stupid worthless idiot")],
        "near_dedup": [(-5, c), (-5, c), (-6, replace_words(c, 0, 2))],
        "decontamination": [(-7, f"{d}\n{benchmark_text}")],
    }
    injected_df = make_documents_df(
        spark, [(-9, c), (None, a), *sum(injected_by_stage.values(), [])]
    )
    docs_df = sample_df.unionByName(injected_df, allowMissingColumns=True)
    assert set(CONFLICTING_COLUMNS) < set(docs_df.columns)

    expected_ids = {
        doc_id for rows in injected_by_stage.values() for doc_id, _ in rows
    } | {-9, None}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_folder))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, remaining_ids = filtered_df, {
            row.doc_id for row in filtered_df.select("doc_id").collect()
        }
        expected_ids -= {doc_id for doc_id, _ in injected_by_stage[name]}
        assert {
            doc_id for doc_id in remaining_ids if doc_id is None or doc_id < 0
        } == expected_ids, name
        if name == "toxicity":
            assert sum(row.doc_id in remaining_ids for row in clean_rows) >= 0.98 * len(
                clean_rows
            )

    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_folder)
    assert {
        row[0] for row in sequences_df.select(F.explode("doc_ids")).collect()
    } == remaining_ids


def test_empty_tables_produce_no_sequences(spark, data_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = plans.read_table(spark, data_folder, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
