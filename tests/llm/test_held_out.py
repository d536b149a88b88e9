"""Test for data leakage: classifier scores must depend only on texts and training labels."""

import pytest
from pyspark.sql import functions as F

from tillbook.llm import plans


@pytest.fixture(scope="module")
def altered_folder(spark, data_folder, tmp_path_factory) -> str:
    """Copy the sample data with held-out labels flipped and dummy language and source values."""
    folder = tmp_path_factory.mktemp("altered")
    flipped_labels = {
        name: F.when(plans.in_fold(0), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    overrides = {
        "labels": flipped_labels,
        "documents": {"lang": F.lit("xx"), "source": F.lit("x")},
    }
    for name, columns in overrides.items():
        df = plans.read_table(spark, data_folder, name).withColumns(columns)
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("plan", [plans.quality_scores, plans.toxicity_scores])
def test_scores_ignore_held_out_labels_and_metadata(
    spark, data_folder, altered_folder, plan
):
    original_scores, altered_scores = (
        dict(plan(spark, folder)["doc_id", "score"].collect())
        for folder in (data_folder, altered_folder)
    )
    assert altered_scores == pytest.approx(original_scores, rel=1e-4)
