"""Synthetic texts and DataFrames for testing the training-data operators."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "st")]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score kept row node document component_id length offset part label fingerprint".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of random synthetic words."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def replace_words(
    text: str, seed: int, num_edits: int, replacements: list[str] = WORDS
) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(replacements)
    return " ".join(words)


def reference_split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with extra columns to expose collisions with internal column names."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")


def sort_null_safe(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the lowest id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in rows if ids[r] is not None), default=None)
        for rows in components
    ]
