"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage reads the previous stage's output and operates on whole documents. All but the last
preserve the input schema, including any extra columns. An empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import plans
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.minhash import MinHashConfig, drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Classify each row and drop low-quality documents, including null and empty texts."""
    return drop_low_quality(docs, plans.quality_model(docs, sf_dir), plans.MIN_QUALITY)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Classify each row and drop documents with toxic passages. Null and empty texts are kept."""
    return drop_toxic(docs, plans.toxicity_model(docs, sf_dir), plans.MAX_TOXICITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Empty texts are all kept."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 16-bit token ids. Null and empty texts yield only EOS."""
    return pack_documents(docs, plans.SEQUENCE_LENGTH, id_bytes=2, keep_cache=False)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
