"""Pipelines that run the operators with production parameters on the tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.alignment import align_tokens
from tillbook.llm.chat import format_conversations, extract_loss_text
from tillbook.llm.chat_template import INSTRUCT
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.embeddings import GraphSearchConfig, find_similar_vectors
from tillbook.llm.extraction import extract_main_text, train_extractor
from tillbook.llm.language_model import train_and_score
from tillbook.llm.minhash import MinHashConfig, find_near_duplicates
from tillbook.llm.packing import pack_pieces
from tillbook.llm.page_labels import label_pages
from tillbook.llm.quality import QualityModel, score_quality, train_quality
from tillbook.llm.repeats import RepeatSearchConfig, remove_repeats
from tillbook.llm.revisits import resolve_revisits
from tillbook.llm.tokenizing import tokenize_pieces
from tillbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillbook.llm.warc import parse_records

SEQUENCE_LENGTH = 2048
MIN_QUALITY = 0.3
MAX_TOXICITY = 0.5


def read_table(spark: SparkSession, data_folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data folder."""
    return spark.read.parquet(f"{data_folder}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def quality_model(documents: DataFrame, data_folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labels, holding out fold 0."""
    return train_quality(
        documents, _read_training_labels(documents.sparkSession, data_folder)
    )


def toxicity_model(documents: DataFrame, data_folder: str) -> ToxicityModel:
    """Train the toxicity scorer on the folder's labels, holding out fold 0."""
    return train_toxicity(
        documents, _read_training_labels(documents.sparkSession, data_folder)
    )


def _read_training_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "labels").where(~in_fold(0))


def _select_predictions(
    scored: DataFrame, threshold: float, detail_col: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted, detail_col
    )


def packed_pieces(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = tokenize_pieces(
        read_table(spark, data_folder, "documents"), capacity=SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item."""
    results = find_contamination(
        read_table(spark, data_folder, "documents"),
        read_table(spark, data_folder, "benchmark"),
    )
    return results.withColumn("n_tiles", F.size("tiles")).drop("tiles")


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's quality and top-attention passage (1-based). Fold 0 is held out."""
    documents = read_table(spark, data_folder, "documents")
    scored = score_quality(documents, quality_model(documents, data_folder))
    top_passage = F.expr(
        "array_position(attention, array_max(attention)) AS decisive_passage"
    )
    return _select_predictions(scored, MIN_QUALITY, top_passage)


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's toxicity score and significant passage count. Fold 0 is held out."""
    documents = read_table(spark, data_folder, "documents")
    scored = score_toxicity(documents, toxicity_model(documents, data_folder))
    return _select_predictions(
        scored, MAX_TOXICITY, F.size("passages").alias("n_passages")
    )


def near_duplicate_texts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_table(spark, data_folder, "documents")
    return find_near_duplicates(documents, MinHashConfig(threshold=0.85))


def main_texts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each web page's main text with a model trained on labels generated from the crawl."""
    pages = read_table(spark, data_folder, "pages")
    extracted = extract_main_text(pages, train_extractor(label_pages(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def near_duplicate_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_table(spark, data_folder, "embeddings")
    return find_similar_vectors(embeddings, GraphSearchConfig(threshold=0.98))


def language_model_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's log probability under a corpus-trained model. Fold 1 is held out."""
    _, scores = train_and_score(read_table(spark, data_folder, "documents"), in_fold(1))
    return scores


def token_alignments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical that is."""
    aligned = align_tokens(read_table(spark, data_folder, "documents"))
    return aligned.summary(
        aligned.link_counts(), aligned.group_digest().alias("groups_sha256")
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize each document after removing repeats of earlier substrings of 100 bytes or more."""
    deduplicated = remove_repeats(
        read_table(spark, data_folder, "documents"), RepeatSearchConfig(min_length=100)
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Return digests of the turns and loss-span text, both parsed back from the formatted text."""
    parsed = format_conversations(conversations, INSTRUCT).withColumns(
        {
            "turns": INSTRUCT.parse(F.col("text")),
            "learned": extract_loss_text(F.col("text"), F.col("loss_spans"), INSTRUCT),
        }
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "n_escaped",
        "round_trip",
    )


def revisit_digests(records: DataFrame) -> DataFrame:
    """Return the outcome, merged headers and payload checksum of each raw WARC revisit record."""
    return resolve_revisits(parse_records(records)).selectExpr(
        "* EXCEPT (http_headers, payload)",
        r"array_join(transform(http_headers, h -> concat(h.name, ': ', h.value)), '\n') AS headers",
        "bigint(octet_length(payload)) AS payload_bytes",
        "crc32(payload) AS payload_crc32",
    )
