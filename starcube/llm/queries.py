"""Queries that run the operators on a folder of Parquet tables: `documents`, `benchmark`, `labels`.

Where an operator returns text, the query reports its SHA-256 hash instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from starcube.llm.decontamination import find_contamination
from starcube.llm.jaccard import SimilarityConfig, link_near_duplicates
from starcube.llm.language import identify_languages, train_language_model
from starcube.llm.pieces import encode_documents, load_vocabulary
from starcube.llm.quality import evaluate_quality
from starcube.llm.substring_dedup import remove_repeated_passages
from starcube.llm.suffix_dedup import remove_repeated_bytes
from starcube.llm.toxicity import score_toxicity, train_toxicity_model
from starcube.llm.words import normalize_whitespace
from starcube.sources.tables import read_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and which items it overlaps."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of four folds `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    fold = _assign_fold(4)
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(fold != 2))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return link_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.9))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing all duplicated 400-byte substrings."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing 13-word passages seen in earlier documents."""
    text_hash = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_hash)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds `held_out` from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    fold = _assign_fold(5)
    scores_df = score_toxicity(
        docs, train_toxicity_model(docs, labels.where(fold != 0))
    )
    return scores_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def sampled_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as sampled SentencePiece ids and report whether they round-trip."""
    return encode_documents(
        read_table(spark, folder, "documents"), load_vocabulary(model_path)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the rules."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold. Rows with a null id are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % n_folds
