"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the table directory. All but the last preserve the
input columns, including extra ones, and empty input produces empty output. Texts are never
truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starcube.llm.corpus import transform_preserving_columns
from starcube.llm.decontamination import drop_contaminated
from starcube.llm.jaccard import drop_near_duplicates
from starcube.llm.pieces import encode_documents, load_vocabulary
from starcube.llm.quality import filter_by_quality
from starcube.llm.substring_dedup import cut_repeated_passages
from starcube.sources.scratch import (
    materialize,
    create_scratch_folder,
    released_scratch,
)
from starcube.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and all documents from hosts where most documents fail.

    Null and empty texts count as short. Duplicate rows are kept or dropped together, and nulls in
    other columns never cause a row to be dropped.
    """
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Only one row is kept among duplicate rows or tied ids, and null ids sort last. Texts without
    words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    `n_chars` is recomputed, and a document with all its words removed is dropped. Rows with the
    same id are not deduplicated against each other, null ids sort last, and null and empty texts
    are unchanged.
    """

    def remove_passages_and_recount(df: DataFrame) -> DataFrame:
        n_chars = length("text").cast(df.schema["n_chars"].dataType)
        return cut_repeated_passages(df).withColumn("n_chars", n_chars)

    return transform_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], remove_passages_and_recount
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled SentencePiece ids, seeded by its id; null text yields null ids."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_shared_passages),
    ("decontamination", drop_benchmark_overlaps),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared scratch folder, so losing an
    executor recomputes at most one stage. A stage's intermediate data is deleted once its output
    is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_folder = create_scratch_folder(spark, "pipeline")
    for _, stage in STAGES:
        with released_scratch(spark):
            docs = materialize(stage(spark, docs, sf_dir), checkpoint_folder)
    return docs
