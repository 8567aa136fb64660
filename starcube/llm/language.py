"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in a single pass over the labelled texts. The log-probability matrix has a
fixed number of buckets and a capped number of languages, and is broadcast. Scoring multiplies it by
each batch's sparse n-gram count matrix and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from starcube.llm.arrays import split_batches, find_runs
from starcube.llm.char_grams import CharNgramHasher
from starcube.llm.corpus import select_id_and_text, select_by_name
from starcube.llm.tallies import count_cells

UNDETERMINED = "und"
# Maximum model size (languages x buckets), which caps the broadcast at 128 MB.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and per-bucket log-probabilities for each language."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(1, 4, bits=17),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the `text` of every row with a non-null `lang`, without deduplicating.

    A null or empty text contributes only to its language's prior. If no row has a language, the
    model is empty.
    """
    train_df = select_by_name(labelled_df, "text", "lang").where(isnotnull("lang"))
    max_languages = MAX_MODEL_CELLS // hasher.n_buckets
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need n-grams of fewer than {hasher.bits} bits"
        )
    languages = list(doc_counts)

    def compute_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        return (
            lang_indices[rows] << hasher.bits | buckets
            for rows, buckets in hasher.of(batch["text"])
        )

    counts = count_cells(
        train_df, compute_cell_indices, len(languages) * hasher.n_buckets
    ).reshape(-1, hasher.n_buckets)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * hasher.n_buckets
    log_probs = np.log((counts + smoothing) / totals).astype(np.float32)
    # Ignore n-grams unseen in training, which would favour the language with the least text.
    log_probs[:, ~counts.any(axis=0)] = 0
    n_docs = np.array(list(doc_counts.values()), float)
    return LanguageModel(hasher, languages, np.log(n_docs / n_docs.sum()), log_probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and posterior probability `score`.

    Only the text is used, and it is never truncated. Texts that are null or contain no letters get
    `und` with a score of 0, as do all texts if the model is empty. Ties go to the language that
    sorts first. Every row is returned, even with a null or duplicate id. Other columns are ignored,
    and empty input gives empty output.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(model.log_probs)
    hasher = model.grams
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    # All n-gram orders cover the same characters, so average over them to avoid double counting.
    n_orders = hasher.longest - hasher.shortest + 1

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            label_indices = np.full(len(batch), len(labels) - 1)
            scores = np.zeros(len(batch))
            if len(log_priors):
                is_scorable = np.asarray(batch["has_letter"])
                log_likelihoods = _compute_log_likelihoods(
                    batch["text"].filter(is_scorable), hasher, broadcast_log_probs.value
                )
                log_joint = log_priors[:, None] + log_likelihoods / n_orders
                label_indices[is_scorable] = log_joint.argmax(axis=0)
                scores[is_scorable] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                    axis=0
                )
            predictions = {
                "lang_pred": pa.array(labels).take(label_indices),
                "score": scores,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | predictions)

    has_letter = coalesce(col("text").rlike(r"\p{L}"), lit(False))
    texts = select_id_and_text(docs).withColumn("has_letter", has_letter)
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _compute_log_likelihoods(
    texts: pa.Array, hasher: CharNgramHasher, log_probs: np.ndarray
) -> np.ndarray:
    """Multiply `log_probs` by the sparse bucket-by-text matrix of n-gram counts."""
    log_likelihoods = np.zeros((len(log_probs), len(texts)))
    for rows, buckets in hasher.of(texts):
        starts, _ = find_runs(rows)
        ngram_log_probs = log_probs.take(buckets, axis=1)
        log_likelihoods[:, rows[starts]] += np.add.reduceat(
            ngram_log_probs, starts, axis=1, dtype=np.float64
        )
    return log_likelihoods
