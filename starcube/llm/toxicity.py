"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is a binary indicator for a hashed n-gram, multiplied by its log-count ratio between
toxic and non-toxic texts (Wang and Manning, "Baselines and Bigrams", 2012). Only n-grams with a
statistically significant ratio are used, because a long text has thousands of uninformative ones
whose noise would outweigh its few abusive words. Counting and fitting both run on Spark over all
labelled rows. Duplicates add no new evidence, so in both steps a group of exact or near duplicates
has a total weight of about one text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from starcube.llm.arrays import count_unique_values, to_list_array, split_batches
from starcube.llm.char_grams import CharNgramHasher
from starcube.llm.copy_weights import with_duplicate_weights
from starcube.llm.corpus import select_id_and_text, select_by_name, workspace
from starcube.llm.tallies import sum_cell_weights
from starcube.operators.joins import lookup
from starcube.sources.scratch import materialize

# Broadcast up to this many labels to avoid shuffling the corpus.
MAX_BROADCAST_LABELS = 2_000_000
# Always use this many top n-grams, even if there are too few labels for any to be significant.
MIN_FEATURES = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: log-odds are `intercept` plus the `weights` of the `buckets` in a text."""

    grams: CharNgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(3, 6, bits=21),
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the documents that `labels` marks, by `doc_id`, as `toxic` (1) or not (0).

    Labels with a null id or value are dropped. An id with conflicting labels is treated as toxic,
    and all its rows are used. Exact and near duplicates with the same label share the weight of one
    text. A null or empty text has no n-grams. Unless both classes are present, the model scores
    every text with the smoothed, weighted toxic prior. With no labelled rows, it predicts every
    text as non-toxic.
    """
    with workspace(docs.sparkSession, "toxicity") as scratch_dir:
        labelled = materialize(_join_labels(docs, labels, scratch_dir), scratch_dir)
        labelled = with_duplicate_weights(labelled, scratch_dir)
        weight = col("weight")
        n_texts, n_toxic = labelled.agg(
            F.sum(weight), F.sum(weight * col("label"))
        ).first()
        buckets, log_ratios = _select_informative_buckets(labelled, hasher)
        if not len(buckets):
            log_odds = (
                math.log((n_toxic + 1) / (n_texts - n_toxic + 1))
                if n_texts
                else -math.inf
            )
            return ToxicityModel(hasher, buckets, log_ratios, log_odds)
        features = materialize(
            _build_features(labelled, hasher, buckets, log_ratios), scratch_dir
        )
        # Standardising the features would undo their scaling.
        regression = LogisticRegression(
            regParam=l2_penalty / n_texts,
            standardization=False,
            tol=1e-4,
            weightCol="weight",
        )
        lr_model = regression.fit(features)
    return ToxicityModel(
        hasher,
        buckets,
        lr_model.coefficients.toArray() * log_ratios,
        lr_model.intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if score >= `threshold`).

    Only the text is used, and it is never truncated. A null or empty text is scored from the
    intercept alone. Every row is returned, including those with a null or duplicate id. Other
    columns are ignored, and empty input gives empty output.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, feature_indices in _iter_bucket_matches(
            batches, model.grams, model.buckets
        ):
            log_odds = model.intercept + np.bincount(
                rows, model.weights[feature_indices], len(batch)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": (1 + np.tanh(log_odds / 2)) / 2}
            )

    scores = select_id_and_text(docs).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _join_labels(docs: DataFrame, labels: DataFrame, scratch_dir: str) -> DataFrame:
    label = F.max((col("toxic").cast("int") != 0).cast("long")).alias("label")
    valid_labels = select_by_name(labels, "doc_id", "toxic").dropna()
    valid_labels = materialize(valid_labels.groupBy("doc_id").agg(label), scratch_dir)
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        return (
            select_id_and_text(docs)
            .join(broadcast(valid_labels), "doc_id")
            .select("text", "label")
        )
    return lookup(select_id_and_text(docs), valid_labels, ["doc_id"]).select(
        "text", "label"
    )


def _select_informative_buckets(
    labelled: DataFrame, hasher: CharNgramHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that discriminate between the classes, and their log-count ratios."""

    def get_row_cell_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, buckets = _deduplicate_pairs(hasher.of(batch["text"]))
        return rows, batch["label"].to_numpy()[rows] << hasher.bits | buckets

    counts = sum_cell_weights(
        labelled, get_row_cell_pairs, 2 * hasher.n_buckets
    ).reshape(2, -1)
    if not counts.any(axis=1).all():
        return np.zeros(0, np.int64), np.zeros(0)
    observed_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, observed_buckets]
    class_shares = counts.sum(axis=1, keepdims=True) / counts.sum()
    # Log-likelihood ratio test against equal rates. About one in n buckets exceeds log n by chance.
    observed_to_expected = np.where(counts > 0, counts, 1) / (
        class_shares * counts.sum(axis=0)
    )
    llr = (counts * np.log(observed_to_expected)).sum(axis=0)
    n_features = max(
        np.count_nonzero(llr > math.log(len(observed_buckets))), MIN_FEATURES
    )
    top_indices = np.argsort(-llr, kind="stable")[:n_features]
    log_clean, log_toxic = np.log(counts[:, top_indices] / class_shares + 1)
    return observed_buckets[top_indices], log_toxic - log_clean


def _build_features(
    labelled: DataFrame,
    hasher: CharNgramHasher,
    buckets: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, feature_indices in _iter_bucket_matches(
            batches, hasher, buckets
        ):
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            sparse_vector = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(buckets), np.int32),
                "indices": to_list_array(feature_indices.astype(np.int32), offsets),
                "values": to_list_array(log_ratios[feature_indices], offsets),
            }
            column = pa.record_batch(sparse_vector).to_struct_array()
            yield batch.select(["label", "weight"]).append_column("features", column)

    schema = (
        StructType()
        .add("label", "long")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    return labelled.mapInArrow(vectorize, schema)


def _iter_bucket_matches(
    batches: Iterable[pa.RecordBatch], hasher: CharNgramHasher, buckets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each sub-batch with its distinct (row, index into `buckets`) pairs."""
    bucket_to_index = np.full(hasher.n_buckets, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    for batch in split_batches(batches):
        pairs = (
            (rows, bucket_to_index.take(hashes))
            for rows, hashes in hasher.of(batch["text"])
        )
        yield batch, *_deduplicate_pairs(
            (rows[idx >= 0], idx[idx >= 0]) for rows, idx in pairs
        )


def _deduplicate_pairs(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, value) pairs. Long texts are deduplicated incrementally."""
    keys = [np.zeros(0, np.int64)]
    for rows, values in chunks:
        keys.append(rows << 32 | values)
        if len(keys) > 64:
            keys = [count_unique_values(np.concatenate(keys))[0]]
    distinct_keys, _ = count_unique_values(np.concatenate(keys))
    return distinct_keys >> 32, distinct_keys & 0xFFFFFFFF
