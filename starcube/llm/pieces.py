"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Segmentations are sampled by forward filtering and backward sampling over the piece lattice, with
probability proportional to the product of the piece probabilities raised to the power `alpha`
(Kudo, "Subword Regularization", 2018). Random numbers are derived from the row key, the seed and
the text position, so results do not depend on partitioning, batching or task retries.

Pieces never cross word boundaries, so a task runs the forward pass once per distinct word in a
batch and then samples a path for each occurrence. No shuffle is required.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from starcube.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    to_byte_buffer,
    propagate_nulls,
)
from starcube.llm.corpus import select_id_and_text, select_by_name
from starcube.llm.lattice import Lattice, Trie, advance_rng_states

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger chunks have a lower proportion of distinct words.
CHUNK_BYTES = 1 << 20

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece id, and the `prefix` prepended to every text."""

    spellings: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    prefix: bytes


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default from the TOKENIZER_DIR directory.

    Unigram model scores are log-probabilities. BPE models only have ranks, which are converted to
    probabilities using Zipf's law. The model's normalisation is not applied because it is lossy.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.vocab_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "only a model with byte fallback can encode every text without loss"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    pieces = {
        model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i for i in normal_ids
    }
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError("the model has pieces that reach from one word into the next")

    log_probs = np.array([model.get_score(i) for i in ids])
    if np.array_equal(log_probs, log_probs.round()):
        frequencies = 1 / np.arange(1, len(normal_ids) + 1)
        log_probs[normal_ids] = np.log(frequencies / frequencies.sum())
    id_to_bytes = {i: piece for piece, i in pieces.items()}
    id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
    return Vocabulary(
        spellings=pa.array([id_to_bytes.get(i, b"") for i in ids]),
        log_probs=log_probs,
        byte_ids=np.array(byte_ids, np.int32),
        trie=Trie.of(pieces),
        prefix=(
            b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
        ),
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, sampled `piece_ids`, `n_pieces` and a `lossless` round-trip flag per row.

    A smaller `alpha` produces longer and more varied segmentations. Change `seed` to resample, for
    example once per epoch. Segmentations with equal scores are equally likely.

    Null text produces null ids and empty text an empty list. Text is never truncated. Rows with the
    same id and text get the same piece ids, and a null id is treated like any other key. All rows
    are returned. Other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_weights = alpha * vocabulary.log_probs
        for batch in split_batches(batches, size=CHUNK_BYTES):
            texts = batch["text"].cast(pa.binary()).fill_null(b"")
            keys = batch["key"].to_numpy().view(np.uint64)
            ids = sample_pieces(texts, keys, vocabulary, log_weights)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": propagate_nulls(batch["text"], ids),
                    "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                    "lossless": pc.equal(decode_pieces(ids, vocabulary), texts),
                }
            )

    keyed_df = select_id_and_text(docs).withColumn(
        "key", xxhash64("doc_id", lit(seed).cast("long"))
    )
    schema = "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean"
    return keyed_df.mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `piece_ids`.

    Null `piece_ids` produce null text. Control ids, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD. All rows are returned, including those with
    null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = propagate_nulls(
                batch["ids"], decode_pieces(batch["ids"], vocabulary)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = col("piece_ids").cast("array<int>").alias("ids")
    ids_df = select_by_name(encoded_df, "doc_id", "piece_ids").select(
        col("doc_id").cast("long"), ids
    )
    decoded_df = ids_df.mapInArrow(decode_batches, "doc_id bigint, text binary")
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def sample_pieces(
    texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, log_weights: np.ndarray
) -> pa.Array:
    """Sample a list of piece ids for each binary text in a batch, seeded by its 64-bit key."""
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, b"")
    data, offsets = to_byte_buffer(pc.if_else(pc.equal(texts, b""), texts, prefixed))
    # Here a word includes its leading spaces.
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    n_words = np.diff(np.searchsorted(word_offsets, offsets))
    states = advance_rng_states(
        np.repeat(advance_rng_states(keys, -offsets[:-1]), n_words), word_offsets[:-1]
    )

    words = pa.record_batch(
        {"text": to_binary_array(data, word_offsets), "state": states}
    )
    chunks = split_batches([words], size=2 * CHUNK_BYTES)
    samples = [_sample_words(chunk, vocabulary, log_weights) for chunk in chunks]
    sampled_ids = np.concatenate([np.zeros(0, np.int32), *samples])
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return to_list_array(sampled_ids[piece_ends], np.searchsorted(piece_ends, offsets))


def decode_pieces(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of piece ids to bytes and strip the vocabulary prefix."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    data, offsets = to_byte_buffer(vocabulary.spellings.take(valid_ids))
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = to_binary_array(data, offsets[lengths_to_offsets(counts)])
    without_prefix = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), without_prefix, texts)


def _sample_words(
    words: pa.RecordBatch, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte of the words, or -1 if none does."""
    dict_encoded = words["text"].dictionary_encode()
    data, offsets = to_byte_buffer(dict_encoded.dictionary)
    lattice = Lattice(data, offsets, vocabulary.trie, vocabulary.byte_ids)
    word_ids = dict_encoded.indices.to_numpy()
    states = words["state"].to_numpy()
    edge_probs = lattice.filter_forward(log_weights)
    return lattice.sample_backward(
        edge_probs, offsets[word_ids], offsets[word_ids + 1], states
    )
