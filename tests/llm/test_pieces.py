"""Tests for sampled SentencePiece encoding: distribution, determinism and round trips."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starcube.llm import lattice
from starcube.llm.arrays import mix64
from starcube.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    decode_pieces,
    load_vocabulary,
    sample_pieces,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import row_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sample_segmentations(texts, vocabulary, alpha):
    keys = mix64(np.arange(1, len(texts) + 1, dtype=np.uint64))
    log_weights = alpha * vocabulary.log_probs
    return sample_pieces(pa.array(texts, pa.binary()), keys, vocabulary, log_weights)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.1), ("in  it", 0.2), ("sand", 0.0)]
)
def test_samples_follow_exact_segmentation_distribution(
    vocabulary, processor, text, alpha
):
    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁"), processor))
    weights = np.array(
        [np.exp(alpha * vocabulary.log_probs[list(path)].sum()) for path in paths]
    )
    counts = Counter(
        map(tuple, sample_segmentations([text] * 50_000, vocabulary, alpha).to_pylist())
    )
    assert set(counts) <= set(paths)
    frequencies = [counts[path] / 50_000 for path in paths]
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.008)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" a▁\né<s>"), max_size=5))
def test_any_text_round_trips_with_own_and_sentencepiece_decoders(
    vocabulary, processor, texts
):
    ids = sample_segmentations(texts, vocabulary, 0.2)
    assert decode_pieces(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [processor.decode(piece_ids) for piece_ids in ids.to_pylist()] == texts


@pytest.mark.parametrize("limit", [1, 7, 4096])
def test_per_section_sampling_matches_batched_sampling(vocabulary, monkeypatch, limit):
    texts = [
        "a" * 9000,
        " " * 5000,
        "é" * 99 + "о" * 3000,
        "there it is 梦龘",
        "",
        "a" * 9000,
    ]
    texts = [*(text.encode() for text in texts), b"the\xffre\xc3" * 9]
    monkeypatch.setattr(lattice, "LONG_SECTION_BYTES", 10**9)
    batched_ids = sample_segmentations(texts, vocabulary, 0.2)
    monkeypatch.setattr(lattice, "LONG_SECTION_BYTES", limit)
    assert sample_segmentations(texts, vocabulary, 0.2) == batched_ids


def test_long_single_character_run_round_trips(vocabulary):
    text = b"a" * 1_000_000
    assert decode_pieces(
        sample_segmentations([text], vocabulary, 0.5), vocabulary
    ).to_pylist() == [text]


def test_edge_case_and_long_rows_round_trip(spark, vocabulary):
    rows = [
        *edge_case_rows("  two  spaces "),
        (1, random_text(1, 400_000)),
        (2, "ab" * 5000),
        (3, "梦龘" * 9999),
    ]
    encoded = encode_documents(
        with_colliding_columns(make_documents_df(spark, rows)), vocabulary
    )
    assert row_multiset(decode_documents(encoded, vocabulary)) == Counter(rows)
    assert all(
        r.lossless and r.n_pieces == len(r.piece_ids or []) for r in encoded.collect()
    )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    def encode_rows(rows, seed=0):
        encoded = encode_documents(
            make_documents_df(spark, rows), vocabulary, 0.1, seed
        )
        return {row.doc_id: row.piece_ids for row in encoded.collect()}

    text = "internationalisation of the weather " * 20
    single_row_ids = encode_rows([(1, text)])
    multi_row_ids = encode_rows(
        [(i, random_text(i, 30)) for i in range(3, 40)] + [(2, text), (1, text)]
    )
    assert single_row_ids[1] == multi_row_ids[1] != multi_row_ids[2]
    assert single_row_ids != encode_rows([(1, text)], seed=1)


def test_decoding_skips_control_and_invalid_ids(spark, vocabulary, processor):
    ids = [
        1,
        *processor.encode("a cat"),
        None,
        -4,
        10**6,
        processor.piece_to_id("<0xFF>"),
        2,
    ]
    encoded = spark.createDataFrame([(1, ids)], "doc_id bigint, piece_ids array<int>")
    assert row_multiset(decode_documents(encoded, vocabulary)) == {(1, "a cat�"): 1}


def test_decoding_ignores_columns_with_colliding_names(spark, vocabulary, processor):
    schema = "doc_id bigint, piece_ids array<int>, Piece_Ids string"
    encoded = spark.createDataFrame([(1, processor.encode("a cat"), "other")], schema)
    assert row_multiset(
        decode_documents(with_colliding_columns(encoded), vocabulary)
    ) == {(1, "a cat"): 1}


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = encode_documents(make_documents_df(spark, []), vocabulary)
    assert decode_documents(encoded, vocabulary).collect() == []
