"""Tests for character n-gram hashing and the language and toxicity models built on it."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starcube.llm.char_grams import BLOCK_CHARS, CharNgramHasher
from starcube.llm.copy_weights import with_duplicate_weights
from starcube.llm.language import identify_languages, train_language_model
from starcube.llm.toxicity import score_toxicity, train_toxicity_model
from starcube.session import settings
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, row_multiset


def reference_buckets(text, hasher):
    normalized = "".join(
        c if c.isalnum() or ord(c) > 127 else " " for c in f" {text.lower()} "
    )
    buckets = []
    for ngram_size in range(hasher.shortest, hasher.longest + 1):
        for start in range(len(normalized) - ngram_size + 1):
            hash_value = 0
            for character in normalized[start : start + ngram_size]:
                hash_value = (hash_value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            buckets.append(hash_value >> 64 - hasher.bits)
    return buckets


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_hashes_each_ngram_exactly_once_across_blocks():
    texts = ["Ab, c", None, "", "é😀", random_text(1, BLOCK_CHARS // 5), "z"]
    hasher = CharNgramHasher(2, 4, bits=20)
    blocks = hasher.of(pa.array(texts))
    actual = Counter(
        pair for rows, buckets in blocks for pair in zip(rows, buckets, strict=True)
    )
    assert actual == Counter(
        (row, bucket)
        for row, text in enumerate(texts)
        if text
        for bucket in reference_buckets(text, hasher)
    )


def test_language_scores_match_naive_bayes_posteriors(spark):
    hasher = CharNgramHasher(1, 2, bits=12)
    training_rows = [
        (1, "the cat", "en"),
        (2, "the hat", "en"),
        (3, "le chat", "fr"),
        (4, "zzz", None),
    ]
    model = train_language_model(
        make_documents_df(spark, training_rows, "lang"), hasher, smoothing=0.5
    )
    counts = {"en": Counter(), "fr": Counter()}
    for _, text, lang in training_rows[:3]:
        counts[lang].update(reference_buckets(text, hasher))
    seen_buckets = [
        b
        for b in reference_buckets("chez le", hasher)
        if counts["en"][b] or counts["fr"][b]
    ]

    def likelihood(lang):
        return np.prod(
            [
                (counts[lang][b] + 0.5) / (counts[lang].total() + 2048)
                for b in seen_buckets
            ]
        )

    joint = {"en": 2 * likelihood("en") ** 0.5, "fr": likelihood("fr") ** 0.5}
    best_lang = max(joint, key=joint.get)
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "chez le")]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        best_lang,
        pytest.approx(joint[best_lang] / sum(joint.values())),
    )


def test_identifies_languages_of_edge_case_and_very_long_texts(spark):
    training_rows = [
        (1, "aaa", "x"),
        (1, "bbb", "y"),
        (None, None, "x"),
        (None, "", "y"),
    ]
    model = train_language_model(
        with_colliding_columns(make_documents_df(spark, training_rows, "lang"))
    )
    rows = [(1, None), (2, ""), (3, "12 ?!"), (4, "q"), (None, "bb"), (None, "bb")]
    rows += [(5, "aaa " * 200_000 + "bbb " * 200_100)]
    predictions = identify_languages(
        with_colliding_columns(make_documents_df(spark, rows)), model
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "x"),
        (None, "y"),
        (None, "y"),
        (5, "y"),
    ]
    assert Counter((row.doc_id, row.lang_pred) for row in predictions) == Counter(
        expected
    )
    assert {row.score for row in predictions if row.doc_id in (1, 2, 3, 4)} == {0, 0.5}


def test_language_model_without_training_rows_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, [], "lang"))
    assert row_multiset(
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
    ) == {(1, "und", 0): 1}
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_single_toxic_word_flags_text_of_any_length(spark):
    # "Grobnik" is an insult made up for this test.
    training_rows = [
        (i, random_text(i, 50, 500) + " grobnik" * (i % 5 == 0)) for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 0),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, training_rows + edge_case_rows("plain"))
    )
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels))

    long_text = random_text(1000, 200_000, 500)
    toxic_rows = [
        (1, "Grobnik!"),
        (2, f"{long_text} grobnik"),
        (None, "you grobnik, you"),
    ]
    clean_rows = [(3, long_text), *edge_case_rows("plain")]
    scores_df = score_toxicity(
        with_colliding_columns(make_documents_df(spark, toxic_rows + clean_rows)), model
    )
    expected = [(doc_id, 1) for doc_id, _ in toxic_rows] + [
        (doc_id, 0) for doc_id, _ in clean_rows
    ]
    assert row_multiset(scores_df.select("doc_id", "predicted")) == Counter(expected)
    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(expected)


def test_every_discriminative_ngram_gets_nonzero_weight(spark):
    # Twenty synthetic 40-word insults, each appearing in 20 otherwise unrelated texts.
    insults = [random_text(1000 + i, 40).replace("w", "z") for i in range(20)]
    rows = [
        (i, f"{random_text(i, 100, 50)} {insults[i % 20] * (i < 400)}")
        for i in range(2000)
    ]
    labels = [(i, int(i < 400)) for i in range(2000)]
    model = train_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    clean_buckets = {
        bucket
        for _, text in rows[400:500]
        for bucket in reference_buckets(text, model.grams)
    }
    toxic_buckets = {
        bucket for text in insults for bucket in reference_buckets(text, model.grams)
    } - clean_buckets
    assert len(toxic_buckets) > 10_000 and toxic_buckets <= set(
        model.buckets[model.weights != 0]
    )
    holdout_rows = [
        (i, f"{random_text(5000 + i, 100, 50)} {insults[i % 20] * (i < 20)}")
        for i in range(40)
    ]
    scores_df = score_toxicity(make_documents_df(spark, holdout_rows), model).select(
        "doc_id", "predicted"
    )
    assert row_multiset(scores_df) == Counter((i, int(i < 20)) for i in range(40))


def test_downweights_duplicates_but_not_texts_with_shared_prefix(spark, tmp_path):
    near_duplicates = [replace_words(random_text(0, 300), i) for i in range(50)]
    distinct_texts = [
        f"{random_text(1, 20)} {random_text(i, 200)}" for i in range(2, 30)
    ]
    rows = (
        [(1, text) for text in near_duplicates + distinct_texts]
        + [(0, near_duplicates[0])]
        + [(0, "short"), (0, None)] * 4
    )
    with settings(spark, NO_BROADCASTS):
        weighted_df = with_duplicate_weights(
            make_documents_df(spark, rows).toDF("label", "text"), str(tmp_path)
        )
        weights = Counter(
            (row.label, row.text, row.weight) for row in weighted_df.collect()
        )
    near_duplicate_weights = Counter(
        {row: n for row, n in weights.items() if row[0] and row[1] in near_duplicates}
    )
    assert len(near_duplicate_weights) == 50 and sum(
        row[2] for row in near_duplicate_weights
    ) == pytest.approx(1, abs=0.1)
    expected = {
        (0, near_duplicates[0], 1): 1,
        (0, "short", 0.25): 4,
        (0, None, 0.25): 4,
    }
    assert weights - near_duplicate_weights == expected | {
        (1, text, 1): 1 for text in distinct_texts
    }


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents_df(spark, [(1, "one text"), (2, "another"), (3, None)])
    model = train_toxicity_model(docs_df, make_labels_df(spark, marks))
    assert [r.score for r in score_toxicity(docs_df, model).collect()] == pytest.approx(
        [score] * 3
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
