"""Tests for word-level substring deduplication against a brute-force n-gram index."""

from collections import Counter

import pytest

from starcube.llm.substring_dedup import cut_repeated_passages, remove_repeated_passages
from starcube.session import settings
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    make_documents_df,
    edge_case_rows,
    random_text,
    rank,
    replace_words,
    with_colliding_columns,
    split_words,
)
from tests.support import NO_BROADCASTS, row_multiset


def brute_force(rows, window):
    min_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words = split_words(text)
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank(doc_id))
    result = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i in range(len(words) - window + 1):
            if min_rank_by_ngram[tuple(words[i : i + window])] < rank(doc_id):
                removed_positions.update(range(i, i + window))
        retained_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), retained_text] += 1
    return result


def run_substring_dedup(docs, window):
    rows = remove_repeated_passages(docs, window).collect()
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.spans)
        for row in rows
    )
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 40), (5, 4), (13, 2)])
def test_graphs_with_branches_and_cycles_match_brute_force(spark, window, vocabulary):
    rows = [
        (seed * 37 % 101, random_text(seed, seed, vocabulary)) for seed in range(120)
    ]
    rows += [(200, "a " * 40), (201, "a " * window), (202, "b " + "a " * 90 + "c")]
    rows += [(203, "p q r " * 20), (204, "q r p " * 9), (205, "a " * (window - 1))]
    rows += [
        (206, random_text(7, 80)),
        (207, replace_words(random_text(7, 80), 13, 26, 66)),
        (208, random_text(7, 13)),
    ]
    rows += edge_case_rows(random_text(8, 60))
    docs = with_colliding_columns(make_documents_df(spark, rows))
    assert run_substring_dedup(docs, window) == brute_force(rows, window)


def test_removes_frequent_passage_and_passage_at_end_of_long_text(spark):
    rows = [
        (
            i,
            f"{random_text(i, i % 7)} {random_text(-1, 30)} {random_text(i + 999, i % 5)}",
        )
        for i in range(600)
    ]
    rows += [
        (700, random_text(700, 20)),
        (701, f"{random_text(701, 200_000)} {random_text(700, 20)}"),
    ]
    with settings(spark, NO_BROADCASTS):
        assert run_substring_dedup(make_documents_df(spark, rows), 13) == brute_force(
            rows, 13
        )


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na\tb  c\ny\tz "),
        (3, "a b c "),
        (4, None),
        (5, " "),
    ]
    result = cut_repeated_passages(
        with_colliding_columns(make_documents_df(spark, rows)), window=3
    )
    expected_rows = [(1, "a b c"), (2, " x\n\ny\tz "), (4, None), (5, " ")]
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert row_multiset(result) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    assert run_substring_dedup(make_documents_df(spark, rows), 13) == brute_force(
        rows, 13
    )


def test_preserves_rows_whose_timestamps_differ_by_a_microsecond(spark):
    timestamp_exprs = (
        "timestamp_micros(id % 2) seen",
        "timestamp_micros(id DIV 2)::timestamp_ntz made",
    )
    docs = spark.range(4, numPartitions=1).selectExpr(
        "1L AS doc_id", "'a text' AS text", *timestamp_exprs
    )
    assert row_multiset(cut_repeated_passages(docs)) == row_multiset(docs)
