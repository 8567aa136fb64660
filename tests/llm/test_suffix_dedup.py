"""Tests for byte-level substring deduplication against brute-force sliding-window counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcube.llm.suffix_dedup import remove_repeated_bytes, find_repeated_suffixes
from starcube.session import settings
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS


def brute_force(rows, threshold):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + threshold] for t in texts for i in range(len(t) - threshold + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - threshold + 1):
            if counts[text[i : i + threshold]] > 1:
                removed_mask[i : i + threshold] = True
        span_bounds = tuple(
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        result[doc_id, len(text), removed_mask.sum(), span_bounds, retained_bytes] += 1
    return result


def run_suffix_dedup(docs, *args):
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, sum(map(tuple, r.spans), ()), bytes(r.kept))
        for r in remove_repeated_bytes(docs, *args).collect()
    )


@given(st.text("ab\0", max_size=120), st.integers(1, 20))
def test_radix_sort_returns_only_repeated_suffixes_in_order(text, depth):
    data = text.encode()
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    actual = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated_offsets = [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert list(actual) == sorted(repeated_offsets, key=windows.__getitem__)


@pytest.mark.parametrize("threshold", [1, 30, 400])
def test_removed_bytes_match_brute_force(spark, threshold):
    passage = random_text(1, 100)
    rows = [(seed, random_text(seed, 3 * seed, vocabulary=3)) for seed in range(40)]
    rows += [(50, f"<{passage[:threshold]}>"), (51, f"[{passage[:threshold]}]")]
    rows += [
        (52, f"({random_text(2, 99)[: threshold - 1]})"),
        (53, random_text(2, 99)[: threshold - 1]),
    ]
    rows += [(54, "a" * threshold), (55, "b" * (threshold + 1)), (56, "xyé" * 700)]
    rows += [
        (57, f"{random_text(3, 90)} and {random_text(3, 90)}"),
        (58, replace_words(random_text(4, 300), 100, 130)),
    ]
    rows += [
        (59, random_text(5, 99)[:300]),
        (60, random_text(5, 99)[300:]),
        (61, random_text(5, 99)[100:550]),
    ]
    rows += edge_case_rows(random_text(4, 300))
    docs = with_colliding_columns(make_documents_df(spark, rows))
    assert run_suffix_dedup(docs, threshold) == brute_force(rows, threshold)


def test_repartitioning_skewed_radix_buckets_does_not_change_result(spark):
    rows = [
        (
            i,
            f"{random_text(i, 20, 3)} {random_text(-1, 55)} {random_text(i + 999, 20, 3)}",
        )
        for i in range(300)
    ]
    with settings(spark, NO_BROADCASTS):
        assert run_suffix_dedup(make_documents_df(spark, rows), 400, 5) == brute_force(
            rows, 400
        )


def test_finds_repeats_throughout_long_text(spark):
    long_text = random_text(1, 120_000)
    rows = [(1, long_text), (2, long_text[524_000:524_600]), (3, long_text[-50:])]
    assert run_suffix_dedup(make_documents_df(spark, rows), 50) == brute_force(rows, 50)


def test_preserves_row_count_for_heavily_duplicated_row(spark):
    rows = [(1, random_text(1, 10))] * 9000
    assert run_suffix_dedup(make_documents_df(spark, rows), 30) == brute_force(rows, 30)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short")]])
def test_handles_empty_table_and_texts_shorter_than_threshold(spark, rows):
    assert run_suffix_dedup(make_documents_df(spark, rows)) == brute_force(rows, 400)
