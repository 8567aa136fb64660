"""Tests for document quality metrics and host-level filtering."""

from collections import Counter

import pytest

from starcube.llm.quality import (
    QUALITY_METRICS,
    evaluate_quality,
    filter_by_quality,
    shrink_failure_rates,
)
from starcube.session import settings
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.support import NO_BROADCASTS, row_multiset


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    phrase = random_text(1, 9)
    rows = [(seed, random_text(seed, seed, vocabulary=2)) for seed in range(70)]
    rows += [
        (100, f"{phrase} {random_text(2, 42)} {phrase}"),
        (101, f"{phrase} {random_text(2, 41)} {phrase}"),
    ]
    rows += [
        (102, "a b\n \n \na b\na b\r\n#*$%&|<>@\na b"),
        (103, "a " * 8),
        (104, "a " * 9),
    ]
    rows += [
        (105, random_text(3, 19)),
        (106, random_text(3, 20)),
        (107, f"{phrase} {random_text(4, 200_000)} {phrase}"),
    ]
    rows += edge_case_rows(random_text(5, 30))
    docs = with_colliding_columns(
        make_documents_df(spark, [(*row, "host") for row in rows], "source")
    )
    result = evaluate_quality(docs).select("doc_id", *QUALITY_METRICS, "base_failed")
    assert row_multiset(result) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    def make_pages(source, n_good, n_bad):
        return [(1, random_text(1, 30), source)] * n_good + [
            (2, "short", source)
        ] * n_bad

    rows = [row for host in range(30) for row in make_pages(f"host{host}", 18, 2)]
    rows += make_pages("https://Spam.example/a", 20, 200) + make_pages(
        "spam.example", 20, 200
    )
    rows += make_pages("unlucky", 1, 2) + make_pages(None, 5, 300)
    with settings(spark, NO_BROADCASTS):
        evaluated_rows = evaluate_quality(
            make_documents_df(spark, rows, "source")
        ).collect()
    retained_by_host = Counter(row.host for row in evaluated_rows if row.kept)
    assert len(evaluated_rows) == len(rows)
    assert retained_by_host == {f"host{host}": 18 for host in range(30)} | {
        "unlucky": 1,
        None: 5,
    }


def test_prior_is_fitted_by_method_of_moments(spark):
    # The mean rate is 0.3 and the variance is 0.08, of which 0.21 / 10 is sampling variance.
    hosts = spark.createDataFrame([(10, 1), (10, 5)], "n_docs bigint, n_failed bigint")
    prior_strength = 0.21 * 0.9 / (0.08 - 0.021) - 1
    rates = [row.host_failure_rate for row in shrink_failure_rates(hosts).collect()]
    assert rates == pytest.approx(
        [(n + 0.3 * prior_strength) / (10 + prior_strength) for n in (1, 5)]
    )


def test_keeps_passing_rows_and_preserves_columns(spark):
    passing_rows = [
        (1, random_text(1, 30), "a"),
        (1, random_text(1, 30), "a"),
        (None, random_text(2, 30), None),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, [*passing_rows, (1, None, "a")], "source")
    )
    result = filter_by_quality(docs)
    assert result.columns == docs.columns
    assert row_multiset(result) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in passing_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [], "source")).collect() == []
