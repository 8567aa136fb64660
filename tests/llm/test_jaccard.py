"""Tests for the Jaccard similarity join and connected components against an all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from starcube.llm.components import connected_components
from starcube.llm.incidence import count_overlaps
from starcube.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from starcube.session import settings
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    make_documents_df,
    edge_case_rows,
    random_text,
    rank,
    replace_words,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, row_multiset


def brute_force(rows, similarity):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        width = similarity.shingle_words
        n_shingles = max(len(words) - width + 1, bool(words))
        return {tuple(words[i : i + width]) for i in range(n_shingles)}

    shingle_sets = [get_shingles(text) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    neighbours = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and len(a & b) >= threshold * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := set().union(*(neighbours[j] for j in frontier)) - visited:
            visited |= frontier
        component_id = min((rows[j][0] for j in visited), key=rank)
        result[doc_id, len(shingle_sets[i]), component_id, len(neighbours[i])] += 1
    return result


def generate_near_duplicates():
    rng = random.Random(1)
    texts = [
        replace_words(
            random_text(cluster, size), *rng.sample(range(size), rng.randrange(4))
        )
        for cluster, size in enumerate([3, 12, 40, 90, 150])
        for _ in range(30)
    ]
    texts += [random_text(seed, 25, vocabulary=2) for seed in range(40)]
    texts += [random_text(4, 150).upper(), "É a", "é A", "é  a"]
    return list(zip(rng.sample(range(500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, tile_rows=4),
        SimilarityConfig(1, 1.0),
    ],
)
def test_links_and_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicates() + edge_case_rows(random_text(3, 90))
    docs = with_colliding_columns(make_documents_df(spark, rows))
    assert row_multiset(link_near_duplicates(docs, similarity)) == brute_force(
        rows, similarity
    )


def test_finds_all_links_in_skewed_groups_of_exact_and_near_duplicates(spark):
    rows = [(i, random_text(1, 60)) for i in range(250)]
    rows += [
        (1000 + i, replace_words(random_text(2, 60), i % 60, mark=f"m{i}"))
        for i in range(250)
    ]
    similarity = SimilarityConfig(3, 0.85, tile_shingles=3000)
    with settings(spark, NO_BROADCASTS):
        actual = row_multiset(
            link_near_duplicates(make_documents_df(spark, rows), similarity)
        )
    assert actual == brute_force(rows, similarity)


def test_variants_below_threshold_are_only_connected_transitively(spark):
    # Variants share 90 words and have 8 unique words each, so 90 / 106 is below the threshold.
    rows = [
        (i, f"{random_text(i % 2, 90)} {random_text(100 + i, 8)}") for i in range(8)
    ]
    rows += [(20, random_text(0, 90)), rows[1], rows[2]]
    actual = row_multiset(
        link_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(1, 0.9))
    )
    assert actual == brute_force(rows, SimilarityConfig(1, 0.9))
    assert {component for _, _, component, _ in actual} == {0, 1, 3, 5, 7}


def test_templated_pages_avoid_pairwise_comparison(spark):
    text = concat(
        lit(f"{random_text(1, 30)} page"), "id", lit(f" {random_text(2, 30)}")
    )
    pages = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    result = link_near_duplicates(pages, SimilarityConfig(tile_rows=2)).drop("doc_id")
    assert row_multiset(result) == {(57, 0, 29_999): 30_000}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = random_text(9, 200_000)
    rows = [
        (1, random_text(1, 9)),
        (2, random_text(1, 10)),
        (3, random_text(2, 8)),
        (4, random_text(2, 9)),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text} more"),
        (7, f"{long_text} {random_text(10, 50_000).replace('w', 'v')}"),
    ]
    result = link_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(1, 0.9)
    )
    components = {row.doc_id: row.component_id for row in result.collect()}
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 200)
    expected_rows = [
        (2, replace_words(text, 50)),
        (4, random_text(2, 200)),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs = make_documents_df(
        spark, [*expected_rows, (2, replace_words(text, 50)), (3, text), (None, text)]
    )
    result = drop_near_duplicates(with_colliding_columns(docs))
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert row_multiset(result) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_resolves_long_shuffled_chain(spark, tmp_path):
    nodes = random.Random(0).sample(range(24), 24)
    pairs = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (51, 50)
    ]
    edges = spark.createDataFrame(pairs, "node bigint, parent bigint")
    expected = [(node, 0) for node in range(1, 24)] + [(51, 50)]
    assert row_multiset(connected_components(edges, str(tmp_path))) == Counter(expected)


def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((120, 6000)) < np.where(np.arange(6000) < 5000, 0.4, 0.01)
    sets = pa.array([np.flatnonzero(row) for row in matrix])
    left, right = np.arange(50), np.arange(40, 120)
    expected = matrix[left].astype(int) @ matrix[right].T.astype(int)
    assert np.array_equal(count_overlaps(sets, left, right), expected)
