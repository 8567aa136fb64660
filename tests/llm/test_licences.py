"""Tests for licence detection and inheritance. All files and copyright holders are fictional."""

import math
from collections import Counter

import pytest

from starcube.llm.licence_templates import RIGHTS_RESERVED, build_default_templates
from starcube.llm.licences import UNIDENTIFIED, scan_licences
from starcube.session import settings
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import NO_BROADCASTS, row_multiset

MIT = "Released under the MIT License."
APACHE = "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS"
GPL_HEADER = """/* Copyright 2011 Example Ltd. All rights reserved.
 *
 * Frobnicate is free software; you can redistribute it and/or modify it
 * under the terms of the GNU General Public License as published by the
 * Free Software Foundation; either version 2 of the License, or (at your
 * option) any later version.
 */
int main() {}
"""


def collect_licences(spark, texts, **options):
    files = make_documents_df(
        spark, [(i, text, None) for i, text in enumerate(texts)], "path"
    )
    return sorted(scan_licences(files, **options).collect())


def test_each_template_matches_its_own_licence(spark):
    pairs = [
        (licence, text)
        for licence, texts in build_default_templates().items()
        for text in texts
    ]
    actual = collect_licences(
        spark, [f"{random_text(1, 30)}\n\n{text}\n\nmore" for _, text in pairs]
    )
    assert [(row.licence, row.similarity) for row in actual] == [
        (name, 1) for name, _ in pairs
    ]


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    cases = {
        GPL_HEADER: "GPL-2.0",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        f"{random_text(1, 200_000)}. {MIT} {random_text(2, 30)}": "MIT",
        "(c) Example Ltd. All rights reserved.": RIGHTS_RESERVED,
        "She studied at MIT.\nMIT\nHe lost his driving license under the bed.": None,
        "Licensed under the Example Licence of 1999.": None,
    }
    assert [row.licence for row in collect_licences(spark, cases)] == list(
        cases.values()
    )


def test_similarity_is_tfidf_cosine_over_unigrams_and_bigrams(spark):
    common_idf, rare_idf, unseen_idf = (
        1 + math.log(3 / (1 + doc_freq)) for doc_freq in (2, 1, 0)
    )
    # The template has the terms a, b and "a b". The text has a, b twice, "a b" and "b b".
    dot_product = common_idf**2 + 2 * rare_idf**2 + rare_idf**2
    norm_product = math.hypot(common_idf, rare_idf, rare_idf) * math.hypot(
        common_idf, 2 * rare_idf, rare_idf, unseen_idf
    )
    (row,) = collect_licences(
        spark, ["A b b"], templates={"X": ["a b"], "Y": ["a c"]}, threshold=0.5
    )
    assert (row.licence, row.similarity) == (
        "X",
        pytest.approx(dot_product / norm_product),
    )


def test_files_inherit_licence_from_nearest_ancestor_directory(spark):
    file_tree = [
        ("p/LICENSE", MIT, "MIT", "p/LICENSE", "own"),
        ("p/LICENSE.md", "See the other file.", UNIDENTIFIED, "p/LICENSE.md", "own"),
        ("p/a/b/c.py", "code", "MIT", "p/LICENSE", "inherited"),
        ("/p//./a/license.py", None, "MIT", "p/LICENSE", "inherited"),
        ("p/a/gnu.c", GPL_HEADER, "GPL-2.0", "p/a/gnu.c", "own"),
        ("p/lib/Copying.txt", APACHE, "Apache-2.0", "p/lib/Copying.txt", "own"),
        ("p/lib/x/y.c", "", "Apache-2.0", "p/lib/Copying.txt", "inherited"),
        ("p/library/y.c", "", "MIT", "p/LICENSE", "inherited"),
        ("p/own/LICENCE", "Ask us first.", UNIDENTIFIED, "p/own/LICENCE", "own"),
        ("p/own/z.c", "", UNIDENTIFIED, "p/own/LICENCE", "inherited"),
        ("q/readme", "text", None, None, "none"),
        *[("p/hot/same.c", "code", "MIT", "p/LICENSE", "inherited")] * 300,
    ]
    files = make_documents_df(
        spark, [(1, text, path) for path, text, *_ in file_tree], "path"
    )
    with settings(spark, NO_BROADCASTS):
        actual = row_multiset(scan_licences(files).drop("doc_id", "similarity"))
    assert actual == Counter((path, *expected) for path, _, *expected in file_tree)


def test_preserves_edge_case_rows_and_skips_inheritance_for_null_paths(spark):
    rows = [
        (*row, path)
        for row in edge_case_rows("plain")
        for path in (None, "", "deep/file")
    ]
    files = with_colliding_columns(
        make_documents_df(spark, [*rows, (0, MIT, "LICENSE")], "path")
    )
    expected = [
        (doc_id, path, None if path is None else "MIT") for doc_id, _, path in rows
    ]
    result = scan_licences(files).select("doc_id", "path", "licence")
    assert row_multiset(result) == Counter([*expected, (0, "LICENSE", "MIT")])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert [row.origin for row in collect_licences(spark, texts)] == ["none"] * len(
        texts
    )
