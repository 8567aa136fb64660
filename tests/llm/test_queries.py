"""Tests for queries on the sample tables, checked against reference SQL or held-out rows."""

import hashlib
import random
import subprocess
import sys
import zlib

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from starcube.llm import queries
from starcube.llm.cli import main
from starcube.llm.words import split_words
from starcube.statements import load_statement
from tests.llm.support import make_documents_df, replace_words, query_sample_rows
from tests.llm.test_suffix_dedup import brute_force


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.quality_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    expected = sorted(query_sample_rows(sample, load_statement(query.__name__)))
    actual = sorted(map(tuple, query(spark, sample).collect()))
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


def test_repeated_bytes_match_brute_force(spark, small_sample):
    rows = query_sample_rows(small_sample, "SELECT doc_id, text FROM documents")
    expected = [
        (*fields, len(span_bounds) // 2, hashlib.sha256(retained_bytes).hexdigest())
        for *fields, span_bounds, retained_bytes in brute_force(rows, 400)
    ]
    assert sorted(queries.repeated_bytes(spark, small_sample).collect()) == sorted(
        expected
    )


def test_contamination_includes_all_verbatim_matches_and_few_others(spark, sample):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_matches = set(query_sample_rows(sample, sql))
    rows = queries.contaminated_documents(spark, sample).collect()
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        verbatim_matches
        and verbatim_matches <= actual
        and len(actual) <= 1.2 * len(verbatim_matches)
    )


def test_language_accuracy_on_held_out_documents(spark, sample):
    labels = dict(query_sample_rows(sample, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample):
    labels = dict(query_sample_rows(large_sample, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


@pytest.mark.parametrize("n_changes", [0, 9])
def test_toxicity_precision_and_recall_with_heavily_duplicated_training_text(
    spark, large_sample, tmp_path, n_changes
):
    sql = "SELECT doc_id, text, toxic::text FROM documents JOIN labels USING (doc_id) ORDER BY 1"
    rows = query_sample_rows(large_sample, sql)
    rng = random.Random(0)
    labels = {doc_id: int(toxic) for doc_id, _, toxic in rows}
    long_toxic_text = next(
        text for doc_id, text, _ in rows if labels[doc_id] and len(text.split()) > 400
    )
    for i in range(len(rows) // 2):
        duplicate = replace_words(
            long_toxic_text, *rng.sample(range(400), n_changes), mark=f"x{i}y"
        )
        rows.append((10**9 + i, duplicate, "1"))
    for table_name in ("documents", "labels"):
        make_documents_df(spark, rows, "toxic").write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )


def test_encoding_is_lossless_for_all_documents(spark, sample):
    ((n_docs,),) = query_sample_rows(sample, "SELECT count(*) FROM documents")
    assert queries.sampled_pieces(spark, sample).where("lossless").count() == n_docs


def test_cli_encodes_and_decodes_corpus(spark, small_sample, tmp_path):
    main(["sampled_pieces", small_sample, f"{tmp_path}/ids"])
    main(["decoded_pieces", f"{tmp_path}/ids", f"{tmp_path}/texts"])
    expected = query_sample_rows(
        small_sample, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/texts").collect()) == expected


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; task = pickle.load(sys.stdin.buffer); "
    script += "print(*task(), 'starcube' in sys.modules)"
    pickled_task = cloudpickle.dumps(
        lambda: split_words(pa.array(["two words"])).counts
    )
    command = [sys.executable, "-E", "-c", script]
    assert subprocess.check_output(
        command, input=pickled_task, cwd=tmp_path
    ).split() == [b"2", b"False"]
