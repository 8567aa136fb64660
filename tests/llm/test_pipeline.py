"""Integration tests for the corpus pipeline and its stages."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from starcube.llm.pieces import decode_documents, load_vocabulary
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    with_colliding_columns,
)
from tests.support import row_multiset

BENCHMARK_ITEM = random_text(50, 20)


def make_corpus_df(spark, rows):
    docs = make_documents_df(
        spark, [(*row, None, None) for row in rows], "lang", "source"
    )
    return docs.withColumn("n_chars", length("text").cast("long"))


def write_corpus_folder(spark, folder, rows):
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    items = make_documents_df(spark, [(0, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = random_text(60, 55)
    rejected_text = random_text(61, 15)
    retained_rows = [(2, random_text(2, 200)), (4, f"{random_text(4, 99)}\n{passage}")]
    retained_rows += [
        (7, f"{rejected_text} {random_text(7, 50)}"),
        (8, random_text(8, 150_000)),
    ]
    dropped_rows = [
        (1, rejected_text),
        (3, replace_words(random_text(2, 200), 80)),
        (6, f"{random_text(6, 90)} {BENCHMARK_ITEM}"),
    ]
    folder = write_corpus_folder(
        spark,
        tmp_path,
        [*retained_rows, *dropped_rows, (5, f"{passage}\n{random_text(5, 99)}")],
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, folder), load_vocabulary())
    assert row_multiset(decoded_df) == Counter(
        [*retained_rows, (5, random_text(5, 99))]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 6),
        ("near_duplicates", 11),
        ("substring_dedup", 12),
        ("decontamination", 10),
        ("sentencepiece", 13),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, n_rows
):
    docs = with_colliding_columns(
        make_corpus_df(spark, edge_case_rows(f"{random_text(1, 30)} {BENCHMARK_ITEM}"))
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus_folder(spark, tmp_path, [])
    )
    rows = result.collect()
    assert len(rows) == n_rows
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
