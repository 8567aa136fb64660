"""Tests for duplicate rows that are processed once and then expanded to their original count."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starcube.llm.corpus import COPIES_PER_BLOCK
from starcube.llm.jaccard import drop_near_duplicates, link_near_duplicates
from starcube.llm.substring_dedup import cut_repeated_passages
from starcube.llm.suffix_dedup import remove_repeated_bytes
from starcube.session import shuffle_partitions
from tests.llm.support import make_documents_df, random_text, with_colliding_columns

MANY = 20 * COPIES_PER_BLOCK + 7
SOME = COPIES_PER_BLOCK + 1
PASSAGE = random_text(1, 100)
PREFIXED_PASSAGE = f"own {PASSAGE}"


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (
            cut_repeated_passages,
            "text",
            {(1, PASSAGE): 2, (2, "own "): SOME, (None, None): MANY},
        ),
        (drop_near_duplicates, "text", {(1, PASSAGE): 1, (None, None): MANY}),
        (
            link_near_duplicates,
            "component_id",
            {(1, 1): 2, (2, 1): SOME, (None, None): MANY},
        ),
        (
            remove_repeated_bytes,
            "kept",
            {(1, b""): 2, (2, b""): SOME, (None, b""): MANY},
        ),
    ],
)
def test_heavily_duplicated_rows_do_not_skew_output_partitions(
    spark, operator, column, expected
):
    rows = [(1, PASSAGE)] * 2 + [(2, PREFIXED_PASSAGE)] * SOME + [(None, None)] * MANY
    result = operator(with_colliding_columns(make_documents_df(spark, rows)))
    renamed_df = result.toDF(
        *(f"column_{index}" for index in range(len(result.columns)))
    )
    target_column = f"column_{result.columns.index(column)}"
    actual = renamed_df.select(
        "column_0", target_column, spark_partition_id()
    ).collect()

    assert Counter((doc_id, value) for doc_id, value, _ in actual) == expected
    partition_sizes = Counter(partition_id for *_, partition_id in actual)
    assert max(partition_sizes.values()) <= 2 * len(actual) / shuffle_partitions(spark)
