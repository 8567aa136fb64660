"""Tests for bitmap ID sets and the joins that use them to avoid a shuffle."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from starcube.operators import id_sets
from starcube.operators.id_sets import (
    filter_in_set,
    id_set,
    lookup_sparse,
    with_membership_flag,
    filter_not_in_set,
)
from starcube.session import settings
from tests.support import NO_BROADCASTS, row_multiset

IDS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**40, 2**63 - 1]


@pytest.mark.parametrize("plans", [{}, NO_BROADCASTS])
def test_id_set_membership_is_exact_across_int64_range(spark, plans):
    def make_ids_df(ids):
        return spark.createDataFrame([(n,) for n in ids], "id bigint").coalesce(2)

    df = make_ids_df([*IDS, None])
    expected_ids = set(IDS[1::2])
    with settings(spark, plans):
        bitmap = id_set(df.union(df), "id", but=make_ids_df([*IDS[::2], 5, None]))
        assert row_multiset(filter_in_set(df, "id", bitmap)) == {
            (n,): 1 for n in expected_ids
        }
        assert row_multiset(filter_not_in_set(df, "id", bitmap)) == {
            (n,): 1 for n in [*IDS[::2], None]
        }
        flagged_df = with_membership_flag(df, "id", bitmap, "is_kept", "id")
        assert row_multiset(flagged_df) == {
            (n, n in expected_ids): 1 for n in [*IDS, None]
        }


@pytest.mark.parametrize(
    ("slots", "threshold"), [(2**25, "10m"), (4, "10m"), (2**25, "-1")]
)
def test_sparse_lookup_matches_left_join(spark, monkeypatch, slots, threshold):
    monkeypatch.setattr(id_sets, "SIEVE_SLOTS", slots)
    df = spark.range(300).withColumn("key", nullif(col("id") % 100, lit(9)))
    lookup_df = spark.createDataFrame(
        [(3, "a"), (70, "b"), (None, "c")], "key int, label string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = lookup_sparse(df, lookup_df, ["key"], "id")
        assert row_multiset(result_df) == row_multiset(
            df.join(lookup_df, "key", "left")
        )
