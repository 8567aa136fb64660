"""Id sets stored as bitmap tables: one row per `_block` of 64 ids, with membership in `_bits`.

Membership is exact for any ids. Surrogate ids are dense, so their bitmap can be broadcast even
when their table is far too large, and the rows tested against it are not shuffled. A larger bitmap
falls back to a regular shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from starcube.operators.frames import union_all
from starcube.operators.joins import fits_broadcast, lookup
from starcube.sources.scratch import materialize

# Caps the key-hash filter at about 6 MB. More keys only raise its false positive rate.
SIEVE_SLOTS = 2**25


def id_set(
    rows: DataFrame,
    column: str,
    folder: str | None = None,
    but: DataFrame | None = None,
) -> DataFrame:
    """Build a bitmap of the non-null ids in `column` of `rows`, excluding those found in `but`."""

    def to_bit_masks(df: DataFrame, mask_col: str) -> DataFrame:
        non_null_df = df.where(isnotnull(column))
        return non_null_df.select(
            _block(column).alias("_block"), _bit_mask(column).alias(mask_col)
        )

    mask_dfs = [to_bit_masks(rows, "_in")]
    member_bits = bit_or("_in")
    if but is not None:
        mask_dfs.append(to_bit_masks(but, "_out"))
        member_bits = member_bits.bitwiseAND(bitwise_not(zeroifnull(bit_or("_out"))))
    bitmap_df = union_all(mask_dfs).groupBy("_block").agg(member_bits.alias("_bits"))
    return materialize(bitmap_df.where("_bits <> 0"), folder)


def filter_in_set(rows: DataFrame, unique_id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose `unique_id_col` value is in the id set."""
    return rows.join(
        ids,
        (_block(unique_id_col) == col("_block")) & _is_bit_set(unique_id_col),
        "left_semi",
    )


def filter_not_in_set(rows: DataFrame, unique_id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose `unique_id_col` value is not in the id set."""
    return rows.join(
        ids,
        (_block(unique_id_col) == col("_block")) & _is_bit_set(unique_id_col),
        "left_anti",
    )


def with_membership_flag(
    rows: DataFrame, column: str, ids: DataFrame, name: str, row_id: str
) -> DataFrame:
    """Add a boolean column `name` for whether `column` is in the id set, using a skew-safe join."""
    joined_df = lookup(
        rows.withColumn("_block", _block(column)), ids, ["_block"], "left", row_id
    )
    return joined_df.withColumn(name, _is_bit_set(column).eqNullSafe(True)).drop(
        "_block", "_bits"
    )


def split_by_key_hash(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches with `other_df` on `keys` and definite non-matches.

    `rows` is not shuffled. Hash collisions can cause false positives, so an exact join must follow.
    If the bitmap of key hashes is too large to broadcast, all rows are treated as possible matches.
    """
    typed_keys = (col(key).try_cast(dtype) for key, dtype in rows.select(*keys).dtypes)
    slot = pmod(xxhash64(*typed_keys), lit(SIEVE_SLOTS)).alias("_slot")
    bitmap_df = id_set(other_df.select(slot), "_slot", folder)
    if not fits_broadcast(bitmap_df):
        return rows, rows.limit(0)
    hashed_df = rows.select("*", slot)
    candidates_df = filter_in_set(hashed_df, "_slot", bitmap_df)
    unmatched_df = filter_not_in_set(hashed_df, "_slot", bitmap_df)
    return candidates_df.drop("_slot"), unmatched_df.drop("_slot")


def lookup_sparse(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    folder: str | None = None,
) -> DataFrame:
    """Run a left `lookup` for low match rates: scan `rows` twice but shuffle only candidates."""
    if fits_broadcast(table):
        return lookup(rows, table, keys, "left", row_id)
    candidates_df, unmatched_df = split_by_key_hash(rows, table, keys, folder)
    return union_all([lookup(candidates_df, table, keys, "left", row_id), unmatched_df])


def _block(column: str) -> Column:
    return shiftright(col(column).cast("bigint"), 6)


def _bit_mask(column: str) -> Column:
    return expr(f"shiftleft(1L, CAST({column} & 63 AS int))")


def _is_bit_set(column: str) -> Column:
    return col("_bits").bitwiseAND(_bit_mask(column)) != 0
