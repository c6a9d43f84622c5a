"""Join helpers for nullable keys, skewed keys and rows that are expensive to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tabletrend.session import materialize

# Maximum number of 64-bit words in a key bitmap, which bounds the broadcast size. More keys only add hash collisions.
_BITMAP_WORDS = 1 << 18


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table aggregated by the same ``keys``, which may be heavily skewed.

    Spark's skew join optimization requires both sides to come directly from a shuffle, which an aggregate does not.
    Rebalancing adds that shuffle and gives Spark the summary's actual size, in case it is small enough to broadcast.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)), bit_mask


def _join_bitmap(
    rows: DataFrame, bitmap: DataFrame, bits: Column, keys: Sequence[str], how: str
) -> DataFrame:
    word_idx, bit_mask = _bitmap_position(keys)
    nonzero_words = bitmap.filter(bits != 0).select("_word", bits.alias("_bits"))
    return rows.join(
        broadcast(nonzero_words),
        (word_idx == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose ``keys`` are definitely not in ``lookup`` and possible matches."""
    word_idx, bit_mask = _bitmap_position(keys)
    bitmap = materialize(
        lookup.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("bits"))
    )
    return tuple(
        _join_bitmap(rows, bitmap, col("bits"), keys, how) for how in ("anti", "semi")
    )


def filter_by_keys(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``semi`` or ``anti`` :func:`join_summary`, optimized for rows much larger than their distinct keys.

    Only the distinct keys are joined, and a bitmap of the result filters the rows in the scan tasks. Rows are
    shuffled only when a kept key and a dropped key hash to the same bit.
    """
    summary_keys = summary.select(*keys, lit(True).alias("_found"))
    key_matches = materialize(
        rows.select(*keys).distinct().join(summary_keys, list(keys), "left")
    )
    is_matched, (word_idx, bit_mask) = col("_found").isNotNull(), _bitmap_position(keys)
    should_keep = {"semi": is_matched, "anti": ~is_matched}[how]
    bitmap = materialize(
        key_matches.groupBy(word_idx.alias("_word")).agg(
            bit_or(when(should_keep, bit_mask)).alias("stay"),
            bit_or(when(~should_keep, bit_mask)).alias("go"),
        )
    )
    confirmed_rows = _join_bitmap(rows, bitmap, col("go"), keys, "anti")
    colliding_rows = _join_bitmap(
        rows, bitmap, col("go").bitwiseAND(col("stay")), keys, "semi"
    )
    return confirmed_rows.unionByName(
        join_summary(colliding_rows, key_matches.filter(is_matched), keys, how)
    )
