"""Find pairs of sets with high Jaccard similarity without an all-pairs comparison.

Identical sets are deduplicated first. Each distinct set then gets one MinHash signature per LSH band (Broder 1997),
and exact similarity is computed only for candidate pairs that share a signature.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tabletrend.operators.joins import join_summary
from tabletrend.session import materialize, ensure_parallelism

# Target per-band collision probability for a pair exactly at the threshold. Determines the number of hashes per band.
_BAND_HIT_RATE = 0.05
# Approximate number of sets per tile side. Each signature bucket is compared in tiles, each with its own join key.
_TILE_SIZE = 256


def _compute_signatures(
    sets_df: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    hashes_per_band = max(1, round(math.log(_BAND_HIT_RATE, min(threshold, 0.9))))
    band_count = math.ceil(-math.log(miss_rate) / threshold**hashes_per_band)

    def min_hash(seed: int) -> Column:
        return array_min(
            transform(
                "codes",
                lambda item_hash: xxhash64(
                    item_hash, col("band") * hashes_per_band + seed
                ),
            )
        )

    hashed_df = ensure_parallelism(sets_df).select(
        "set_id", transform("items", lambda item: xxhash64(item)).alias("codes")
    )
    bands_df = hashed_df.withColumn("band", explode(sequence(lit(1), lit(band_count))))
    signature = xxhash64(*map(min_hash, range(hashes_per_band)))
    return bands_df.select(
        "set_id", size("codes").alias("size"), signature.alias("signature")
    )


def _find_candidate_pairs(
    signatures_df: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    buckets_df = signatures_df.groupBy("signature").count().filter(col("count") > 1)
    tiled_df = join_summary(signatures_df, buckets_df, ["signature"]).withColumn(
        "tiles", ceil(col("count") / tile_side)
    )
    assigned_tile = pmod(xxhash64("set_id"), "tiles")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))

    def build_join_side(alias: str, tile_row: Column, tile_column: Column) -> DataFrame:
        set_struct = struct("set_id", "size").alias(alias)
        return tiled_df.select(
            "signature",
            tile_row.alias("tile_row"),
            tile_column.alias("tile_column"),
            set_struct,
        )

    left_df = build_join_side("a", assigned_tile, all_tiles)
    right_df = build_join_side("b", all_tiles, assigned_tile)
    pairs_df = left_df.join(right_df, ["signature", "tile_row", "tile_column"])
    passes_size_filter = (
        least("a.size", "b.size") / greatest("a.size", "b.size") >= threshold
    )
    pairs_df = pairs_df.filter((col("a.set_id") < col("b.set_id")) & passes_size_filter)
    return pairs_df.select(
        col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b")
    ).distinct()


def _score_pairs(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    for side in "ab":
        pairs_df = pairs_df.join(
            sets_df.toDF(f"set_{side}", f"items_{side}", f"tiles_{side}"), f"set_{side}"
        )
    intersection_size = size(array_intersect("items_a", "items_b")).cast("bigint")
    similarity = intersection_size / (
        size("items_a") + size("items_b") - intersection_size
    )
    return pairs_df.withColumns(
        {"shared": intersection_size, "similarity": similarity}
    ).drop("items_a", "items_b")


def _expand_to_owner_pairs(
    matches_df: DataFrame, owners_df: DataFrame, sets_df: DataFrame
) -> DataFrame:
    """Expand set pairs to owner pairs, salting the join by tile because one set may have many owners."""
    tile = pmod(xxhash64("owner"), "tiles")
    salted_owners_df = owners_df.join(
        sets_df.select("set_id", "tiles"), "set_id"
    ).select("set_id", tile, "owner")
    for side in "ab":
        matches_df = matches_df.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col(f"tiles_{side}") - 1))
        )
    matches_df = matches_df.repartition(
        matches_df.sparkSession.sparkContext.defaultParallelism
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"tile_{side}"]
        matches_df = matches_df.join(
            salted_owners_df.toDF(*join_keys, f"owner_{side}"), join_keys
        )
    return matches_df.filter(
        (col("set_a") != col("set_b")) | (col("owner_a") < col("owner_b"))
    )


def find_similar_sets(
    owners_df: DataFrame,
    threshold: float,
    miss_rate: float = 0.001,
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Find ``owner`` pairs whose non-empty ``items`` sets have a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a`` < ``owner_b`` with their exact ``shared`` item count and ``similarity``. Identical sets
    always match. The false negative probability is at most ``miss_rate`` for a pair exactly at the threshold and
    much lower for more similar pairs, regardless of the other sets in the input.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    if not 0 < miss_rate < 1:
        raise ValueError(f"The miss rate must be between 0 and 1, not {miss_rate}.")
    owners_df = materialize(
        owners_df.withColumn("set_id", sha2(to_json(sort_array("items")), 256))
    )
    tile_count = ceil(count("*") / tile_side).alias("tiles")
    sets_df = materialize(
        owners_df.groupBy("set_id").agg(first("items").alias("items"), tile_count)
    )
    signatures_df = materialize(_compute_signatures(sets_df, threshold, miss_rate))
    candidates_df = _find_candidate_pairs(signatures_df, threshold, tile_side).union(
        sets_df.select("set_id", "set_id")
    )
    matches_df = _score_pairs(candidates_df, sets_df).filter(
        col("similarity") >= threshold
    )
    return _expand_to_owner_pairs(matches_df, owners_df, sets_df).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )
