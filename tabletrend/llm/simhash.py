"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its ball, the variants are shuffled, and fingerprints with
a colliding variant are connected by an edge.

Variants are partitioned by a *prefix* of their low-order bytes (the ``stem`` column). A fingerprint's variants that
share a prefix are shuffled as a single row and expanded after the shuffle. A prefix with too many variants for one
task is repeatedly extended by one byte, so neither a large corpus nor a dense cluster of near-duplicates overloads
a task.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
)

from tabletrend.llm.arrays import lengths_to_bounds, concat_ranges, runs
from tabletrend.llm.frames import settle, get_document_texts, exclude_doc_ids
from tabletrend.llm.tasks import map_each_group, map_text_batches, columns_to_numpy
from tabletrend.llm.words import LOWERCASE_TABLE, TokenizedTexts
from tabletrend.operators.components import connected_components
from tabletrend.operators.joins import join_summary
from tabletrend.session import tidy

_SEED = 42


def _simhash_batch(rows: pa.RecordBatch, shingle: int) -> tuple:
    words = TokenizedTexts.of(rows["text"].to_pylist(), LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingles = words.phrases(starts, starts + np.repeat(widths, n_shingles))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bounds = lengths_to_bounds(n_shingles).tolist()
    bit_counts = np.array(
        [
            bits[start:end].sum(axis=0, dtype=np.uint32)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    return rows["doc_id"], np.packbits(bit_counts > n_shingles[:, None] // 2).view(
        np.int64
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the XXH64 hashes of the document's shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle, and a text with
    no words has a fingerprint of zero.
    """
    return map_text_batches(
        get_document_texts(docs),
        partial(_simhash_batch, shingle=shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def _hamming_ball_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` bits set, all within the bit range [low, high)."""
    masks = np.zeros(1, np.uint64)
    single_bit_masks = 1 << np.arange(low, high, dtype=np.uint64)
    for _ in range(radius):
        masks = np.union1d(masks, masks[:, None] | single_bit_masks)
    return masks


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _link_collisions(rows: pa.Table, stem_bits: int, distance: int) -> tuple:
    """Return edges connecting the fingerprints within ``distance`` that share a variant under one prefix."""
    fingerprints, prefixes = (
        column.view(np.uint64)
        for column in columns_to_numpy(rows, "fingerprint", "stem")
    )
    flipped_bits = (fingerprints ^ prefixes) & ((1 << stem_bits) - 1)
    remaining_radius = (distance + 1) // 2 - np.bitwise_count(flipped_bits)
    variants, sources = [], []
    for radius in np.unique(remaining_radius).tolist():
        indices = np.flatnonzero(remaining_radius == radius).astype(np.int32)
        masks = _hamming_ball_masks(stem_bits, 64, radius)
        variants.append(((fingerprints ^ flipped_bits)[indices, None] ^ masks).ravel())
        sources.append(np.repeat(indices, len(masks)))
    variants = np.concatenate(variants)
    sources = np.concatenate(sources)

    order = np.argsort(variants)
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    has_collision = np.append(equals_next, False) | np.append(False, equals_next)
    variants = variants[has_collision]
    sources = sources[order[has_collision]]
    # A star graph per variant suffices: any fingerprint with a match in the group also matches the one closest to
    # the variant, so that one is used as the hub.
    run_starts, run_lengths = runs(variants)
    distance_keys = (
        np.bitwise_count(variants ^ fingerprints[sources]).astype(np.int64) << 32
        | sources
    )
    hubs = np.repeat(
        np.minimum.reduceat(distance_keys, run_starts) & 0xFFFFFFFF, run_lengths
    )
    pairs = np.unique(hubs << 32 | sources)
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
    )

    roots = _find_component_roots(
        len(fingerprints), left[within_distance], right[within_distance]
    )
    non_root = roots != np.arange(len(fingerprints))
    return fingerprints[non_root].view(np.int64), fingerprints[roots[non_root]].view(
        np.int64
    )


def _count_flipped_bits(stem_bits: int) -> Column:
    """Return the Hamming distance between a prefix and the corresponding bits of its fingerprint."""
    diff = col("fingerprint").bitwiseXOR(col("stem"))
    return bit_count(shiftleft(diff, 64 - stem_bits)) if stem_bits else lit(0)


def _extend_prefixes(prefixes: DataFrame, stem_bits: int, radius: int) -> DataFrame:
    """Extend each prefix with every variant of its fingerprint's next byte that stays within ``radius``."""
    mask_lists = (
        ",".join(f"{mask}L" for mask in _hamming_ball_masks(0, 8, radius - flips))
        for flips in range(radius + 1)
    )
    masks = array(*(expr(f"array({mask_list})") for mask_list in mask_lists))[
        _count_flipped_bits(stem_bits)
    ]
    next_byte = (
        shiftright("fingerprint", stem_bits).bitwiseAND(255).bitwiseXOR(col("mask"))
    )
    prefix = col("stem").bitwiseOR(shiftleft(next_byte, stem_bits))
    return prefixes.withColumn("mask", explode(masks)).select(
        "fingerprint", prefix.alias("stem")
    )


def _build_near_duplicate_edges(
    distinct_fingerprints: DataFrame, distance: int, crowd: int
) -> DataFrame:
    radius = (distance + 1) // 2
    prefixes = distinct_fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("stem")
    )
    edges = []
    for stem_bits in range(8, 65, 8):
        prefixes = _extend_prefixes(prefixes, stem_bits - 8, radius)
        ball_sizes = [
            sum(comb(64 - stem_bits, n) for n in range(radius - flips + 1))
            for flips in range(radius + 1)
        ]
        variant_counts = prefixes.groupBy("stem").agg(
            F.sum(lit(ball_sizes)[_count_flipped_bits(stem_bits)]).alias("variants")
        )
        hot_prefixes = settle(
            variant_counts.filter((col("variants") > crowd) & lit(stem_bits < 64))
        )
        link_fn = partial(_link_collisions, stem_bits=stem_bits, distance=distance)
        edges.append(
            map_each_group(
                prefixes.join(hot_prefixes, "stem", "anti"),
                "stem",
                link_fn,
                "left bigint, right bigint",
            )
        )
        if hot_prefixes.isEmpty():
            break
        prefixes = settle(prefixes.join(hot_prefixes, "stem", "semi"))
    return reduce(DataFrame.union, edges).distinct()


@tidy
def group_fingerprints(
    prints: DataFrame, max_distance: int = 4, crowd: int = 3_000_000
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each fingerprint's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``crowd`` is the maximum
    number of variants a task expands at once, and only affects performance.
    """
    prints = settle(prints.select("doc_id", "fingerprint"))
    distinct_fingerprints = settle(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    edges = _build_near_duplicate_edges(distinct_fingerprints, max_distance, crowd)
    nodes = connected_components(
        edges.select(*(col(col_name).cast("string") for col_name in edges.columns))
    )
    components = nodes.select(
        col("node").cast("bigint").alias("fingerprint"), col("component").cast("bigint")
    )
    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = settle(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_doc_ids = members.groupBy("component").agg(F.min("first").alias("component_id"))
    component_ids = join_summary(members, min_doc_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return prints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum ID in its near-duplicate group.

    Null and blank texts share a fingerprint, so they form one group. Rows with the same ID are treated as one
    document, and rows with a null ID are dropped.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


@tidy
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`group_near_duplicates` group, with all its columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return exclude_doc_ids(docs, groups.filter(col("doc_id") != col("component_id")))
