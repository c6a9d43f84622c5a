"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose postings are the vectors' weights in that dimension, ordered by id. A term's score
contribution is bounded by the query weight times its maximum posting (or its minimum, for a negative weight). Terms
whose combined upper bounds cannot exceed the current k-th score are non-essential. Only the postings of essential
terms are traversed; the rest are probed, highest bound first, for candidates that can still enter the top k.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard for one block, and
the top hits from all shards are merged.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tabletrend.llm.arrays import owners, concat_ranges
from tabletrend.llm.frames import deduplicate_by_key, settle
from tabletrend.llm.tasks import map_cogroups

_INT64_INFO = np.iinfo(np.int64)
# Postings are traversed in chunks that grow geometrically by this factor, so the pruning threshold rises early.
_GROWTH_FACTOR = 8
_TERMS_PER_PROBE = 4


def quantise_embedding(embedding: str, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Return null if the vector contains a null, NaN or infinity."""
    components = col(embedding).cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def _to_term_major(vectors: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = np.zeros((num_terms, len(vectors)), np.int64)
    weights[concat_ranges(0, lengths), owners(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return weights


def find_above_threshold(
    query: np.ndarray, postings: np.ndarray, upper_bounds: np.ndarray, threshold: int
) -> tuple:
    """Return the indices and scores of the vectors in ``postings`` that score above ``threshold``."""
    sorted_terms = np.argsort(upper_bounds)
    sorted_terms = sorted_terms[query[sorted_terms] != 0]
    cumulative_bounds = np.concatenate(([0], np.cumsum(upper_bounds[sorted_terms])))
    num_nonessential = max(
        0, int(np.searchsorted(cumulative_bounds, threshold, "right")) - 1
    )
    essential_terms = sorted_terms[num_nonessential:]
    candidates = np.arange(postings.shape[1])
    scores = np.einsum("t,tv->v", query[essential_terms], postings[essential_terms])
    while True:
        can_exceed_threshold = scores + cumulative_bounds[num_nonessential] > threshold
        candidates = candidates[can_exceed_threshold]
        scores = scores[can_exceed_threshold]
        if not num_nonessential or not len(candidates):
            return candidates, scores
        probe_terms = sorted_terms[
            max(0, num_nonessential - _TERMS_PER_PROBE) : num_nonessential
        ]
        scores = scores + np.einsum(
            "t,tv->v", query[probe_terms], postings[probe_terms[:, None], candidates]
        )
        num_nonessential -= len(probe_terms)


def _search_shard(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> tuple:
    shard = shard.sort_by("vec_id")
    num_terms = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    postings, queries = (
        _to_term_major(shard["vector"], num_terms),
        _to_term_major(block["vector"], num_terms).T,
    )
    max_abs_score = num_terms * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (postings, queries)
    )
    if max_abs_score >= _INT64_INFO.max:
        postings, queries = postings.astype(object), queries.astype(object)

    ids = shard["vec_id"].to_numpy()
    max_hits = k + skip_own
    chunks = []
    start = 0
    while start < len(ids):
        chunk = np.ascontiguousarray(
            postings[:, start : _GROWTH_FACTOR * max(start, max_hits)]
        )
        chunks.append(
            (start, chunk, chunk.min(axis=1, initial=0), chunk.max(axis=1, initial=0))
        )
        start += chunk.shape[1]

    hits = []
    for query_id, query in zip(block["query_id"].to_pylist(), queries):
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, postings.dtype)
        for start, chunk, min_weights, max_weights in chunks:
            # Later vectors have larger ids and lose ties, so they must strictly exceed the threshold.
            threshold = scores[-1] if len(top_ids) == max_hits else -max_abs_score - 1
            hit_idx, hit_scores = find_above_threshold(
                query,
                chunk,
                np.maximum(query * min_weights, query * max_weights),
                threshold,
            )
            top_ids = np.append(top_ids, ids[start + hit_idx])
            scores = np.append(scores, hit_scores)
            top_idx = np.argsort(-scores, kind="stable")[:max_hits]
            top_ids = top_ids[top_idx]
            scores = scores[top_idx]
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        hits.append(
            np.stack([np.full(len(top_ids), query_id), top_ids, scores])[
                :, (top_ids != query_id) | (not skip_own)
            ]
        )
    return tuple(np.concatenate(hits, axis=1))


def _get_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    vectors = settle(
        df.select(col(key).cast("bigint"), col("vector").cast("array<bigint>"))
    )
    return deduplicate_by_key(
        vectors.filter(size(array_compact("vector")) == array_size("vector")),
        key,
        "vector",
    )


def find_top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` is keyed by ``vec_id`` and ``queries`` by ``query_id``; both have an integer array column ``vector``.
    ``skip_own`` excludes the vector with the same id as the query. Ties go to the smaller ``vec_id``. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range. Rows with a null id, a null vector or a null component
    are dropped. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    vectors = _get_valid_vectors(vectors, "vec_id")
    queries = _get_valid_vectors(queries, "query_id")
    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1

    def partition_and_replicate(
        df: DataFrame,
        key: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ) -> DataFrame:
        partitioned = df.withColumn(
            hash_axis[0], pmod(xxhash64(key), lit(hash_axis[1])).cast("int")
        )
        return partitioned.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )

    hits = map_cogroups(
        partition_and_replicate(
            vectors, "vec_id", ("shard", num_shards), ("block", num_blocks)
        ),
        partition_and_replicate(
            queries, "query_id", ("block", num_blocks), ("shard", num_shards)
        ),
        ["shard", "block"],
        partial(_search_shard, k=k, skip_own=skip_own),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
