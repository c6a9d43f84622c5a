"""Remove byte substrings that occur earlier in the corpus, using distributed prefix doubling.

Each position is assigned a *rank* for the prefix of its suffix: the first position with the same prefix. The ranks
at ``p`` and ``p + offset`` identify a prefix up to twice as long, so Spark sorts these pairs and reranks the
positions until the prefix length reaches the threshold. Positions with a unique rank are dropped from the sort
(Manber and Myers, 1993; discarding as in Dementiev et al., 2008). After the last round, a position that differs
from its rank is the start of a duplicate substring.

Three optimisations reduce the sort size without changing the result. Text with no repeated winnowing anchor nearby
is unique and is filtered out before the initial ranking. The remaining segments are deduplicated, since identical
segments would get identical ranks. Finally, consecutive positions in a repeat have consecutive ranks, so they are
shuffled and compared as runs: the row (position, rank, length) encodes (position + i, rank + i) for each i < length.
Hashes only select where bytes are compared, so a collision cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    substring,
)

from tabletrend.llm.anchors import (
    SPANS_SCHEMA,
    complement_spans,
    merge_span_lists,
    find_repeated_occurrences,
    winnow,
    with_spans,
)
from tabletrend.llm.arrays import (
    lengths_to_bounds,
    factorize,
    merge_spans_by_group,
    owners,
    concat_ranges,
    runs,
    mix64,
    slice_by_weight,
    rolling_hashes,
    rolling_argmin,
    window_starts,
)
from tabletrend.llm.frames import (
    choose_bucket_count,
    settle,
    get_document_texts,
    count_text_bytes,
    with_exclusive_prefix_sum,
)
from tabletrend.llm.tasks import (
    Packing,
    map_each_group,
    map_sorted_groups,
    map_text_batches,
    columns_to_numpy,
)
from tabletrend.operators.joins import join_summary
from tabletrend.session import tidy

_RUNS_SCHEMA = "position bigint, rank bigint, length int"
_PAIR_COLUMNS = ["left", "right", "length"]
_WORD_BYTES = 8
# Rank pairs are built in blocks of 2**16 positions and sorted in cells of 2**7 left ranks.
_BLOCK_BITS = 16
_CELL_BITS = 7
# Hashing makes dozens of passes over eight bytes per position. This chunk size keeps them in the per-core cache.
_HASH_CHUNK_BYTES = 1 << 15


def _concat_texts(
    rows: pa.RecordBatch, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the 64-bit word starting at each position, and the text boundaries."""
    texts = rows["text"].to_pylist()
    bounds = lengths_to_bounds([len(text) for text in texts])
    data = b"".join([*texts, bytes(padding + _WORD_BYTES)])
    return (
        np.frombuffer(data, np.uint8),
        np.ndarray(bounds[-1], "<u8", data, strides=(1,)).copy(),
        bounds,
    )


def _apply_in_chunks(func: Callable[[slice], tuple], rows: pa.RecordBatch) -> tuple:
    """Call ``func`` with the slice for each chunk of rows and concatenate the returned columns."""
    chunks = slice_by_weight(
        pc.binary_length(rows["text"]).to_numpy(), _HASH_CHUNK_BYTES
    )
    return tuple(map(np.concatenate, zip(*map(func, chunks))))


def _find_anchors(rows: pa.RecordBatch, anchor: int, window: int) -> tuple:
    def winnow_chunk(chunk: slice) -> tuple:
        _, words, bounds = _concat_texts(rows[chunk], 0)
        keys, row_idx, offsets = winnow(
            rolling_hashes(mix64(words), anchor, _WORD_BYTES), bounds, anchor, window
        )
        return keys, row_idx + chunk.start, offsets

    return _apply_in_chunks(winnow_chunk, rows)


def _extract_segments(rows: pa.RecordBatch, anchor: int, window: int) -> tuple:
    texts = rows["text"].to_pylist()
    offsets = rows["anchors"].flatten().to_numpy()
    row_idx = pc.list_parent_indices(rows["anchors"]).to_numpy()
    row_idx, starts, ends = merge_spans_by_group(
        row_idx, np.maximum(offsets + anchor - window, 0), offsets + window
    )
    segments = [
        texts[i][start:end]
        for i, start, end in zip(row_idx.tolist(), starts.tolist(), ends.tolist())
    ]
    return rows["doc_id"].to_numpy()[row_idx], starts, segments


@tidy
def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments that may contain a duplicate, each with a global ``position`` (corpus order, one-byte gaps)."""
    params = {"anchor": max(_WORD_BYTES, min(32, window // 2)), "window": window}
    expected_anchors = 2 * count_text_bytes(texts) // (window - params["anchor"] + 2)
    occurrences = find_repeated_occurrences(
        texts, partial(_find_anchors, **params), expected_anchors
    )
    anchors = settle(
        occurrences.groupBy("doc_id").agg(collect_list("offset").alias("anchors"))
    )
    schema = "doc_id bigint, offset int, text binary"
    segments = settle(
        map_text_batches(
            texts.join(anchors, "doc_id"), partial(_extract_segments, **params), schema
        )
    )
    lengths = segments.select("doc_id", "offset", F.length("text").alias("size"))
    positions = with_exclusive_prefix_sum(
        lengths, "position", col("size") + 1, ["doc_id", "offset"]
    )
    return settle(segments.join(positions, ["doc_id", "offset"]))


def _make_strip_packer(prefix: int) -> Packing:
    return Packing(
        position=np.int64, count=np.uint8, data=(np.uint8, (2 * prefix - _WORD_BYTES,))
    )


def _locate_strips(
    words: np.ndarray, bounds: np.ndarray, prefix: int, buckets: int
) -> tuple:
    """Bucket prefixes by their eight-byte minimizer, grouping consecutive prefixes that share it into a *strip*.

    Returns each strip's bucket, start position and prefix count.
    """
    hashes = mix64(words)
    starts = window_starts(bounds, prefix)
    minimizer_idx = rolling_argmin(hashes, prefix - _WORD_BYTES + 1)[starts]
    first_idx, counts = runs(minimizer_idx)
    return (
        (mix64(hashes[minimizer_idx[first_idx]]) % buckets).view(np.int64),
        starts[first_idx],
        counts,
    )


def _count_bucket_loads(rows: pa.RecordBatch, prefix: int, buckets: int) -> tuple:
    bucket_ids, _, counts = _apply_in_chunks(
        lambda chunk: _locate_strips(
            *_concat_texts(rows[chunk], 0)[1:], prefix, buckets
        ),
        rows,
    )
    unique_buckets, inverse = np.unique(bucket_ids, return_inverse=True)
    return unique_buckets, np.bincount(inverse, counts).astype(np.int64)


def _pack_strips(rows: pa.RecordBatch, prefix: int, buckets: int) -> list:
    width = 2 * prefix - _WORD_BYTES
    positions = rows["position"].to_numpy()

    def extract_strips(chunk: slice) -> tuple:
        data, words, bounds = _concat_texts(rows[chunk], width)
        bucket_ids, starts, counts = _locate_strips(words, bounds, prefix, buckets)
        strips = sliding_window_view(data, width)[starts]
        strips[np.arange(width) >= (counts + prefix - 1)[:, None]] = 0
        row_idx = np.searchsorted(bounds, starts, "right") - 1
        return (
            bucket_ids,
            positions[chunk][row_idx] + starts - bounds[row_idx],
            counts,
            strips,
        )

    return _make_strip_packer(prefix).pack(*_apply_in_chunks(extract_strips, rows))


def _merge_runs(
    indices: np.ndarray,
    sizes: np.ndarray,
    *columns: np.ndarray,
    apart: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs at ``indices`` that are contiguous in every column and, if given, equal in ``apart``.

    Returns the start index and length of each merged run.
    """
    bounds = lengths_to_bounds(sizes[indices])
    first_idx, counts = runs(
        *(column[indices] - bounds[:-1] for column in columns),
        *([] if apart is None else [apart[indices]]),
    )
    return indices[first_idx], bounds[first_idx + counts] - bounds[first_idx]


def _min_position_by_group(group_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    min_positions = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, positions)
    return min_positions[group_ids]


def _rank_shared_runs(
    group_ids: np.ndarray,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    copy_counts: np.ndarray,
) -> tuple:
    """Rank each sub-run by the first position in its group.

    Sub-runs are located by ``row_idx`` and ``offsets``, and ``copy_counts`` gives each row's number of occurrences.
    Returns the row index, offset, rank and length of each merged run of non-unique sub-runs.
    """
    ranks = _min_position_by_group(group_ids, starts[row_idx] + offsets)
    duplicate_idx = np.flatnonzero(
        (np.bincount(group_ids, copy_counts[row_idx]) > 1)[group_ids]
    )
    run_idx, lengths = _merge_runs(duplicate_idx, sizes, offsets, ranks, apart=row_idx)
    return row_idx[run_idx], offsets[run_idx], ranks[run_idx], lengths


def _rank_strips(rows: pa.Table, prefix: int) -> tuple:
    """Rank the prefixes in the first occurrence of each distinct strip, then copy its runs to every occurrence."""
    starts, counts, strips = _make_strip_packer(prefix).unpack(rows)
    strip_ids = factorize(np.column_stack([strips, counts]))
    first_idx = np.flatnonzero(starts == _min_position_by_group(strip_ids, starts))
    first_idx = first_idx[np.argsort(strip_ids[first_idx])]
    row_idx = owners(counts[first_idx])
    offsets = concat_ranges(0, counts[first_idx])
    prefix_ids = factorize(
        sliding_window_view(strips[first_idx].ravel(), prefix)[
            row_idx * strips.shape[1] + offsets
        ]
    )
    row_idx, offsets, ranks, lengths = _rank_shared_runs(
        prefix_ids,
        row_idx,
        offsets,
        np.ones_like(row_idx),
        starts[first_idx],
        np.bincount(strip_ids),
    )
    run_counts = np.bincount(row_idx, minlength=len(first_idx))
    run_idx = concat_ranges(
        lengths_to_bounds(run_counts)[strip_ids], run_counts[strip_ids]
    )
    return (
        np.repeat(starts, run_counts[strip_ids]) + offsets[run_idx],
        ranks[run_idx],
        lengths[run_idx],
    )


def _unpack_strips(rows: pa.RecordBatch, prefix: int) -> tuple:
    starts, counts, strips = _make_strip_packer(prefix).unpack(
        rows.rename_columns({"text": "data"})
    )
    return starts, counts, [strip.tobytes() for strip in strips]


def _rank_prefixes_distributed(strips: DataFrame, prefix: int) -> DataFrame:
    """Compute the same ranks as :func:`_rank_strips`, for buckets of any size."""
    unpack = partial(_unpack_strips, prefix=prefix)
    unpacked = map_text_batches(
        strips.withColumnRenamed("data", "text"),
        unpack,
        "position bigint, count int, data binary",
    )
    prefixes = unpacked.withColumn(
        "skip", explode(sequence(lit(0), col("count") - 1))
    ).select(
        (col("position") + col("skip")).alias("position"),
        substring("data", col("skip") + 1, prefix).alias("prefix"),
    )
    prefix_stats = prefixes.groupBy("prefix").agg(
        F.min("position").alias("rank"), count("*").alias("count")
    )
    ranked = join_summary(prefixes, prefix_stats.filter(col("count") > 1), ["prefix"])
    return ranked.select("position", "rank", lit(1).alias("length"))


def _compute_initial_ranks(stretches: DataFrame, prefix: int, crowd: int) -> DataFrame:
    """Return ranked runs of the positions whose first ``prefix`` bytes are not unique."""
    buckets = choose_bucket_count(
        stretches.sparkSession, count_text_bytes(stretches), max(1, crowd // 4)
    )
    texts = stretches.select("position", "text")
    params = {"prefix": prefix, "buckets": buckets}
    loads = map_text_batches(
        texts,
        partial(_count_bucket_loads, **params),
        "bucket bigint, load bigint",
        2 << 20,
    )
    skewed_buckets = settle(
        loads.groupBy("bucket")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > crowd)
    )
    strips = map_text_batches(
        texts,
        partial(_pack_strips, **params),
        _make_strip_packer(prefix).schema,
        2 << 20,
    )
    unskewed_strips = strips.join(skewed_buckets, "bucket", "anti")
    ranked = map_each_group(
        unskewed_strips, "bucket", partial(_rank_strips, prefix=prefix), _RUNS_SCHEMA
    )
    if skewed_buckets.isEmpty():
        return ranked
    return ranked.union(
        _rank_prefixes_distributed(
            settle(strips.join(skewed_buckets, "bucket", "semi")), prefix
        )
    )


def _explode_blocks(first: Column, last: Column, bits: int) -> Column:
    return explode(sequence(shiftright(first, bits), shiftright(last, bits)))


def _pair_ranks_in_block(rows: pa.Table, offset: int) -> tuple:
    starts, ranks, lengths = columns_to_numpy(rows, "position", "rank", "length")
    run_idx, lengths = _merge_runs(np.argsort(starts), lengths, starts, ranks)
    starts, ends, shifts = (
        starts[run_idx],
        starts[run_idx] + lengths,
        ranks[run_idx] - starts[run_idx],
    )

    # Within the block, pair each run with every run it overlaps when shifted by the offset.
    block_start = rows["block"][0].as_py() << _BLOCK_BITS
    block_size = 1 << _BLOCK_BITS
    low = np.searchsorted(ends, starts + offset, "right")
    high = np.searchsorted(starts, ends + offset)
    left_idx = owners(high - low)
    right_idx = concat_ranges(low, high - low)
    rank_start = (
        np.maximum(starts[left_idx], starts[right_idx] - offset).clip(min=block_start)
        + shifts[left_idx]
    )
    rank_end = (
        np.minimum(ends[left_idx], ends[right_idx] - offset).clip(
            max=block_start + block_size
        )
        + shifts[left_idx]
    )

    # Split each pair's range of left ranks, [rank_start, rank_end), at cell boundaries.
    cell_counts = np.where(
        rank_start < rank_end,
        ((rank_end - 1) >> _CELL_BITS) - (rank_start >> _CELL_BITS) + 1,
        0,
    )
    pair_idx = owners(cell_counts)
    cell = concat_ranges(rank_start >> _CELL_BITS, cell_counts)
    left = np.maximum(rank_start[pair_idx], cell << _CELL_BITS)
    lengths = np.minimum(rank_end[pair_idx], (cell + 1) << _CELL_BITS) - left
    positions = left - shifts[left_idx[pair_idx]]
    return positions, left, positions + offset + shifts[right_idx[pair_idx]], lengths


def _build_rank_pairs(ranked: DataFrame, offset: int) -> DataFrame:
    """Return runs of positions with their own rank (``left``) and the rank at ``position + offset`` (``right``)."""
    blocks = _explode_blocks(
        col("position") - offset, col("position") + col("length") - 1, _BLOCK_BITS
    )
    schema = "position bigint, left bigint, right bigint, length int"
    return map_each_group(
        ranked.withColumn("block", blocks),
        "block",
        partial(_pair_ranks_in_block, offset=offset),
        schema,
    )


def _rank_pairs(rows: pa.Table) -> tuple:
    """Split each group's runs at every run boundary and rank them. Sub-runs of one interval hold the same pairs."""
    cell, gap, left, right, lengths, first_positions, counts = columns_to_numpy(
        rows, "cell", "gap", *_PAIR_COLUMNS, "first", "count"
    )
    starts = left + ((owners(runs(cell, gap)[1]) - cell) << _CELL_BITS)
    boundaries, inverse = np.unique(
        np.concatenate([starts, starts + lengths]), return_inverse=True
    )
    low, high = np.split(inverse, 2)
    run_idx = owners(high - low)
    interval_ids = concat_ranges(low, high - low)
    run_idx, offsets, ranks, sizes = _rank_shared_runs(
        interval_ids,
        run_idx,
        boundaries[interval_ids] - starts[run_idx],
        np.diff(boundaries)[interval_ids],
        first_positions,
        counts,
    )
    return left[run_idx], right[run_idx], lengths[run_idx], offsets, ranks, sizes


def _rerank(pairs: DataFrame) -> DataFrame:
    """Return runs of the positions whose rank pair is not unique, ranked by the first position with that pair.

    Runs are deduplicated before the sort. A cell holds a bounded number of distinct runs, which prevents task skew.
    """
    distinct_pairs = pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.min("position").alias("first"), count("*").alias("count")
    )
    keyed = distinct_pairs.withColumns(
        {"cell": shiftright("left", _CELL_BITS), "gap": col("right") - col("left")}
    )
    schema = "left bigint, right bigint, length int, skip int, rank bigint, size int"
    ranks = map_sorted_groups(keyed, ["cell", "gap"], _rank_pairs, schema)
    position = col("position") + col("skip")
    return pairs.join(ranks, _PAIR_COLUMNS).select(
        position.alias("position"), "rank", col("size").alias("length")
    )


@tidy
def _compute_prefix_ranks(
    stretches: DataFrame, lengths: list[int], crowd: int
) -> DataFrame:
    """Rank by each of the increasing prefix ``lengths`` and return runs of the positions with a non-unique prefix.

    Each round's intermediate table is deleted as soon as the next one is written.
    """
    *previous_lengths, length = lengths
    if not previous_lengths:
        return settle(_compute_initial_ranks(stretches, length, crowd))
    ranked = _compute_prefix_ranks(stretches, previous_lengths, crowd)
    pairs = settle(_build_rank_pairs(ranked, offset=length - previous_lengths[-1]))
    return ranked.limit(0) if pairs.isEmpty() else _rerank(pairs)


@tidy
def _find_duplicate_spans(
    texts: DataFrame, window: int, prefix: int, crowd: int
) -> DataFrame:
    """Return byte spans whose union covers exactly the windows that also occur earlier in the corpus."""
    segments = _find_candidate_segments(texts, window)
    lengths = [prefix]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    distinct_segments = settle(
        segments.groupBy("text").agg(F.min("position").alias("position"))
    )
    ranked = _compute_prefix_ranks(distinct_segments, lengths, crowd)

    block_bits = window.bit_length() + 3
    origin = col("origin")
    segment_ranges = segments.select(
        "doc_id", "offset", "size", col("position").alias("origin")
    )
    segment_ranges = segment_ranges.withColumn(
        "block", _explode_blocks(origin, origin + col("size"), block_bits)
    )
    duplicate_runs = ranked.filter(col("rank") < col("position")).withColumn(
        "block", shiftright("position", block_bits)
    )
    matched_runs = duplicate_runs.join(segment_ranges, "block").filter(
        col("position").between(origin, origin + col("size"))
    )
    start = col("position") - origin + col("offset")
    spans = matched_runs.select(
        "doc_id",
        start.alias("start"),
        (start + col("length") + window - 1).alias("end"),
    )
    # Every segment is at least one window long, so a duplicate of an earlier segment is removed entirely.
    duplicate_segments = segments.join(distinct_segments, "position", "anti").select(
        "doc_id", "offset", col("offset") + col("size")
    )
    return settle(spans.union(duplicate_segments))


def _remove_byte_spans(rows: pa.RecordBatch) -> tuple:
    texts = rows["text"].to_pylist()
    spans = merge_span_lists(rows["spans"])
    deduplicated_texts = [
        b"".join(
            text[start:end] for start, end in complement_spans(doc_spans, len(text))
        )
        for text, doc_spans in zip(texts, spans.to_pylist())
    ]
    return rows["doc_id"], pc.binary_length(rows["text"]), spans, deduplicated_texts


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, first_bytes: int = 25, crowd: int = 2_000_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then byte offset. Substrings may overlap but never cross documents. Returns
    one row per ``doc_id`` with ``n_bytes``, the maximal ``spans`` removed from the UTF-8 text, the ``kept`` bytes,
    and those bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.

    ``first_bytes`` (the length of the prefixes compared directly) and ``crowd`` (the maximum number of them processed
    together in one task) only affect performance. Null text is treated as empty. Among identical texts, the one with
    the smallest id is kept. Rows that share an id count as one document, and rows with a null id are dropped.
    """
    if not _WORD_BYTES <= first_bytes <= min(min_bytes, 256):
        raise ValueError(
            f"first_bytes must be between {_WORD_BYTES} and min_bytes, and 256 at most."
        )
    texts = get_document_texts(docs)
    texts_with_spans = with_spans(
        texts, _find_duplicate_spans(texts, min_bytes, first_bytes, crowd)
    )
    deduplicated = map_text_batches(
        texts_with_spans,
        _remove_byte_spans,
        f"doc_id bigint, n_bytes bigint, {SPANS_SCHEMA}, kept binary",
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))
