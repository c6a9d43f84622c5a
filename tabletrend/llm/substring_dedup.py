"""Remove duplicate passages using seed-and-extend matching.

Documents are joined on their winnowed anchors, the *seeds*. All occurrences of a seed are then extended together,
word by word in both directions, using partition refinement: they start in one equivalence class, which splits
wherever their words differ. This avoids enumerating pairs, so the work is linear in the number of occurrences.
Extension stops at the length threshold. A longer repeat produces a chain of overlapping matches, which are merged
into its maximal span.

A hot seed, one with too many occurrences for a single task, is instead expanded into all its candidate windows before
the shuffle, and these are joined on their 128-bit digests. This spreads the skewed key across tasks and finds the
same repeats.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, when

from tabletrend.llm.anchors import (
    SPANS_SCHEMA,
    complement_spans,
    merge_span_lists,
    find_repeated_occurrences,
    winnow,
    with_spans,
)
from tabletrend.llm.arrays import (
    factorize,
    merge_spans,
    owners,
    concat_ranges,
    rolling_hashes,
)
from tabletrend.llm.frames import settle, get_document_texts, count_text_bytes
from tabletrend.llm.tasks import map_sorted_groups, map_text_batches, columns_to_numpy
from tabletrend.llm.words import VERBATIM_TABLE, TokenizedTexts
from tabletrend.session import tidy


def _find_anchors(rows: pa.RecordBatch, seed: int, window: int) -> tuple:
    words = TokenizedTexts.of(rows["text"].to_pylist(), VERBATIM_TABLE)
    return winnow(rolling_hashes(words.hashes(), seed), words.bounds, seed, window)


def _get_context_bounds(rows: pa.RecordBatch, seed: int, window: int) -> tuple:
    """Return the tokenized rows and each seed's row index, start position, and context start and end.

    A seed's context is the range of words covered by the windows that contain it.
    """
    words = TokenizedTexts.of(rows["text"].to_pylist(), VERBATIM_TABLE)
    row_idx = pc.list_parent_indices(rows["seeds"]).to_numpy()
    seed_pos = words.bounds[row_idx] + rows["seeds"].flatten().to_numpy()
    start = np.maximum(seed_pos + seed - window, words.bounds[row_idx])
    end = np.minimum(seed_pos + window, words.bounds[row_idx + 1])
    return words, row_idx, seed_pos, start, end


def _extract_contexts(rows: pa.RecordBatch, seed: int, window: int) -> tuple:
    words, row_idx, seed_pos, start, end = _get_context_bounds(rows, seed, window)
    keys = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.phrases(seed_pos, seed_pos + seed)),
        np.uint64,
    ).view(np.int64)
    return (
        keys,
        rows["doc_id"].to_numpy()[row_idx],
        seed_pos - words.bounds[row_idx],
        seed_pos - start,
        words.phrases(start, end),
    )


def _extend_seeds(rows: pa.Table, seed: int, window: int) -> tuple:
    doc_ids, offsets, left_context_lengths = columns_to_numpy(
        rows, "doc_id", "offset", "lead"
    )
    words = TokenizedTexts.of(rows["text"].to_pylist(), VERBATIM_TABLE)
    max_extension = window - seed
    n_rows = rows.num_rows
    # One column per occurrence, aligned on the seed. Positions outside the document are padded with a sentinel
    # unique to the column, so they never match.
    word_ids = np.tile(-1 - np.arange(n_rows), (max_extension + window, 1))
    word_ids[
        concat_ranges(max_extension - left_context_lengths, words.counts),
        owners(words.counts),
    ] = words.encoded()[0]

    def refine_classes(classes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return factorize(next_words * n_rows + classes)

    seed_classes = reduce(
        refine_classes, word_ids[max_extension:window], np.zeros(n_rows, np.int64)
    )
    right_classes = list(
        accumulate(word_ids[window:], refine_classes, initial=seed_classes)
    )
    left_extension = np.full(n_rows, -1)
    right_extension = np.full(n_rows, -1)
    for n_left, left_classes in enumerate(
        accumulate(word_ids[:max_extension][::-1], refine_classes, initial=seed_classes)
    ):
        window_classes = refine_classes(
            left_classes, right_classes[max_extension - n_left]
        )
        matched = np.bincount(window_classes)[window_classes] > 1
        left_extension[matched] = n_left
        right_extension[matched & (right_extension < 0)] = max_extension - n_left
    has_match = left_extension >= 0
    return (
        doc_ids[has_match],
        (offsets - left_extension)[has_match],
        (offsets + seed + right_extension)[has_match],
    )


def _hash_candidate_windows(rows: pa.RecordBatch, seed: int, window: int) -> tuple:
    words, _, _, start, end = _get_context_bounds(rows, seed, window)
    start, end = merge_spans(start, end - window + 1)
    window_starts = concat_ranges(start, end - start)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest, words.phrases(window_starts, window_starts + window)
        )
    )
    row_idx = np.searchsorted(words.bounds, window_starts, "right") - 1
    return (
        np.frombuffer(digests, np.uint64).reshape(-1, 2),
        row_idx,
        window_starts - words.bounds[row_idx],
    )


@tidy
def _find_repeated_spans(
    texts: DataFrame, window: int, seed: int, crowd: int
) -> DataFrame:
    """Return word spans whose union covers exactly the repeated windows."""
    size_kwargs = {"seed": seed, "window": window}
    estimated_count = count_text_bytes(texts) // (2 * (window - seed + 1))
    seeds = settle(
        find_repeated_occurrences(
            texts, partial(_find_anchors, **size_kwargs), estimated_count
        )
    )
    hot_keys = settle(seeds.groupBy("key").count().filter(col("count") > crowd))
    is_hot = col("count").isNotNull()
    seeds_by_doc = (
        seeds.join(hot_keys, "key", "left")
        .groupBy("doc_id")
        .agg(
            collect_list(when(~is_hot, col("offset"))).alias("usual"),
            collect_list(when(is_hot, col("offset"))).alias("crowded"),
        )
    )
    texts_with_seeds = settle(texts.join(seeds_by_doc, "doc_id"))

    def select_seeds(seed_col: str) -> DataFrame:
        return texts_with_seeds.filter(size(seed_col) > 0).select(
            "doc_id", "text", col(seed_col).alias("seeds")
        )

    schema = "key bigint, doc_id bigint, offset int, lead int, text binary"
    contexts = map_text_batches(
        select_seeds("usual"), partial(_extract_contexts, **size_kwargs), schema
    )
    extended_spans = map_sorted_groups(
        contexts,
        ["key"],
        partial(_extend_seeds, **size_kwargs),
        "doc_id bigint, start int, end int",
    )
    estimated_count = (hot_keys.agg(F.sum("count")).first()[0] or 0) * (
        window - seed + 1
    )
    windows = find_repeated_occurrences(
        select_seeds("crowded"),
        partial(_hash_candidate_windows, **size_kwargs),
        estimated_count,
        key_words=2,
    )
    return settle(
        extended_spans.union(windows.select("doc_id", "offset", col("offset") + window))
    )


def _remove_word_spans(rows: pa.RecordBatch) -> tuple:
    words = TokenizedTexts.of(rows["text"].to_pylist(), VERBATIM_TABLE)
    spans = merge_span_lists(rows["spans"])
    removed_counts, cleaned_texts = [], []
    for doc_start, n_words, doc_spans in zip(
        words.bounds.tolist(), words.counts.tolist(), spans.to_pylist()
    ):
        byte_offsets = words.starts[doc_start:]
        removed_counts.append(sum(span["end"] - span["start"] for span in doc_spans))
        cleaned_texts.append(
            b"".join(
                words.data[byte_offsets[start] : byte_offsets[end]]
                for start, end in complement_spans(doc_spans, n_words)
            )[:-1]
        )
    return rows["doc_id"], words.counts, removed_counts, spans, cleaned_texts


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12, crowd: int = 1000
) -> DataFrame:
    """Remove every occurrence, including the first, of any repeated passage of at least ``min_words`` words.

    Words are split on ASCII whitespace and compared exactly. Occurrences may be in the same document and may overlap.
    Returns one row per ``doc_id`` with ``n_words``, ``n_removed``, the maximal removed ``spans`` as ranges of word
    offsets, and the remaining words as ``text``, joined by single spaces.

    ``seed_words`` and ``crowd`` (the maximum occurrences of a seed processed in one task) only affect performance.
    Null or empty text has no words. Identical texts with different IDs count as duplicates. Rows with the same ID are
    treated as one document, and rows with a null ID are dropped.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words.")
    texts = get_document_texts(docs)
    texts_with_spans = with_spans(
        texts, _find_repeated_spans(texts, min_words, seed_words, crowd)
    )
    deduplicated = map_text_batches(
        texts_with_spans,
        _remove_word_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, {SPANS_SCHEMA}, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
