"""Locate duplicated content in a corpus.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the k-gram with the minimum hash in each window of a text as
its *anchor*. Identical windows select identical anchors, so a window with a unique anchor cannot be a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tabletrend.llm.arrays import (
    lengths_to_bounds,
    factorize,
    merge_spans_by_group,
    runs,
    mix64,
    rolling_argmin,
    window_starts,
)
from tabletrend.llm.frames import choose_bucket_count
from tabletrend.llm.tasks import Packing, map_each_group, map_text_batches

SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"

_OCCURRENCES_PER_BUCKET = 500_000

# Takes a batch of texts. Returns each occurrence's key (a row of 64-bit words), row index and offset.
OccurrenceFinder = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, anchor_length: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the key, text index and offset of each window's anchor, given rolling hashes of ``anchor_length``."""
    positions = rolling_argmin(hashes, window - anchor_length + 1)[
        window_starts(bounds, window)
    ]
    positions = positions[runs(positions)[0]]
    text_indices = np.searchsorted(bounds, positions, "right") - 1
    return hashes[positions, None], text_indices, positions - bounds[text_indices]


def _bucket_occurrences(
    rows: pa.RecordBatch, find: OccurrenceFinder, packing: Packing, buckets: int
) -> list:
    keys, row_indices, offsets = find(rows)
    doc_ids = rows["doc_id"].to_numpy()[row_indices]
    key_codes = factorize(keys)
    is_first = np.diff(np.maximum.accumulate(key_codes), prepend=-1) > 0
    bucket_hashes = mix64(np.where(is_first, keys[:, 0], doc_ids.view(np.uint64)))
    return packing.pack(
        bucket_hashes % buckets,
        keys,
        doc_ids,
        offsets,
        np.bincount(key_codes)[key_codes] > 1,
    )


def _filter_repeated_keys(rows: pa.Table, packing: Packing) -> tuple:
    keys, doc_ids, offsets, is_known_repeat = packing.unpack(rows)
    key_codes = factorize(keys)
    is_repeated = is_known_repeat | (np.bincount(key_codes)[key_codes] > 1)
    return (
        keys[is_repeated, 0].view(np.int64),
        doc_ids[is_repeated],
        offsets[is_repeated],
    )


def find_repeated_occurrences(
    texts: DataFrame, find: OccurrenceFinder, expected_count: int, key_words: int = 1
) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``offset`` of each occurrence whose key is not unique.

    ``expected_count`` estimates the total number of occurrences. Each batch sends only the first occurrence of a key
    to that key's bucket. The rest are known duplicates and are bucketed by document, so even a hot key that makes up
    a third of the corpus causes no skew.
    """
    packing = Packing(
        key=(np.uint64, (key_words,)), doc_id=np.int64, offset=np.int32, known=bool
    )
    buckets = choose_bucket_count(
        texts.sparkSession, expected_count, _OCCURRENCES_PER_BUCKET
    )
    assign_buckets = partial(
        _bucket_occurrences, find=find, packing=packing, buckets=buckets
    )
    # Sort for deterministic batches: a retried task must assign each occurrence to the same bucket as before.
    bucketed = map_text_batches(
        texts.sortWithinPartitions("doc_id"), assign_buckets, packing.schema
    )
    filter_repeated = partial(_filter_repeated_keys, packing=packing)
    return map_each_group(
        bucketed, "bucket", filter_repeated, "key bigint, doc_id bigint, offset int"
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add an array column of each text's ``spans`` (``doc_id``, ``start``, ``end``), which may overlap."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left")


def merge_span_lists(span_lists: pa.ListArray) -> pa.ListArray:
    """Sort the spans in each list and merge those that overlap or are adjacent."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    row_indices, starts, ends = merge_spans_by_group(
        pc.list_parent_indices(span_lists).to_numpy(), starts, ends
    )
    offsets = lengths_to_bounds(
        np.bincount(row_indices, minlength=len(span_lists))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def complement_spans(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Return the intervals of [0, length) not covered by ``spans``, which must be sorted and disjoint."""
    endpoints = [0, *(endpoint for span in spans for endpoint in span.values()), length]
    return list(zip(endpoints[::2], endpoints[1::2]))
