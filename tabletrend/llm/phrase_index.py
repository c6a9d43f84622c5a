"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document: each *segment* covers a few megabytes of text and has one row per term, holding
that term's positions in the segment. This bounds the posting list size even for the most frequent terms and lets each
segment be searched independently. The row for the empty term lists the segment's documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, length

from tabletrend.llm.arrays import (
    lengths_to_bounds,
    merge_spans_by_group,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tabletrend.llm.frames import (
    settle,
    get_document_texts,
    encode_utf8,
    with_exclusive_prefix_sum,
)
from tabletrend.llm.tasks import ROW_BYTES, map_each_group, map_text_batches
from tabletrend.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

_INDEX_SCHEMA = "segment bigint, term binary, gaps binary, documents array<struct<doc_id: bigint, n_words: bigint>>"
_MATCHES_SCHEMA = "doc_id bigint, item bigint, start int, end int"
_DIRECTORY_TERM = b""
_CANDIDATE_BATCH_SIZE = 1_000_000


def _encode_terms(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Dictionary-encode the texts, returning each word's term ID, the vocabulary, and each text's word count."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    term_ids, vocabulary = words.encoded()
    return (
        term_ids.astype(np.int64),
        pc.binary_slice(vocabulary, 0, -1).cast(pa.binary()),
        words.counts,
    )


def _index_segment(rows: pa.RecordBatch) -> tuple:
    term_ids, vocabulary, word_counts = _encode_terms(rows["text"].to_pylist())
    positions = (
        np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    ).astype("<i4")
    bounds = lengths_to_bounds(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]

    num_rows = len(vocabulary) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(bounds, bounds[-1]) * 4),
        pa.py_buffer(gaps),
    ]
    documents = pa.StructArray.from_arrays(
        [rows["doc_id"].to_numpy(), word_counts], ["doc_id", "n_words"]
    )
    return (
        np.full(num_rows, rows["doc_id"][0].as_py()),
        pa.concat_arrays([vocabulary, pa.array([_DIRECTORY_TERM])]),
        pa.Array.from_buffers(pa.large_binary(), num_rows, buffers),
        pa.ListArray.from_arrays(
            np.append(np.zeros(num_rows), len(documents)).astype(np.int32), documents
        ),
    )


class _Segment:
    """One segment's postings for the query terms, packed as sorted ``term_id << 32 | position`` integers."""

    def __init__(self, rows: pa.Table, vocabulary_size: int):
        rows = rows.sort_by("number")
        self.doc_ids, word_counts = (
            field.to_numpy() for field in rows["documents"][0].values.flatten()
        )
        self.bounds = lengths_to_bounds(word_counts)
        term_ids = rows["number"].to_numpy()[1:]
        gap_lists = rows["gaps"].to_pylist()[1:]
        lengths = np.array([len(gaps) // 4 for gaps in gap_lists], np.int64)
        prefix_sums = lengths_to_bounds(np.frombuffer(b"".join(gap_lists), "<i4"))
        postings = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[lengths_to_bounds(lengths)[:-1]], lengths
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.frequency = np.zeros(vocabulary_size, np.int64)
        self.frequency[term_ids] = lengths

    def _next_place(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its given position, or a sentinel past the segment's end."""
        next_positions = self.postings[
            np.searchsorted(self.postings, term_ids << 32 | positions)
        ] - (term_ids << 32)
        return np.minimum(next_positions, 1 << 31)

    def find(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, start and end of every match of the given equal-length phrases."""
        rarity_order = np.argsort(self.frequency[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        phrase_idx = owners(self.frequency[rarest])
        postings = self.postings[
            concat_ranges(
                np.searchsorted(self.postings, rarest << 32), self.frequency[rarest]
            )
        ]
        start = (
            (postings & 0xFFFFFFFF)
            - rarity_order[phrase_idx, 0]
            - np.arange(slop + 1)[:, None]
        ).ravel()
        phrase_idx, start = np.tile(phrase_idx, slop + 1)[start >= 0], start[start >= 0]
        for offsets in rarity_order.T[1:]:
            expected_pos = start + offsets[phrase_idx]
            in_range = (
                self._next_place(phrases[phrase_idx, offsets[phrase_idx]], expected_pos)
                <= expected_pos + slop
            )
            phrase_idx, start = phrase_idx[in_range], start[in_range]

        end, valid = start + phrases.shape[1], True
        if slop:
            end = reduce(
                lambda pos, term_ids: self._next_place(term_ids[phrase_idx], pos) + 1,
                phrases.T,
                start,
            )
            valid = (self._next_place(phrases[phrase_idx, 0], start) == start) & (
                end - start <= phrases.shape[1] + slop
            )
        valid &= end <= self.bounds[np.searchsorted(self.bounds, start, "right")]
        return phrase_idx[valid], start[valid], end[valid]


def _search_segment(rows: pa.Table, block: Broadcast, window: int, slop: int) -> tuple:
    item_keys, term_ids, word_counts = block.value
    segment = _Segment(rows, term_ids.max(initial=-1) + 1)
    widths = np.minimum(word_counts, window)
    bounds = lengths_to_bounds(word_counts)
    spans = [np.zeros((3, 0), np.int64)]
    for width in np.unique(widths[widths > 0]).tolist():
        n_windows = np.where(widths == width, word_counts - width + 1, 0)
        items, phrases = (
            owners(n_windows),
            term_ids[concat_ranges(bounds[:-1], n_windows)[:, None] + np.arange(width)],
        )
        n_candidates = segment.frequency[phrases].min(axis=1) * (slop + 1)
        items, phrases, n_candidates = (
            column[n_candidates > 0] for column in (items, phrases, n_candidates)
        )
        for batch in slice_by_weight(n_candidates, _CANDIDATE_BATCH_SIZE):
            phrase_idx, start, end = segment.find(phrases[batch], slop)
            # Offset positions by the document index so that spans from adjacent documents are never merged.
            doc_idx = np.searchsorted(segment.bounds, start, "right") - 1
            spans.append(
                np.stack(
                    merge_spans_by_group(
                        items[batch][phrase_idx], start + doc_idx, end + doc_idx
                    )
                )
            )
    item_idx, start, end = merge_spans_by_group(*np.concatenate(spans, axis=1))
    doc_starts = segment.bounds + np.arange(len(segment.bounds))
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    return (
        segment.doc_ids[doc_idx],
        item_keys[item_idx],
        start - doc_starts[doc_idx],
        end - doc_starts[doc_idx],
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted phrase index that is built once and can be searched for any number of test sets."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index ``docs`` and write the result to a new directory at ``path``, or to the session's shared directory."""
        postings = map_text_batches(
            get_document_texts(docs), _index_segment, _INDEX_SCHEMA, segment_bytes
        )
        if path is None:
            return cls(settle(postings))
        postings.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of each indexed document."""
        return self.postings.select(inline("documents"))

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find matches of any ``window`` consecutive words of each item.

        Returns ``doc_id``, ``item_id``, ``start`` and ``end``. An item shorter than ``window`` is treated as a single
        window, and an item with no words matches nothing. A match contains the window's words in order, with at most
        ``slop`` other words in between. Posting lists are intersected starting with the rarest term. Overlapping or
        adjacent matches of the same item are merged into one range of word offsets.

        Items are broadcast in blocks of ``block_bytes``, plus at most one item, and each block scans the index once.
        """
        distinct_items = items.select("item_id", encode_utf8().alias("text")).distinct()
        keyed_items = settle(
            with_exclusive_prefix_sum(
                distinct_items, "item", length("text") + ROW_BYTES, ["text", "item_id"]
            )
        )
        starts = range(
            0, (keyed_items.agg(F.max("item")).first()[0] or 0) + 1, block_bytes
        )
        blocks = (
            keyed_items.filter(col("item").between(start, start + block_bytes - 1))
            for start in starts
        )
        matches = reduce(
            DataFrame.union,
            (self._search_block(block, window, slop) for block in blocks),
        )
        return matches.join(keyed_items.select("item", "item_id"), "item").select(
            "doc_id", "item_id", "start", "end"
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        rows = items.select("item", "text").toArrow()
        term_ids, vocabulary, word_counts = _encode_terms(rows["text"].to_pylist())
        query_terms = pa.table(
            {
                "term": [_DIRECTORY_TERM, *vocabulary.to_pylist()],
                "number": np.arange(-1, len(vocabulary)),
            }
        )
        postings = self.postings.join(
            broadcast(spark.createDataFrame(query_terms)), "term"
        ).drop("term")
        block = spark.sparkContext.broadcast(
            (rows["item"].to_numpy(), term_ids, word_counts)
        )
        search_fn = partial(_search_segment, block=block, window=window, slop=slop)
        matches = settle(
            map_each_group(postings, "segment", search_fn, _MATCHES_SCHEMA)
        )
        block.unpersist()
        return matches
