"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens and n-grams are
identified by 64-bit hashes. Every n-gram in the training texts is counted; rare n-grams are not pruned.

Each order is interpolated with the next lower order using Witten-Bell-style smoothing:

    P(w | h) = (c(h w) + t(h) * P(w | h shortened)) / (c(h) + t(h))

The weight t(h) is the number of distinct tokens that follow h. It is estimated from c(h) using Heaps' law,
so the filter only needs to store counts. The lowest order uses additive smoothing with a pseudocount of 0.1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    log10,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tabletrend.llm.arrays import lengths_to_bounds, combine_hashes, lookup_sorted, runs
from tabletrend.llm.count_filter import (
    LEVEL_COUNTS,
    build_shard,
    read_counts,
    read_levels,
    get_shard_ids,
)
from tabletrend.llm.frames import (
    choose_bucket_count,
    releasing,
    settle,
    get_document_texts,
    count_text_bytes,
)
from tabletrend.llm.tasks import (
    Packing,
    map_each_group,
    map_cogroups,
    map_text_batches,
    columns_to_numpy,
)
from tabletrend.llm.words import LOWERCASE_TABLE, TokenizedTexts
from tabletrend.session import tidy

_START, _END = np.uint64(1), np.uint64(2)
_PSEUDO_COUNT = 0.1
_HEAPS_FACTOR, _HEAPS_EXPONENT = 8.0, 0.7
_TEXT_BYTES_PER_SHARD = 8 << 20
_TEXT_BYTES_PER_PILE = 4 << 20
# Load limits per shard replica: approximate text bytes times the n-gram order, and number of text buckets (piles).
_TEXT_BYTES_PER_COPY = 16 << 20
_PILES_PER_COPY = 1_000_000
# Network buffers used to transfer task results stay allocated, so fetch the filter in small chunks.
_BYTES_PER_FETCH = 3 << 20
_COUNTS = Packing(key=np.uint64, count=np.uint32)
_PROBES = Packing(key=np.uint64)
_ANSWERS = Packing(level=np.uint8)
_SCORES = "doc_id bigint, n_tokens bigint, score double"


class CorpusStats(NamedTuple):
    """Counts of ``documents``, ``tokens`` and ``distinct`` tokens in the training corpus."""

    documents: int
    tokens: int
    distinct: int

    def probability(self, count):
        """Return the smoothed unigram probability of a token with the given count."""
        return (count + _PSEUDO_COUNT) / (
            self.tokens + _PSEUDO_COUNT * (self.distinct + 1)
        )


def _hash_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each token, one row per length up to ``order``, and the text bounds."""
    words = TokenizedTexts.of(rows["text"].to_pylist(), LOWERCASE_TABLE)
    bounds = lengths_to_bounds(words.counts + 1)
    ngrams = [np.insert(words.hashes(), words.bounds[1:], _END)]
    while len(ngrams) < order:
        contexts = np.roll(ngrams[-1], 1)
        contexts[bounds[:-1]] = _START
        ngrams.append(combine_hashes(contexts + len(ngrams), ngrams[0]))
    return np.stack(ngrams), bounds


def _count_ngrams(rows: pa.RecordBatch, order: int, shards: int) -> list:
    keys = np.sort(_hash_ngrams(rows, order)[0], axis=None)
    run_starts, counts = runs(keys)
    return _COUNTS.pack(
        get_shard_ids(keys[run_starts], shards), keys[run_starts], counts
    )


def _sum_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = _COUNTS.unpack(rows)
    sort_order = np.argsort(keys)
    run_starts, _ = runs(keys[sort_order])
    return keys[sort_order[run_starts]].view(np.int64), np.add.reduceat(
        counts[sort_order].astype(np.int64), run_starts
    )


def _build_filter_shard(rows: pa.Table) -> tuple:
    keys, counts = _sum_counts(rows)
    return [rows["bucket"][0].as_py()], [build_shard(keys.view(np.uint64), counts)]


def _compute_log_probabilities(
    counts: np.ndarray, bounds: np.ndarray, totals: CorpusStats
) -> np.ndarray:
    """Compute each text's log10 probability from the counts of the n-grams ending at its tokens."""
    clipped_counts = np.minimum(counts[0], totals.tokens)
    probability = totals.probability(clipped_counts)
    for ngram_counts in counts[1:]:
        context_counts = np.roll(clipped_counts, 1)
        context_counts[bounds[:-1]] = totals.documents
        # An n-gram's count cannot exceed its prefix or suffix count. Clipping also removes many filter false positives.
        clipped_counts = np.minimum(
            ngram_counts, np.minimum(clipped_counts, context_counts)
        )
        backoff_weight = (
            _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
        )
        probability = (clipped_counts + backoff_weight * probability) / (
            context_counts + backoff_weight
        )
    return np.add.reduceat(np.log10(probability), bounds[:-1])


def _score_texts(
    rows: pa.RecordBatch, shards: Broadcast, order: int, totals: CorpusStats
) -> tuple:
    ngrams, bounds = _hash_ngrams(rows, order)
    counts = np.stack([read_counts(*shards.value, keys) for keys in ngrams])
    return (
        rows["doc_id"],
        np.diff(bounds),
        _compute_log_probabilities(counts, bounds, totals),
    )


def _build_lookup_requests(pile: pa.Table, order: int, shards: int) -> tuple:
    """Pack the sorted, distinct n-grams of a text bucket into one request row per target shard."""
    keys = np.sort(_hash_ngrams(pile, order)[0], axis=None)
    keys = keys[runs(keys)[0]]
    shard_ids, packed_keys = _PROBES.pack(get_shard_ids(keys, shards), keys)
    return np.full(len(shard_ids), pile["pile"][0].as_py()), shard_ids, packed_keys


def _lookup_in_shard(probes: pa.Table, shard: pa.Table) -> tuple:
    filter_data, (keys,) = np.frombuffer(
        shard["bits"][0].as_py(), np.uint8
    ), _PROBES.unpack(probes)
    key_bucket_ids = np.repeat(
        probes["pile"].to_numpy(),
        pc.binary_length(probes["key"]).to_numpy() // keys.itemsize,
    )
    bucket_ids, packed_levels = _ANSWERS.pack(
        key_bucket_ids, read_levels(filter_data, np.array([0, len(filter_data)]), keys)
    )
    return (
        bucket_ids,
        np.full(len(bucket_ids), shard["shard"][0].as_py()),
        packed_levels,
    )


def _score_lookup_results(
    pile: pa.Table, answers: pa.Table, order: int, totals: CorpusStats
) -> tuple:
    ngrams, bounds = _hash_ngrams(pile, order)
    # Shards are range-partitioned by key, so responses align with the bucket's sorted n-grams and can omit the keys.
    (levels,) = _ANSWERS.unpack(answers.sort_by("shard"))
    counts = LEVEL_COUNTS[
        levels[np.unique(ngrams.ravel(), return_inverse=True)[1]]
    ].reshape(ngrams.shape)
    return (
        pile["doc_id"].to_numpy(),
        np.diff(bounds),
        _compute_log_probabilities(counts, bounds, totals),
    )


def _score_common_tokens(
    rows: pa.RecordBatch, common: Broadcast, totals: CorpusStats
) -> tuple:
    (tokens,), bounds = _hash_ngrams(rows, 1)
    distinct_tokens, inverse = np.unique(tokens.view(np.int64), return_inverse=True)
    counts = lookup_sorted(*common.value, distinct_tokens, 0)[inverse]
    rare_bounds = lengths_to_bounds(counts == 0)[bounds]
    scores = np.add.reduceat(
        np.where(counts > 0, np.log10(totals.probability(counts)), 0), bounds[:-1]
    )
    rare_tokens = pa.ListArray.from_arrays(
        rare_bounds.astype(np.int32), tokens[counts == 0].view(np.int64)
    )
    return rows["doc_id"], np.diff(bounds - rare_bounds), scores, rare_tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model, with its materialized Bloom filter shards and the exact ``count`` of each ``token``."""

    order: int
    shard_count: int
    shards: DataFrame
    vocabulary: DataFrame
    totals: CorpusStats

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2) -> LanguageModel:
        """Count all n-grams up to ``order`` in ``docs``. A model trained on empty input scores every text as 0."""
        texts = get_document_texts(docs)
        shard_count = choose_bucket_count(
            docs.sparkSession, count_text_bytes(texts) * order, _TEXT_BYTES_PER_SHARD
        )

        def count_ngrams_up_to(max_order: int) -> DataFrame:
            return map_text_batches(
                texts,
                partial(_count_ngrams, order=max_order, shards=shard_count),
                _COUNTS.schema,
                8 << 20,
            )

        shards = settle(
            map_each_group(
                count_ngrams_up_to(order),
                "bucket",
                _build_filter_shard,
                "shard bigint, bits binary",
            )
        )
        vocabulary = settle(
            map_each_group(
                count_ngrams_up_to(1),
                "bucket",
                _sum_counts,
                "token bigint, count bigint",
            )
        )
        document_count = F.sum(when(col("token") == int(_END), col("count")))
        totals = vocabulary.agg(document_count, F.sum("count"), F.count("*")).first()
        return cls(
            order,
            shard_count,
            shards,
            vocabulary,
            CorpusStats(*(total or 0 for total in totals)),
        )

    @tidy
    def score(self, docs: DataFrame, max_broadcast_bytes: int = 256 << 20) -> DataFrame:
        """Return ``n_tokens`` and ``score``, the log10 probability of the full text, for each ``doc_id``.

        The filter is broadcast if it fits in ``max_broadcast_bytes``. Otherwise lookup requests are shuffled to its
        shards, which produces identical scores. A null text is scored as just the end token. Rows are deduplicated
        by ``doc_id``, and rows with a null id are dropped.
        """
        texts = get_document_texts(docs)
        if (
            self.shards.agg(F.sum(length("bits"))).first()[0] or 0
        ) > max_broadcast_bytes:
            return self._score_by_shuffle(texts)
        with releasing(self._broadcast_filter()) as filter_broadcast:
            score_fn = partial(
                _score_texts,
                shards=filter_broadcast,
                order=self.order,
                totals=self.totals,
            )
            return settle(map_text_batches(texts, score_fn, _SCORES))

    def _broadcast_filter(self) -> Broadcast:
        shard_sizes = dict(self.shards.select("shard", length("bits")).collect())
        bounds = lengths_to_bounds(
            [shard_sizes.get(shard, 0) for shard in range(self.shard_count)]
        )
        filter_data = np.empty(bounds[-1], np.uint8)
        for shard, bits in self.shards.repartition(
            len(filter_data) // _BYTES_PER_FETCH + 1
        ).toLocalIterator():
            filter_data[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                bits, np.uint8
            )
        return self.shards.sparkSession.sparkContext.broadcast((filter_data, bounds))

    def _score_by_shuffle(self, texts: DataFrame) -> DataFrame:
        """Score texts in hash buckets (``pile``). Each requests every distinct n-gram once and gets one byte back."""
        text_bytes = count_text_bytes(texts)
        bucket_count = choose_bucket_count(
            texts.sparkSession, text_bytes, _TEXT_BYTES_PER_PILE
        )
        bucketed_df = texts.withColumn(
            "pile", pmod(xxhash64("doc_id"), lit(bucket_count))
        )
        request_fn = partial(
            _build_lookup_requests, order=self.order, shards=self.shard_count
        )
        requests_df = map_each_group(
            bucketed_df, "pile", request_fn, "pile bigint, shard bigint, key binary"
        )

        load_per_shard = text_bytes * self.order / self.shard_count
        replica_count = math.ceil(
            max(load_per_shard / _TEXT_BYTES_PER_COPY, bucket_count / _PILES_PER_COPY)
        )
        salted_requests_df = requests_df.withColumn("copy", col("pile") % replica_count)
        schema = "pile bigint, shard bigint, level binary"
        responses_df = map_cogroups(
            salted_requests_df,
            self._copies(replica_count),
            ["shard", "copy"],
            _lookup_in_shard,
            schema,
        )
        score_fn = partial(_score_lookup_results, order=self.order, totals=self.totals)
        return settle(
            map_cogroups(bucketed_df, settle(responses_df), ["pile"], score_fn, _SCORES)
        )

    def _copies(self, count: int) -> DataFrame:
        """Replicate every ``shard`` and its ``bits`` ``count`` times, indexed by ``copy``. Includes empty shards."""
        all_shards = (
            self.shards.sparkSession.range(self.shard_count)
            .toDF("shard")
            .join(self.shards, "shard", "left")
        )
        replica_id = explode(sequence(lit(0).cast("bigint"), lit(count - 1)))
        return all_shards.select(
            "shard", coalesce("bits", lit(b"")).alias("bits"), replica_id.alias("copy")
        )

    def unigram_baseline(
        self, docs: DataFrame, max_broadcast_tokens: int = 4_000_000
    ) -> DataFrame:
        """Return ``n_known`` (in-vocabulary tokens) and ``base_score`` (from exact unigram counts) per ``doc_id``.

        Counts for the most frequent tokens are broadcast; the rest are looked up with a join.
        """
        # Fewer than n tokens can each exceed 1/n of the total count, which bounds the broadcast size.
        is_common = col("count") > self.totals.tokens // max_broadcast_tokens
        common_counts = columns_to_numpy(
            self.vocabulary.filter(is_common).toArrow().sort_by("token"),
            "token",
            "count",
        )
        schema = "doc_id bigint, n_known bigint, base_score double, rare array<bigint>"
        with releasing(
            docs.sparkSession.sparkContext.broadcast(common_counts)
        ) as counts_broadcast:
            score_fn = partial(
                _score_common_tokens, common=counts_broadcast, totals=self.totals
            )
            common_scores = settle(
                map_text_batches(get_document_texts(docs), score_fn, schema)
            )

        rare_tokens = common_scores.select("doc_id", explode("rare").alias("token"))
        count = coalesce("count", lit(0))
        rare_counts = rare_tokens.join(
            self.vocabulary.filter(~is_common), "token", "left"
        )
        rare_scores = rare_counts.select(
            "doc_id", (count > 0).cast("bigint"), log10(self.totals.probability(count))
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("n_known", "base_score"))
        return (
            common_scores.drop("rare")
            .union(rare_scores)
            .groupBy("doc_id")
            .agg(*agg_exprs)
        )
