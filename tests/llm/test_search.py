"""Tests for the phrase index, benchmark decontamination and top-k vector search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabletrend.llm import jobs, jobs_sql
from tabletrend.llm.frames import read_corpus_table
from tabletrend.llm.phrase_index import PhraseIndex
from tabletrend.llm.top_k import (
    find_above_threshold,
    quantise_embedding,
    find_top_inner_products,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, run_corpus_sql
from tests.support import assert_same_rows, to_dicts, read_input_rows, to_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def test_benchmark_overlap_matches_brute_force_and_sql(spark, corpus_dir):
    expected = brute_force.benchmark_overlap(
        read_input_rows(corpus_dir, "documents"),
        read_input_rows(corpus_dir, "benchmark"),
    )
    assert 0 < sum(row["contaminated"] for row in expected) < len(expected) / 2
    actual = to_dicts(jobs.benchmark_overlap(spark, corpus_dir))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_corpus_sql(jobs_sql.BENCHMARK_OVERLAP_SQL, corpus_dir))


def _find_proximity_matches(words: list[str], phrase: list[str], slop: int) -> set[int]:
    matched_positions = set()
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for position, word in enumerate(
            words[start : start + len(phrase) + slop], start
        ):
            if remaining and word == remaining[0] and not (remaining := remaining[1:]):
                matched_positions.update(range(start, position + 1))
    return matched_positions


@pytest.mark.parametrize("slop", [0, 2])
def test_searches_persisted_multi_segment_index_in_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcde", k=rng.randint(1, 60)) for _ in range(40)]
    items = [rng.choices("abcde", k=rng.randint(1, 9)) for _ in range(8)]
    PhraseIndex.build(
        documents(spark, map(" ".join, texts)),
        str(tmp_path / "index"),
        segment_bytes=1000,
    )
    queries_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        queries_df, 4, slop, block_bytes=1200
    )
    assert sorted(
        (doc_id, item_id, position)
        for doc_id, item_id, *span in to_tuples(matches_df)
        for position in range(*span)
    ) == sorted(
        {
            (doc_id, item_id, position)
            for doc_id, words in enumerate(texts)
            for item_id, query_words in enumerate(items)
            for phrase in brute_force.sliding_windows(
                query_words, min(4, len(query_words))
            )
            for position in _find_proximity_matches(words, phrase, slop)
        }
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        PhraseIndex.build(documents(spark, ["a b", None]))
        .search(spark.createDataFrame([], ITEMS_SCHEMA))
        .isEmpty()
    )


def test_nearest_vectors_matches_brute_force_and_sql(spark, corpus_dir):
    actual = to_dicts(jobs.nearest_vectors(spark, corpus_dir))
    assert_same_rows(
        actual, brute_force.nearest_vectors(read_input_rows(corpus_dir, "embeddings"))
    )
    assert_same_rows(actual, run_corpus_sql(jobs_sql.NEAREST_VECTORS_SQL, corpus_dir))


def test_top_k_is_independent_of_shard_and_block_size(spark, awkward_corpus):
    vectors_df = read_corpus_table(spark, awkward_corpus, "embeddings").withColumn(
        "vector", quantise_embedding("embedding")
    )
    queries_df = vectors_df.filter(col("vec_id") % 100 == 0).withColumn(
        "query_id", col("vec_id")
    )
    hits_df = find_top_inner_products(
        vectors_df.union(vectors_df), queries_df, shard_rows=70, block_rows=3
    )
    assert_same_rows(
        hits_df,
        brute_force.nearest_vectors(read_input_rows(awkward_corpus, "embeddings")),
    )


def test_top_k_handles_few_vectors_and_score_overflow(spark):
    rows = [
        (1, [2**62, 1]),
        (2, [-(2**62), 0]),
        (3, [1, 5]),
        (None, [1, 1]),
        (4, [None, 1]),
        (5, None),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    queries_df = vectors_df.filter("vec_id = 1").withColumnRenamed("vec_id", "query_id")
    hits_df = find_top_inner_products(vectors_df, queries_df, skip_own=False)
    assert to_tuples(hits_df, "vec_id", "score", order="rank") == [
        (1, 2**63 - 1),
        (3, 2**62 + 5),
        (2, -(2**63)),
    ]
    assert find_top_inner_products(vectors_df.limit(0), queries_df).isEmpty()


def test_non_essential_postings_are_probed_only_for_competitive_vectors():
    # The None weights raise an error if a vector that should have been pruned is scored.
    postings = np.array([[9, 1, 2], [1, None, None]], object)
    indices, scores = find_above_threshold(
        np.array([10, 1], object), postings, np.array([90, 1]), threshold=50
    )
    assert (indices.tolist(), scores.tolist()) == ([0], [91])
