"""Tests for near-duplicate detection and word- and byte-level substring deduplication."""

import random

import pytest
from pyspark.sql.functions import sha2, size

from tabletrend.llm import jobs, jobs_sql
from tabletrend.llm.simhash import drop_near_duplicates, group_fingerprints
from tabletrend.llm.substring_dedup import remove_repeated_passages
from tabletrend.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import documents, prose, run_corpus_sql
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_input_rows,
    shuffle_writes,
    to_tuples,
)


@pytest.mark.parametrize("job", ["simhash_groups", "repeated_bytes"])
def test_jobs_match_brute_force(spark, corpus_dir, one_large_task, job):
    expected = getattr(brute_force, job)(read_input_rows(corpus_dir, "documents"))
    assert_same_rows(getattr(jobs, job)(spark, corpus_dir), expected)


def test_repeated_passages_matches_brute_force_and_sql(
    spark, corpus_dir, one_large_task
):
    actual = to_dicts(jobs.repeated_passages(spark, corpus_dir))
    assert_same_rows(
        actual, brute_force.repeated_passages(read_input_rows(corpus_dir, "documents"))
    )
    assert_same_rows(actual, run_corpus_sql(jobs_sql.REPEATED_PASSAGES_SQL, corpus_dir))


@pytest.mark.parametrize("distance, crowd", [(0, 10**6), (3, 10**6), (4, 20_000)])
def test_groups_fingerprints_within_hamming_distance(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    groups_df = group_fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint"),
        distance,
        crowd,
    )
    assert dict(
        to_tuples(groups_df, "doc_id", "component_id")
    ) == brute_force.connected_components(dict(enumerate(fingerprints)), distance)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text, other_text = (prose(random.Random(seed), 2000) for seed in (1, 2))
    deduplicated_df = drop_near_duplicates(
        documents(spark, [other_text, text.upper(), text + " more", text])
    )
    assert to_tuples(deduplicated_df, "doc_id", "text", order="doc_id") == [
        (0, other_text),
        (1, text.upper()),
    ]


@pytest.mark.parametrize("window, seed, crowd", [(8, 3, 1000), (8, 3, 60), (7, 7, 1)])
def test_removes_repeated_passages_with_small_vocabulary(spark, window, seed, crowd):
    """A three-word vocabulary gives each seed many candidate matches that extend left and right by varying lengths."""
    rng = random.Random(window)
    docs_df = documents(
        spark, [" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(60)]
    )
    deduplicated_df = remove_repeated_passages(docs_df, window, seed, crowd)
    actual_df = deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
    assert_same_rows(
        actual_df, brute_force.repeated_passages(to_dicts(docs_df), window)
    )


@pytest.mark.parametrize(
    "window, first, crowd", [(37, 8, 10**6), (20, 10, 600), (12, 12, 10**6)]
)
def test_removes_duplicate_substrings_from_spliced_texts(spark, window, first, crowd):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=150)), "a" * 900]
    while len(texts) < 40:
        texts.append(
            "".join(
                rng.choice(texts)[rng.randrange(60) :][: rng.randrange(90)]
                for _ in range(4)
            )
        )
    docs_df = documents(spark, rng.sample(texts, len(texts)))
    actual_df = remove_duplicate_substrings(docs_df, window, first, crowd).select(
        "doc_id", size("spans"), sha2("kept", 256)
    )
    expected = brute_force.repeated_bytes(to_dicts(docs_df), window)
    assert to_tuples(actual_df, order="doc_id") == [
        (row["doc_id"], row["n_spans"], row["kept_sha256"]) for row in expected
    ]


def test_substring_dedup_limits_shuffle_with_many_copies_and_edge_case_rows(spark):
    # Synthetic texts containing null bytes, which could be mistaken for chunk padding.
    text = "".join(random.Random(0).choices("abcé\0\0", k=8000))
    rows = list(
        enumerate(
            [
                text[500:900],
                *[text] * 60,
                None,
                "",
                "short",
                "short",
                "\0" * 150,
                "\0" * 101,
            ],
            -3,
        )
    )
    docs_df = spark.createDataFrame(
        [*rows[::-1], *rows[:2], (None, text)], "doc_id bigint, text string"
    )
    with shuffle_writes(spark) as shuffle_metrics:
        actual = to_tuples(
            remove_duplicate_substrings(docs_df).select(
                "doc_id", size("spans"), sha2("kept", 256)
            )
        )
    expected = brute_force.repeated_bytes(
        [{"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in rows]
    )
    assert sorted(actual) == [
        (row["doc_id"], row["n_spans"], row["kept_sha256"]) for row in expected
    ]
    assert shuffle_metrics["rows"] < 10_000


def test_returns_removed_spans_and_remaining_text(spark):
    docs_df = documents(
        spark, ["x one two three four é", "y  z one two three four ê", "one two"]
    )
    assert to_tuples(
        remove_repeated_passages(docs_df, 3, 2), "spans", "text", order="doc_id"
    ) == [
        ([{"start": 1, "end": 5}], "x é"),
        ([{"start": 2, "end": 6}], "y z ê"),
        ([], "one two"),
    ]
    assert to_tuples(
        remove_duplicate_substrings(docs_df, 12, 8), "spans", "text", order="doc_id"
    ) == [
        ([], "x one two three four é"),
        ([{"start": 4, "end": 25}], "y  z�"),
        ([], "one two"),
    ]
