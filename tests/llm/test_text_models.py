"""Tests for language identification and language-model scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabletrend.llm import jobs, lm_scoring
from tabletrend.llm.count_filter import build_shard, read_counts
from tabletrend.llm.frames import read_corpus_table
from tabletrend.llm.language import filter_known_languages, train_language_profiles
from tabletrend.llm.lm_scoring import LanguageModel
from tests.llm import brute_force
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, to_dicts, read_input_rows, to_tuples


def test_document_languages_matches_brute_force_and_labels(spark, corpus_dir):
    docs = read_input_rows(corpus_dir, "documents")
    actual = to_dicts(jobs.document_languages(spark, corpus_dir))
    assert_same_rows(actual, brute_force.document_languages(docs))
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    eval_rows = [
        row
        for row in actual
        if row["held_out"] and labels[row["doc_id"]] and row["lang_pred"] != "und"
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows]) > 0.95
    )


def test_filters_out_texts_in_unknown_languages(spark):
    rng = random.Random(1)
    profiles = train_language_profiles(documents(spark, [prose(rng, 2000)]))
    # The last two texts are synthetic and chosen not to match any trained language profile.
    docs_df = documents(
        spark,
        [
            prose(rng, 50).upper(),
            "the",
            None,
            "12 + 30",
            "жук ползёт",
            "qzxj vkqf zzxq",
        ],
    )
    assert to_tuples(
        filter_known_languages(docs_df, profiles), "doc_id", order="doc_id"
    ) == [(0,), (1,)]
    assert to_tuples(filter_known_languages(docs_df, {}), "doc_id", order="doc_id") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]


def test_text_likelihoods_reports_token_counts_and_scores(spark, corpus_dir):
    docs = read_input_rows(corpus_dir, "documents")
    counts = Counter(
        token
        for doc in docs
        if brute_force.assign_fold(doc, 10)
        for token in brute_force.tokens(doc["text"])
    )
    total_tokens = counts.total()
    actual_by_id = {
        row["doc_id"]: row for row in to_dicts(jobs.text_likelihoods(spark, corpus_dir))
    }
    assert len(actual_by_id) == len(docs)
    for doc in docs:
        token_counts, row = [
            counts[token] for token in brute_force.tokens(doc["text"])
        ], actual_by_id[doc["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        assert row["held_out"] == (brute_force.assign_fold(doc, 10) == 0)
        expected_base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(expected_base_score, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_count_filter_has_bounded_undercount_and_rare_overcount():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.6, 20_000)
    shard_bytes = np.frombuffer(build_shard(keys[:20_000], counts), np.uint8)
    seen_estimates, unseen_estimates = np.split(
        read_counts(shard_bytes, np.array([0, len(shard_bytes)]), keys), 2
    )
    assert (seen_estimates / counts).min() > 0.8
    assert (
        np.mean(seen_estimates / counts > 1.2) < 0.01
        and np.mean(unseen_estimates > 0) < 0.01
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_exact_model_with_and_without_broadcast(spark, order):
    rng = random.Random(order)
    sentences = [prose(rng, 6) for _ in range(80)]
    training_texts = [" ".join(rng.choices(sentences, k=20)) for _ in range(30)]
    fluent_text = " ".join(rng.choices(sentences, k=20))
    texts = [
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 120)),
        prose(rng, 120, "ko"),
        None,
    ]
    model = LanguageModel.train(documents(spark, training_texts), order)
    docs_df = documents(spark, texts)

    scores = [
        score for score, in to_tuples(model.score(docs_df), "score", order="doc_id")
    ]
    exact_scores = [
        brute_force.exact_log_probability(training_texts, text, order) for text in texts
    ]
    assert scores == pytest.approx(exact_scores, rel=0.05)
    assert scores[0] > scores[1] > scores[2]
    assert [
        score for score, in to_tuples(model.score(docs_df, 0), "score", order="doc_id")
    ] == pytest.approx(scores)

    broadcast_rows, joined_rows = (
        to_tuples(model.unigram_baseline(docs_df, broadcast_limit), order="doc_id")
        for broadcast_limit in (10**6, 300)
    )
    assert np.allclose(broadcast_rows, joined_rows)
    assert scores[0] > broadcast_rows[0][2]


def test_replicated_shard_scores_match_broadcast_scores(
    spark, awkward_corpus, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_PILES_PER_COPY", 3)
    docs_df = read_corpus_table(spark, awkward_corpus, "documents")
    model = LanguageModel.train(docs_df.filter("doc_id % 2 = 0"))
    assert to_tuples(model.score(docs_df, 0), order="doc_id") == to_tuples(
        model.score(docs_df), order="doc_id"
    )
    assert to_tuples(model.score(documents(spark, []), 0)) == []


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.train(documents(spark, []))
    docs_df = documents(spark, ["a b"])
    assert (
        to_tuples(model.score(docs_df))
        == to_tuples(model.score(docs_df, -1))
        == [(0, 3, 0.0)]
    )
    assert to_tuples(model.unigram_baseline(docs_df)) == [(0, 0, 0.0)]
