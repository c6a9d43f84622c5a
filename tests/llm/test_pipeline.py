"""Tests for the corpus pipeline and for how jobs handle null IDs, duplicate IDs and empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabletrend.llm import jobs
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import to_dicts, read_input_rows

ONE_ROW_PER_ID_JOBS = [
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.repeated_bytes,
    jobs.repeated_passages,
    jobs.text_likelihoods,
    jobs.source_mix,
]
ROW_PRESERVING_JOBS = [jobs.shard_layout, jobs.document_languages]


def _write_documents(spark, output_dir, rows: list[tuple]) -> str:
    pq.write_table(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).toArrow(),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        spark.createDataFrame([], "item_id bigint, text string").toArrow(),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return _write_documents(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def odd_ids_dir(spark, tmp_path_factory):
    first_text, second_text, third_text = (
        prose(random.Random(seed), 80) for seed in range(3)
    )
    rows = [(1, first_text, "en", "a")] * 2 + [
        (2, "z " + first_text, "en", "a"),
        (2, second_text, None, "a"),
    ]
    return _write_documents(
        spark, tmp_path_factory.mktemp("odd"), [*rows, (None, third_text, "en", None)]
    )


def test_each_stage_produces_expected_output(spark, awkward_corpus, tmp_path):
    docs_df = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    columns = docs_df.columns
    snapshots = [to_dicts(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, awkward_corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        snapshots.append(to_dicts(docs_df))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = snapshots

    def count_ids(rows) -> Counter:
        return Counter(row["doc_id"] for row in rows)

    assert all(any(map(str.isalpha, row["text"])) for row in filtered)
    assert count_ids(
        row for row in raw if len(set((row["text"] or "").split())) > 10
    ) <= count_ids(filtered)
    groups = brute_force.simhash_groups(filtered)
    assert count_ids(deduplicated) == count_ids(
        row for row in groups if row["doc_id"] == row["component_id"]
    )
    overlap = brute_force.benchmark_overlap(
        deduplicated, read_input_rows(awkward_corpus, "benchmark")
    )
    assert count_ids(decontaminated) == count_ids(
        row for row in overlap if not row["contaminated"]
    )
    assert len(raw) > len(filtered) > len(deduplicated) > len(decontaminated)
    assert (
        all(row in decontaminated and row in raw for row in mixed)
        and max(count_ids(mixed).values()) == 3
    )
    assert count_ids(sharded) == count_ids(mixed) and {
        row["shard"] for row in sharded
    } == set(range(8))


@pytest.mark.parametrize(
    "job", [*ONE_ROW_PER_ID_JOBS, *ROW_PRESERVING_JOBS, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert to_dicts(job(spark, empty_dir)) == []


@pytest.mark.parametrize(
    "job", [*ONE_ROW_PER_ID_JOBS, *ROW_PRESERVING_JOBS, corpus_pipeline.run]
)
def test_handles_null_and_duplicate_ids(spark, odd_ids_dir, job):
    rows = to_dicts(job(spark, odd_ids_dir))
    assert Counter(row["doc_id"] for row in rows) == (
        {1: 2, 2: 2, None: 1} if job in ROW_PRESERVING_JOBS else {1: 1, 2: 1}
    )
    assert not any(row.get("n_removed") for row in rows)
