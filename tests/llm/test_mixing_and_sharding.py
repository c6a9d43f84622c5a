"""Tests for weighted source mixing and shard assignment."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from tabletrend.llm import jobs, mixing
from tabletrend.llm.frames import read_corpus_table
from tabletrend.llm.sharding import (
    SlotMapStore,
    assign_shards,
    find_moved_records,
    record_size,
    write_shards,
)
from tests.llm.brute_force import encode_utf8
from tests.llm.corpus import documents, prose
from tests.support import (
    assert_same_rows,
    to_dicts,
    read_input_rows,
    get_physical_plan,
    to_tuples,
)


def _compute_target_sizes(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        next_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if weights[source] * size_per_weight > 3 * size
        }
        if next_capped == capped:
            return {
                source: weight * size_per_weight for source, weight in weights.items()
            } | capped
        capped = next_capped


def test_source_mix_meets_target_sizes(spark, corpus_dir):
    docs = read_input_rows(corpus_dir, "documents")
    rows = to_dicts(jobs.source_mix(spark, corpus_dir))
    expected = [
        (doc["doc_id"], doc["source"], len(encode_utf8(doc["text"]).split()))
        for doc in docs
    ]
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in rows
    ) == Counter(expected)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_size = max(row["size"] for row in rows)
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = _compute_target_sizes(sizes)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in {repeats * row["size"] for repeats in range(4)}
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert sizes.total() - max_doc_size < sampled_sizes.total() <= sizes.total()


def test_every_mix_prefix_matches_target_proportions(spark):
    rows = [(doc_id, "aabcd"[doc_id % 5], 1 + doc_id % 7) for doc_id in range(1500)]
    sizes_df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 6.0), ("c", 3.0), ("z", 9.0)], "source string, weight double"
    )
    targets_df = mixing.compute_source_targets(sizes_df, weights_df, budget=4000)
    assert dict(to_tuples(targets_df, "source", "target")) == {
        "a": 400,
        "b": 2400,
        "c": 1200,
        "d": 0,
    }

    queue = to_dicts(mixing.fair_queue(sizes_df, targets_df).orderBy("offset"))
    assert [row["offset"] for row in queue] == list(
        accumulate((row["size"] for row in queue[:-1]), initial=0)
    )
    running_sizes = Counter()
    for row in queue:
        running_sizes[row["source"]] += row["size"]
        assert all(
            abs(running_sizes[source] - share * running_sizes.total()) < 15
            for source, share in zip("abcd", (0.1, 0.6, 0.3, 0))
        )
    assert (
        to_dicts(
            mixing.fair_queue(sizes_df.repartition(5), targets_df).orderBy("offset")
        )
        == queue
    )


def test_invalid_weights_do_not_affect_other_targets(spark):
    sizes_df = spark.createDataFrame(
        [(source, 100) for source in "abcdef"], "source string, size bigint"
    )
    weight_rows = list(
        zip("aabcdef", [math.nan, 3.0, 1.0, math.nan, math.inf, -1.0, None])
    )
    targets_df = mixing.compute_source_targets(
        sizes_df,
        spark.createDataFrame(weight_rows, "source string, weight double"),
        budget=200,
    )
    assert dict(to_tuples(targets_df, "source", "target")) == {
        "a": 150,
        "b": 50,
    } | dict.fromkeys("cdef", 0)


def test_document_mix_emits_one_row_per_queue_entry(spark, awkward_corpus):
    docs_df = read_corpus_table(spark, awkward_corpus, "documents")
    sizes_df = mixing.compute_document_sizes(docs_df)
    queue_df = mixing.fair_queue(
        sizes_df,
        mixing.compute_source_targets(
            sizes_df, mixing.assign_cyclic_weights(sizes_df, (9, 1))
        ),
        seed=7,
    )
    mixed_df = mixing.build_document_mix(docs_df, queue_df)
    assert " Exchange" not in get_physical_plan(mixed_df)
    assert_same_rows(mixed_df, docs_df.join(queue_df.select("doc_id"), "doc_id"))


def test_shard_layout_is_complete_and_balanced(spark, corpus_dir):
    rows = to_dicts(jobs.shard_layout(spark, corpus_dir))
    texts = {
        doc["doc_id"]: encode_utf8(doc["text"])
        for doc in read_input_rows(corpus_dir, "documents")
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shards = [[row for row in rows if row["shard"] == shard] for shard in range(8)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )
    shard_sizes = [sum(row["size"] for row in shard) for shard in shards]
    assert max(shard_sizes) <= 1.02 * max(
        sum(shard_sizes) / 8, *(row["size"] for row in rows)
    )


def test_adding_shard_updates_slot_map_and_moves_few_records(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 20) for _ in range(2000)]
    docs_df = documents(spark, [*texts, *texts[:50], *[texts[-1]] * 1000])
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    eight_shard_map = store.balance(docs_df, 8)
    assert store.balance(docs_df, 8) == eight_shard_map == store.read(1)
    nine_shard_map = store.balance(docs_df, 9)
    assert store.versions() == [1, 2]
    assert (
        0.09
        < find_moved_records(docs_df, eight_shard_map, nine_shard_map).count() / 3050
        < 0.13
    )

    for slot_map in (nine_shard_map, store.balance(docs_df, 3)):
        sharded_df = assign_shards(docs_df, slot_map).withColumn("size", record_size())
        shard_sizes = [
            size for _, size in to_tuples(sharded_df.groupBy("shard").sum("size"))
        ]
        assert len(shard_sizes) == slot_map.shards and max(shard_sizes) < 1.02 * min(
            shard_sizes
        )

    write_shards(docs_df, nine_shard_map, str(tmp_path / "shards"))
    shards_per_text = Counter(
        text
        for text, _ in set(
            to_tuples(spark.read.parquet(str(tmp_path / "shards")), "text", "shard")
        )
    )
    assert shards_per_text == dict.fromkeys(texts, 1) | {texts[-1]: 9}


def test_rebalance_spreads_new_hot_key_across_shards(spark, tmp_path):
    rng = random.Random(2)
    texts = [prose(rng, 20) for _ in range(1000)]
    store = SlotMapStore(spark, str(tmp_path))
    initial_map = store.balance(documents(spark, texts), 8)
    skewed_df = documents(spark, [*texts, *[texts[0]] * 500])
    rebalanced_map = store.balance(skewed_df, 8)
    before, after = (
        set(to_tuples(assign_shards(skewed_df, slot_map), "doc_id", "shard", "text"))
        for slot_map in (initial_map, rebalanced_map)
    )
    shard_sizes = [
        sum(
            len(encode_utf8(text)) + 1
            for _, assigned_shard, text in after
            if assigned_shard == shard
        )
        for shard in range(8)
    ]
    assert max(shard_sizes) < 1.02 * min(shard_sizes)
    assert (
        set(
            to_tuples(
                find_moved_records(skewed_df, initial_map, rebalanced_map),
                "doc_id",
                "shard",
                "text",
            )
        )
        == after - before
    )
    assert sum(text != texts[0] for _, _, text in after - before) < 100


@pytest.mark.parametrize("shards", [0, 5000])
def test_rejects_out_of_range_shard_count(spark, tmp_path, shards):
    with pytest.raises(ValueError, match="between 1 and"):
        SlotMapStore(spark, str(tmp_path)).balance(documents(spark, ["a"]), shards)
