"""Build a sharded training data mix from raw documents.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Every result is written to shared storage and read back, so a lost executor only requires
one task to be rerun and the query plan does not grow across stages.

The first stage drops texts that are null, empty or contain no letters. The second drops rows without an id and
deduplicates by id. Rows with a null ``lang`` are only excluded from language profile training, and a null ``source``
is treated as its own source. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrend.llm import mixing
from tabletrend.llm.decontamination import drop_contaminated
from tabletrend.llm.frames import read_corpus_table, settle
from tabletrend.llm.language import filter_known_languages, train_language_profiles
from tabletrend.llm.sharding import SlotMapStore, assign_shards
from tabletrend.llm.simhash import drop_near_duplicates
from tabletrend.session import new_scratch_path, tidy


@tidy
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches one of the languages labelled in the corpus."""
    return filter_known_languages(docs, train_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram from a benchmark item, or the whole item if it is shorter."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1. Each document appears 0 to 3 times in the output."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), max_epochs=3
    )
    return mixing.build_document_mix(
        docs, mixing.fair_queue(sizes, targets, max_epochs=3)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards balanced by byte size, adding ``shard``, ``virtual_slot`` and ``map_version``."""
    return assign_shards(
        docs,
        SlotMapStore(spark, new_scratch_path(spark, "slot_maps")).balance(
            docs, shards=8
        ),
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
