"""Jobs that run each operator on the tables in a data directory and report one row per document, page or search hit.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tabletrend.llm import mixing
from tabletrend.llm.decontamination import measure_contamination
from tabletrend.llm.frames import (
    read_corpus_table,
    settle,
    encode_utf8,
    with_exclusive_prefix_sum,
)
from tabletrend.llm.html_extraction import extract_main_text, train_extractor
from tabletrend.llm.language import detect_language, train_language_profiles
from tabletrend.llm.lm_scoring import LanguageModel
from tabletrend.llm.phrase_index import PhraseIndex
from tabletrend.llm.sharding import SlotMapStore, assign_shards, record_size
from tabletrend.llm.simhash import group_near_duplicates
from tabletrend.llm.starter_pages import generate_starter_pages
from tabletrend.llm.substring_dedup import remove_repeated_passages
from tabletrend.llm.suffix_dedup import remove_duplicate_substrings
from tabletrend.llm.top_k import quantise_embedding, find_top_inner_products
from tabletrend.operators.joins import null_safe_join
from tabletrend.session import resolve_output_dir, ensure_parallelism, tidy


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


@tidy
def shard_layout(
    spark: SparkSession, data_dir: str, shards: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size; ``slot`` is a row's zero-based position in its shard.

    The slot map is persisted in ``map_dir``. Later runs with the same directory minimize data movement.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    slot_map = SlotMapStore(
        spark, resolve_output_dir(spark, map_dir, "slot_maps")
    ).balance(docs, shards)
    sharded_df = assign_shards(docs, slot_map).withColumns(
        {"size": record_size(), "text_crc32": crc32(encode_utf8())}
    )
    sort_cols = ["virtual_slot", "doc_id", "size", "text_crc32"]
    indexed_df = with_exclusive_prefix_sum(
        settle(sharded_df.drop("text")), "slot", lit(1), sort_cols, ["shard"]
    )
    layout_df = indexed_df.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return layout_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "virtual_slot",
        "map_version",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on the starter pages."""
    pages = ensure_parallelism(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts = pages.select(
        "page_id",
        "url",
        extract_main_text("html", train_extractor(generate_starter_pages(spark))).alias(
            "text"
        ),
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


@tidy
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a 10-word benchmark window, and a digest of the matched items."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir, "documents"))
    report = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when deduplicating 100-byte substrings, keeping first occurrences."""
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document when dropping all occurrences of duplicated 35-word passages."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, quantized to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding("embedding", scale=1024).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_top_inner_products(vectors, queries, k=10)


@tidy
def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split, plus a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _assign_fold(10) == 0
    model = LanguageModel.train(docs.filter(~is_held_out))
    baseline_df = settle(model.unigram_baseline(docs))
    scored_df = model.score(docs).join(baseline_df, "doc_id")
    scored_df = scored_df.withColumns(
        {
            "held_out": is_held_out,
            "train_tokens": lit(model.totals.tokens).cast("bigint"),
        }
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


@tidy
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    is_held_out = _assign_fold(3) == 1
    prediction = detect_language(
        "text", train_language_profiles(docs.filter(~is_held_out))
    )
    predictions_df = ensure_parallelism(docs.drop("lang")).select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), max_epochs=3
    )
    sampled_words = (
        mixing.fair_queue(sizes, targets, max_epochs=3)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    report = null_safe_join(
        sizes.join(sampled_words, "doc_id", "left"), targets, ["source"]
    )
    return report.fillna({"taken": 0}).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
