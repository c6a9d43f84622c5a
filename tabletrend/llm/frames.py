"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from tabletrend.operators.joins import null_safe_join
from tabletrend.session import apply_defaults, materialize, setting, ensure_parallelism
from tabletrend.sources.tables import table_path

_MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files to free disk space."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


@contextmanager
def releasing(broadcast: Broadcast) -> Iterator[Broadcast]:
    """Destroy a broadcast variable on context exit instead of waiting for garbage collection."""
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, ordered by ``order_by``.

    If there are no duplicates, only the key column is shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    rows = non_null_df.select(key, order_by, struct("*").alias("row"))
    return (
        rows.groupBy(key)
        .agg(min_by("row", struct(order_by, to_json("row"))).alias("row"))
        .select("row.*")
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join with ``ids``. Small id sets are broadcast to avoid shuffling the text."""
    ids = settle(ids.select("doc_id"))
    return deduplicate_by_key(docs).join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, "doc_id", "anti"
    )


def encode_utf8(column_name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes; null becomes empty bytes."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with its ``text`` as UTF-8 bytes."""
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text"))
    return ensure_parallelism(
        unique_docs.select(col("doc_id").cast("bigint"), encode_utf8().alias("text"))
    )


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def choose_bucket_count(
    spark: SparkSession, total_size: int, max_bucket_size: int
) -> int:
    """Choose enough buckets to keep their average size within ``max_bucket_size`` and balance the partitions."""
    min_buckets = min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        1 + 256 * total_size // max_bucket_size,
    )
    return max(min_buckets, math.ceil(total_size / max_bucket_size))


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each ``keys`` group, scaling to groups of any size.

    Rows are range-partitioned and materialized so that partition boundaries stay fixed. Each range is summed
    independently, and only the per-range totals are combined.
    """
    partitioned = settle(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    group_keys = [*keys, "_range"]
    totals = partitioned.groupBy(*group_keys).agg(F.sum(value).alias("_total"))
    range_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_total")
    local_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = partitioned.withColumn(name, F.sum(value).over(local_window) - value)
    joined = null_safe_join(
        local_sums,
        settle(totals.select(*group_keys, range_offset.alias("_earlier"))),
        group_keys,
    )
    return joined.withColumn(name, col(name) + col("_earlier")).drop(
        "_range", "_earlier"
    )
