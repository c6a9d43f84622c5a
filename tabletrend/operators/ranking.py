"""Compute exact ranks and medians without sorting a large group in a single task.

Each group is range-partitioned into slices by its sort order. A row's rank is its rank within its slice plus
the total size of the preceding slices, so only the slice sizes are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    log1p,
    rank,
    signum,
    spark_partition_id,
)

from tabletrend.operators.joins import null_safe_join
from tabletrend.operators.skew import SkewedSites, apply_by_skew
from tabletrend.session import materialize

SortOrder = Sequence[Column | str]


def _with_offset(
    sliced_df: DataFrame, keys: Sequence[str], size_agg: Column
) -> DataFrame:
    """Add ``_offset``, the cumulative size of the group's preceding slices, and ``_total``, the group size."""
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(size_agg.alias("_size"))
        .select(
            *keys,
            "_slice",
            (F.sum("_size").over(slice_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    return null_safe_join(sliced_df, offsets_df, [*keys, "_slice"])


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    skewed_sites: SkewedSites,
    **sort_orders: SortOrder,
) -> DataFrame:
    """Add a 1-based rank column within ``keys`` for each ``name=order`` argument. Ties share a rank.

    Rows of ``skewed_sites`` are range-partitioned and materialized to keep the partition boundaries stable.
    """

    def rank_over(partition_keys: Sequence[str], order: SortOrder) -> Column:
        return (
            rank()
            .over(Window.partitionBy(*partition_keys).orderBy(*order))
            .cast("bigint")
        )

    def rank_unskewed(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            {name: rank_over(keys, order) for name, order in sort_orders.items()}
        )

    def rank_skewed(subset_df: DataFrame) -> DataFrame:
        for name, order in sort_orders.items():
            sliced_df = materialize(
                subset_df.repartitionByRange(*keys, *order).withColumn(
                    "_slice", spark_partition_id()
                )
            )
            offset_df = _with_offset(sliced_df, keys, count("*"))
            subset_df = offset_df.withColumn(
                name, col("_offset") + rank_over([*keys, "_slice"], order)
            )
            subset_df = subset_df.drop("_slice", "_offset", "_total")
        return subset_df

    return apply_by_skew(df, skewed_sites, rank_unskewed, rank_skewed)


def value_distribution(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per distinct numeric ``value`` in each group. ``keys`` may be empty.

    ``rows`` counts the rows with that value, ``below`` the rows with a lower value, and ``total`` all rows in the group.
    """
    counts_df = materialize(df.groupBy(*keys, value).agg(count("*").alias("rows")))
    # Slices are 0.001 wide on a log scale, so values below one billion span at most 21,000 slices.
    sliced_df = counts_df.withColumn(
        "_slice", floor(signum(value) * log1p(F.abs(value)) * 1000)
    )
    offset_in_slice = F.sum("rows").over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    ) - col("rows")
    return _with_offset(sliced_df, keys, F.sum("rows")).select(
        *keys,
        value,
        "rows",
        (col("_offset") + offset_in_slice).alias("below"),
        col("_total").alias("total"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` per group. Spark's built-in collects all of a group's distinct values in one task."""
    midpoint = col("total") / 2
    middle_df = value_distribution(df, keys, value).filter(
        midpoint.between(col("below"), col("below") + col("rows"))
    )
    return middle_df.groupBy(*keys).agg(avg(value).alias("median"))
