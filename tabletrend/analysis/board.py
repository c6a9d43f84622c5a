"""Rankings and summaries of the current state of each site.

Each function takes a board: one deduplicated capture per site. A per-site group is therefore bounded by one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    min_by,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from tabletrend.functions.names import compact_name
from tabletrend.operators.joins import join_summary
from tabletrend.operators.ranking import value_distribution
from tabletrend.operators.readings import with_numeric_measures
from tabletrend.operators.similarity import find_similar_sets
from tabletrend.schemas import RECORD_KEY, LABELS
from tabletrend.session import materialize

_METRIC_COLUMNS = ("seats", "applicant_count", "ratio_value")


def top_units(board: DataFrame, per_site: int = 5) -> DataFrame:
    """Return each site's top units by ratio, with their overall rank across all sites."""
    units = materialize(
        with_numeric_measures(board, "ratio_value").select(
            "site", "row_order", *RECORD_KEY, "ratio_value"
        )
    )
    higher_count = col("total") - col("below") - col("rows")
    overall_ranks = value_distribution(units, [], "ratio_value").select(
        "ratio_value", (higher_count + 1).alias("overall_rank")
    )
    site_rank = row_number().over(
        Window.partitionBy("site").orderBy(desc("ratio_value"), "row_order")
    )
    top_units = units.withColumn("site_rank", site_rank).filter(
        col("site_rank") <= per_site
    )
    return top_units.join(overall_ranks, "ratio_value").select(
        "site", "site_rank", *RECORD_KEY, "ratio_value", "overall_rank"
    )


def find_undersubscribed_units(board: DataFrame) -> DataFrame:
    """Return units with fewer applicants than seats. The ratio filter excludes members of a filled quota pool."""
    open_seats = col("seats") - col("applicant_count")
    undersubscribed = with_numeric_measures(board).filter(
        (open_seats > 0) & (col("ratio_value") < 1)
    )
    return undersubscribed.select(
        "site",
        "row_order",
        "captured_at",
        *LABELS,
        *_METRIC_COLUMNS,
        open_seats.alias("open_seats"),
    )


def build_board_rollup(board: DataFrame) -> DataFrame:
    """Roll up seats, applicants and their ratio by college, track, site and overall."""
    levels = ("site", "track", "college")
    grain = coalesce(
        *[when(grouping(level) == 0, level) for level in reversed(levels)], lit("all")
    )
    totals = (
        with_numeric_measures(board, "seats", "applicant_count")
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            count("*").alias("units"),
            F.sum("seats").alias("seats"),
            F.sum("applicant_count").alias("applicant_count"),
        )
    )
    ratio = try_divide("applicant_count", "seats").alias("ratio_value")
    return totals.filter(col("units") > 0).select(
        "grain", *levels, "units", "seats", "applicant_count", ratio
    )


def compare_majors_across_sites(board: DataFrame) -> DataFrame:
    """Aggregate each major's demand across sites and identify the sites with its lowest and highest ratio."""
    offerings = materialize(
        with_numeric_measures(board, *_METRIC_COLUMNS).select(
            "site", "major", *_METRIC_COLUMNS
        )
    )
    major_names = (
        offerings.select("major")
        .distinct()
        .withColumn("major_name", compact_name("major"))
    )
    return (
        join_summary(offerings, major_names.filter(col("major_name") != ""), ["major"])
        .groupBy("major_name")
        .agg(
            count_distinct("site").alias("sites"),
            count("*").alias("units"),
            F.sum("seats").alias("seats"),
            F.sum("applicant_count").alias("applicant_count"),
            F.min("ratio_value").alias("lowest_ratio"),
            min_by("site", struct("ratio_value", "site")).alias("easiest_site"),
            F.max("ratio_value").alias("highest_ratio"),
            min_by("site", struct(-col("ratio_value"), "site")).alias("hardest_site"),
        )
    )


def find_similar_sites(
    board: DataFrame,
    threshold: float = 0.6,
    miss_rate: float = 0.001,
    min_majors: int = 10,
) -> DataFrame:
    """Find pairs of sites whose sets of majors have a Jaccard similarity of at least ``threshold``."""
    major_sets = (
        with_numeric_measures(board)
        .groupBy(col("site").alias("owner"))
        .agg(collect_set("major").alias("items"))
    )
    pairs = find_similar_sets(
        major_sets.filter(size("items") >= min_majors), threshold, miss_rate
    )
    return pairs.toDF("site_a", "site_b", "shared_majors", "similarity")
