"""Analyze application trends leading up to the deadline.

Each "value N hours before the deadline" is a conditional aggregate, so any number of offsets needs only one
shuffle of the history, after which only a few rows per unit remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
)

from tabletrend.functions.clock import MICROS_PER_HOUR, micros_between
from tabletrend.operators.ranking import exact_median, with_ranks
from tabletrend.operators.readings import latest_value, with_numeric_measures
from tabletrend.operators.skew import find_skewed_sites, apply_per_unit
from tabletrend.schemas import READING_ORDER, UNIT
from tabletrend.session import materialize

PROFILE_HOURS = (72, 48, 24, 12, 6, 3, 1)


def hours_ahead(hours: int) -> Column:
    """Return whether a reading was captured at least ``hours`` before its site's deadline."""
    return micros_between("captured_at", "closes_at") >= hours * MICROS_PER_HOUR


def is_after_deadline() -> Column:
    """Return whether a reading was captured at or after its site's deadline."""
    return col("captured_at") >= col("closes_at")


def downsample_readings(
    readings: DataFrame, sites: DataFrame, hours: Sequence[int], *value_cols: str
) -> DataFrame:
    """Downsample the readings of sites that have a deadline, keeping ``closes_at`` and ``value_cols``.

    The deadline and the offsets in ``hours`` define time buckets, and each unit's latest reading per bucket is
    kept. Grouping by ``row_order`` as well leaves the timestamp as the only ordering key. This lets Spark use
    hash aggregation, whereas :func:`latest_value` would force it to sort the whole history.
    """
    latest_value_aggs = [max_by(name, "captured_at").alias(name) for name in value_cols]

    def get_latest_per_bucket(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                *UNIT,
                "closes_at",
                "row_order",
                is_after_deadline(),
                *map(hours_ahead, hours),
            )
            .agg(F.max("captured_at").alias("captured_at"), *latest_value_aggs)
            .select(*UNIT, "closes_at", *READING_ORDER, *value_cols)
        )

    return apply_per_unit(
        readings.join(sites.select("site", "closes_at").dropna(), "site"),
        find_skewed_sites(readings),
        get_latest_per_bucket,
    )


def compute_closing_surge(
    history: DataFrame, sites: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute each unit's ratio growth over the final ``hours``, with its rank within the site before and after."""
    units = materialize(
        downsample_readings(
            with_numeric_measures(history, "ratio_value"), sites, [hours], "ratio_value"
        )
        .groupBy(*UNIT)
        .agg(
            latest_value("ratio_value", where=hours_ahead(hours)).alias("ratio_before"),
            latest_value("ratio_value", where=~hours_ahead(hours)).alias("ratio_final"),
        )
        .dropna(subset=["ratio_before", "ratio_final"])
        .withColumn("surge", try_divide("ratio_final", "ratio_before"))
    )
    return with_ranks(
        units,
        ["site"],
        find_skewed_sites(units),
        rank_before=[desc("ratio_before")],
        rank_final=[desc("ratio_final")],
    )


def build_count_curves(
    history: DataFrame, sites: DataFrame, hours: Sequence[int]
) -> DataFrame:
    """Return ``final_count`` and ``count_<h>h`` (h hours before the deadline) for units that closed with applicants."""
    offset_counts = [
        latest_value("applicant_count", where=hours_ahead(offset)).alias(
            f"count_{offset}h"
        )
        for offset in hours
    ]
    return (
        downsample_readings(
            with_numeric_measures(history, "applicant_count"),
            sites,
            hours,
            "applicant_count",
        )
        .groupBy(*UNIT)
        .agg(
            latest_value("applicant_count", where=is_after_deadline()).alias(
                "final_count"
            ),
            *offset_counts,
        )
        .filter(col("final_count") > 0)
    )


def compute_deadline_profile(
    history: DataFrame, sites: DataFrame, hours: Sequence[int] = PROFILE_HOURS
) -> DataFrame:
    """Compute the pooled and median share of the final applicant count reached at each ``hours_left``."""
    points = [
        struct(lit(offset).alias("hours_left"), col(f"count_{offset}h").alias("count"))
        for offset in hours
    ]
    counts = materialize(
        build_count_curves(history, sites, hours)
        .select("final_count", inline(array(*points)))
        .dropna()
    )
    pooled = counts.groupBy("hours_left").agg(
        count("*").alias("units"),
        (F.sum("count") / F.sum("final_count")).alias("pooled_share"),
    )
    medians = exact_median(
        counts.withColumn("share", col("count") / col("final_count")),
        ["hours_left"],
        "share",
    )
    return pooled.join(
        medians.withColumnRenamed("median", "median_share"), "hours_left"
    )
