"""Per-unit time series of ratios and applicant counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    least,
    sequence,
    substring,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tabletrend.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    period_index,
)
from tabletrend.operators.readings import (
    deduplicate_readings_by,
    earliest_value,
    latest_value,
    with_numeric_measures,
)
from tabletrend.operators.skew import find_skewed_sites, apply_per_unit
from tabletrend.operators.timeline import (
    UNIT_READING_TIMELINE,
    Timeline,
    apply_over_timeline,
    find_runs,
    with_neighbours,
)
from tabletrend.schemas import READING_KEY, READING_ORDER, UNIT


def build_ratio_intervals(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each unit's ratio text. The latest has a null ``valid_to``."""
    readings = history.filter(col("ratio").isNotNull()).select(
        *UNIT, *READING_ORDER, "ratio"
    )
    return find_runs(
        UNIT_READING_TIMELINE, readings, find_skewed_sites(history), "ratio"
    ).select(
        *UNIT,
        col("run_no").alias("interval_no"),
        "ratio",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("length").alias("readings"),
    )


def summarize_daily_ratios(history: DataFrame) -> DataFrame:
    """Compute each unit's daily open, high, low and close ratio in its site's local time."""
    readings = with_numeric_measures(history, "ratio_value", totals=True).withColumn(
        "local_day", substring("snapshot", 1, 10)
    )
    daily = (
        deduplicate_readings_by(readings, [*UNIT, "local_day"], "ratio_value")
        .groupBy(*UNIT, "local_day")
        .agg(
            earliest_value("ratio_value").alias("open_ratio"),
            latest_value("ratio_value").alias("close_ratio"),
            F.min("ratio_value").alias("low_ratio"),
            F.max("ratio_value").alias("high_ratio"),
            F.count("*").alias("readings"),
        )
    )
    previous_close = lag("close_ratio").over(
        Window.partitionBy(*UNIT).orderBy("local_day")
    )
    return daily.select(
        *daily.columns[:-1], previous_close.alias("previous_close"), "readings"
    )


def resample_ratios_hourly(history: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Resample each unit's ratio to an hourly UTC grid, forward-filling values less than ``max_age_hours`` old.

    Readings are first reduced to the latest one per hour, which is then forward-filled until the next
    reading. This avoids a range join and limits each unit's window to at most one row per hour.
    """
    previous_microsecond = timestamp_micros(unix_micros("captured_at") - 1)
    next_start_hour = lead("first_hour").over(
        Window.partitionBy(*UNIT).orderBy("first_hour")
    )

    def build_intervals(readings: DataFrame) -> DataFrame:
        hourly = readings.groupBy(
            *UNIT,
            (period_index(previous_microsecond, MICROS_PER_HOUR) + 1).alias(
                "first_hour"
            ),
        ).agg(
            latest_value("ratio_value").alias("ratio_value"),
            F.max("captured_at").alias("captured_at"),
        )
        return hourly.withColumn(
            "last_hour", least(next_start_hour, col("first_hour") + max_age_hours) - 1
        )

    intervals = apply_per_unit(
        with_numeric_measures(history, "ratio_value", totals=True),
        find_skewed_sites(history),
        build_intervals,
    )
    grid = intervals.withColumn("hour", explode(sequence("first_hour", "last_hour")))
    return grid.select(
        *UNIT,
        timestamp_micros(col("hour") * MICROS_PER_HOUR).alias("hour_at"),
        "ratio_value",
        "captured_at",
    )


def _get_applicant_counts(history: DataFrame) -> DataFrame:
    return with_numeric_measures(history, "applicant_count", totals=True).select(
        *UNIT, *READING_ORDER, "applicant_count"
    )


def compute_applicant_growth(history: DataFrame) -> DataFrame:
    """Compute applicant growth at each reading: since the previous reading, per hour, and over the last 24 hours."""

    def with_lag_columns(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.neighbours(
            df, previous_count=("applicant_count", -1), previous_at=("captured_at", -1)
        )
        return timeline.value_ago(
            df, "count_a_day_ago", "applicant_count", MICROS_PER_DAY
        )

    count = col("applicant_count")
    delta = count - col("previous_count")
    return apply_over_timeline(
        UNIT_READING_TIMELINE,
        _get_applicant_counts(history),
        find_skewed_sites(history),
        with_lag_columns,
    ).select(
        *READING_KEY,
        "major",
        count,
        delta.alias("gained"),
        try_divide(
            delta, micros_between("previous_at", "captured_at") / MICROS_PER_HOUR
        ).alias("per_hour"),
        (count - col("count_a_day_ago")).alias("gained_24h"),
    )


def find_applicant_count_drops(history: DataFrame) -> DataFrame:
    """Find readings where the applicant count decreased, and infer each drop's ``kind`` from adjacent readings."""
    counts = with_neighbours(
        UNIT_READING_TIMELINE,
        _get_applicant_counts(history),
        find_skewed_sites(history),
        count_before=("applicant_count", -2),
        previous_count=("applicant_count", -1),
        next_count=("applicant_count", 1),
    )
    kind = (
        when(col("next_count") >= col("previous_count"), "dip")
        .when(col("count_before") <= col("applicant_count"), "after_spike")
        .when(col("next_count").isNull(), "unconfirmed")
        .otherwise("withdrawal")
    )
    drops = counts.filter(col("applicant_count") < col("previous_count"))
    return drops.select(
        *READING_KEY,
        "major",
        "previous_count",
        "applicant_count",
        "next_count",
        kind.alias("kind"),
    )
