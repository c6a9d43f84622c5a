"""Raise one alert per threshold when a unit's ratio first reaches it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tabletrend.operators.readings import earliest_value, with_numeric_measures
from tabletrend.schemas import READING_ORDER, UNIT
from tabletrend.sources.store import TableStore
from tabletrend.streaming.runner import start

THRESHOLDS = (1, 5, 10, 20)
ALERT_LOG_SCHEMA = (
    "site string, track string, college string, major string, quota string, occurrence int, threshold int, "
    "captured_at timestamp, row_order bigint, ratio_value double, raised_at timestamp"
)


def start_alert_stream(
    readings: DataFrame,
    alert_log: TableStore,
    checkpoint: str,
    trigger_interval: str | None = None,
    thresholds: Sequence[int] = THRESHOLDS,
) -> StreamingQuery:
    """Append new alerts to an :data:`ALERT_LOG_SCHEMA` table, plus corrections when an earlier reading arrives late.

    Spark's state store holds the earliest reading per unit and threshold, tagged with the timestamp of the
    micro-batch it arrived in. Only rows with the current batch's timestamp are written, so the cost of a batch
    is independent of the size of the log.
    """
    qualifying_readings = with_numeric_measures(readings, "ratio_value").filter(
        col("ratio_value") >= min(thresholds)
    )
    reading = struct(*READING_ORDER, "ratio_value", "raised_at")
    earliest_per_threshold = [
        struct(
            lit(threshold).alias("threshold"),
            F.min(when(col("ratio_value") >= threshold, reading)).alias("first"),
        )
        for threshold in thresholds
    ]
    alerts = (
        qualifying_readings.withColumn("raised_at", current_timestamp())
        .groupBy(*UNIT)
        .agg(array(*earliest_per_threshold).alias("levels"))
        .select(*UNIT, inline("levels"))
        .filter(col("first.raised_at") == current_timestamp())
        .select(*UNIT, "threshold", "first.*")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        alert_log.append(batch_df)
        alert_log.merge_small_parts()
        alert_log.discard_own_history()

    return start(alerts, write_batch, checkpoint, trigger_interval, mode="update")


def get_current_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the earliest logged reading for each unit and threshold, which applies any corrections."""
    earliest_reading = earliest_value(struct("captured_at", "ratio_value")).alias(
        "first"
    )
    return (
        alert_log.groupBy(*UNIT, "threshold")
        .agg(earliest_reading)
        .select(*UNIT, "threshold", "first.*")
    )
