"""Incrementally maintained tables of the latest values.

Each merge takes the maximum by capture time, so merges are idempotent and the result does not depend on
batch order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tabletrend.functions.clock import MICROS_PER_DAY, period_index
from tabletrend.operators.readings import get_latest_board, latest_value
from tabletrend.operators.skew import find_skewed_sites, apply_per_unit
from tabletrend.schemas import READING_KEY, UNIT
from tabletrend.session import discarding_intermediates, materialize
from tabletrend.sources.site_table import SiteTable
from tabletrend.streaming.runner import start

LATEST_VALUES_SCHEMA = (
    "site string, track string, college string, major string, quota string, occurrence int, "
    "first_seen timestamp, captured_at timestamp, row_order bigint, applicants string, ratio string, "
    "ingested_at timestamp"
)


def maintain_latest_board(
    readings: DataFrame,
    board: SiteTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``board`` up to date with each site's latest capture from the ``readings`` stream."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        board.update(batch_df, lambda old, new: get_latest_board(old.unionByName(new)))

    return start(readings, merge_batch, checkpoint_dir, trigger_interval)


def _to_latest_value_rows(readings: DataFrame) -> DataFrame:
    return readings.filter(col("ratio").isNotNull()).withColumn(
        "first_seen", col("captured_at")
    )


def _latest_values_per_unit(values_df: DataFrame, *extra_keys: str) -> DataFrame:
    aggregated_df = values_df.groupBy(*UNIT, *extra_keys).agg(
        F.min("first_seen").alias("first_seen"),
        latest_value(struct("captured_at", "row_order", "applicants", "ratio")).alias(
            "last"
        ),
        F.max("ingested_at").alias("ingested_at"),
    )
    return aggregated_df.select(
        *UNIT, "first_seen", "last.*", "ingested_at", *extra_keys
    )


def _merge_latest_values(old: DataFrame, new: DataFrame) -> DataFrame:
    return _latest_values_per_unit(
        old.unionByName(new.select(*old.columns)).repartition(*UNIT)
    )


def upsert_latest_values(table: SiteTable, readings: DataFrame) -> None:
    """Upsert ``readings`` with a non-null ratio into a :data:`LATEST_VALUES_SCHEMA` table, creating it if needed."""
    table.update(
        _to_latest_value_rows(readings), _merge_latest_values, table.progress()
    )


def upsert_changed_days(table: SiteTable, history: DataFrame) -> None:
    """Upsert each UTC day of ``ingested_at`` that is new or has changed since it was loaded, oldest first.

    The table records a checksum of each day's readings, so late-arriving days and days that gain rows are loaded
    like any other. All pending days are read and aggregated together, once.
    """
    dated_df = history.withColumn("day", period_index("ingested_at", MICROS_PER_DAY))
    loaded_checksums = table.progress() or {}
    checksum = F.sum(xxhash64(*READING_KEY).cast("decimal(20,0)")).cast("string")
    daily_checksums = sorted(dated_df.groupBy("day").agg(checksum).collect())
    if not (
        pending_days := {
            day: checksum
            for day, checksum in daily_checksums
            if loaded_checksums.get(str(day)) != checksum
        }
    ):
        return
    start_filter = col("ingested_at") >= timestamp_micros(
        lit(min(pending_days) * MICROS_PER_DAY)
    )
    with discarding_intermediates(history.sparkSession):
        values_df = _to_latest_value_rows(
            dated_df.filter(start_filter & col("day").isin(*pending_days))
        )
        aggregated_df = apply_per_unit(
            values_df,
            find_skewed_sites(values_df),
            lambda df: _latest_values_per_unit(df, "day"),
        )
        daily_df = materialize(aggregated_df, partition_by=["day"])
        for day, checksum in pending_days.items():
            loaded_checksums[str(day)] = checksum
            table.update(
                daily_df.filter(col("day") == day),
                _merge_latest_values,
                progress=loaded_checksums,
            )
