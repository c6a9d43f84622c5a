"""Convert between the long-format history and wide tables with one column per snapshot."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    substring,
    when,
)

from tabletrend.operators.columns import column_named
from tabletrend.operators.readings import deduplicate_readings_by, earliest_value
from tabletrend.schemas import READING_ORDER, UNIT


def snapshot_column(label: str) -> str:
    """Convert a label like ``2025-09-08 18:00`` to the column name ``at_20250908_1800``. Other labels are unchanged."""
    return re.sub(r"\A(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d)\Z", r"at_\1\2\3_\4\5", label)


def snapshot_label(column_name: str) -> str:
    """Convert a column name back to its snapshot label. This is the inverse of :func:`snapshot_column`."""
    return re.sub(
        r"\Aat_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)\Z", r"\1-\2-\3 \4:\5", column_name
    )


def first_write_wins(
    history: DataFrame, keys: Sequence[str] = UNIT, value: str = "ratio"
) -> DataFrame:
    """Return the earliest non-null value per key and minute, with its capture time and the count of ``readings``."""
    first_non_null = earliest_value(
        struct(value, "captured_at"), where=col(value).isNotNull()
    )
    dated_df = history.withColumn("_day", substring("snapshot", 1, 10))
    return (
        deduplicate_readings_by(dated_df, [*keys, "_day"], "snapshot", value)
        .groupBy(*keys, "_day", "snapshot")
        .agg(first_non_null.alias("winner"), count("*").alias("readings"))
        .select(*keys, "snapshot", "winner.*", "readings")
    )


def to_wide(
    history: DataFrame,
    snapshots: Sequence[str],
    keys: Sequence[str] = UNIT,
    value: str = "ratio",
) -> DataFrame:
    """Pivot the history to one row per key and one column per label in ``snapshots``, oldest first.

    Each column holds the earliest non-null value for its minute. The caller must list the snapshots because an
    hourly history grows by 8,760 snapshots a year.
    """
    # Most readings are needed only for their key. Nulling their other columns lets partial aggregation collapse them cheaply.
    is_selected = col("snapshot").isin(list(snapshots)) & col(value).isNotNull()
    masked_columns = [
        when(is_selected, col(name)).alias(name)
        for name in ("snapshot", *READING_ORDER, value)
    ]
    readings_df = history.select(*keys, *masked_columns).distinct()
    pivot_columns = [
        earliest_value(value, where=col("snapshot") == label).alias(
            snapshot_column(label)
        )
        for label in sorted(set(snapshots))
    ]
    return (
        readings_df.groupBy(*keys).agg(*pivot_columns)
        if pivot_columns
        else readings_df.select(*keys)
    )


def to_long(wide_df: DataFrame, keys: Sequence[str], value: str = "ratio") -> DataFrame:
    """Unpivot to one row per non-null cell, treating every column outside ``keys`` as a snapshot."""
    cells = [
        struct(
            lit(snapshot_label(name)).alias("snapshot"),
            column_named(name).cast("string").alias(value),
        )
        for name in wide_df.columns
        if name not in keys
    ]
    cells = array(*cells).cast(f"array<struct<snapshot: string, {value}: string>>")
    return wide_df.select(*keys, inline(cells)).filter(col(value).isNotNull())
