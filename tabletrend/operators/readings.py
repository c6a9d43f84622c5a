"""Helpers for querying the history table, shared by the reports and analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from tabletrend.functions.measures import (
    count_value,
    is_count,
    is_ratio,
    is_total,
    ratio_value,
)
from tabletrend.functions.text import blank_if_null
from tabletrend.operators.rows import deduplicate_by_capture, with_occurrence
from tabletrend.schemas import (
    CAPTURE_KEY,
    RECORD_KEY,
    LABELS,
    READING_KEY,
    READING_ORDER,
)
from tabletrend.session import materialize, repartition_by_row_count

# Maps each numeric column to its (source text column, validator, parser).
_NUMERIC_COLUMNS = {
    "seats": ("quota", is_count, count_value),
    "applicant_count": ("applicants", is_count, count_value),
    "ratio_value": ("ratio", is_ratio, ratio_value),
}


def deduplicate_readings(
    history: DataFrame, *columns: str, expected_rows: int | None = None
) -> DataFrame:
    """Return one row per reading, with its key columns and ``columns``.

    Replayed rows are exact duplicates, so other columns need not be read or shuffled. Skip this step for
    duplicate-insensitive aggregates such as :func:`latest_value`. Duplicates are dropped after the shuffle:
    ``distinct`` alone would build a map-side hash table of every scanned row just to remove a few.

    ``expected_rows`` sizes the shuffle and affects only performance. If omitted, ``history`` is counted.
    """
    column_names = tuple(dict.fromkeys([*READING_KEY, *columns]))
    row_count = history.count() if expected_rows is None else expected_rows
    return repartition_by_row_count(
        history.select(*column_names), column_names, row_count
    ).distinct()


def deduplicate_readings_by(
    history: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_readings`, partitioning by ``keys`` so grouping on them avoids a second shuffle.

    Readings are shuffled as one set per group, which deduplicates on the map side and sends the keys only once.
    Groups must therefore be small, such as one day of one unit.
    """
    reading_struct = struct(
        *[name for name in dict.fromkeys([*READING_KEY, *columns]) if name not in keys]
    )
    return (
        history.groupBy(*keys)
        .agg(collect_set(reading_struct).alias("_readings"))
        .select(*keys, inline("_readings"))
    )


def _reading_order_when(condition: Column | None) -> Column:
    sort_key = struct(*READING_ORDER)
    return sort_key if condition is None else when(condition, sort_key)


def earliest_value(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: return ``value`` from the earliest reading, optionally filtered by ``where``."""
    return min_by(value, _reading_order_when(where))


def latest_value(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: return ``value`` from the latest reading, optionally filtered by ``where``."""
    return max_by(value, _reading_order_when(where))


def with_numeric_measures(
    history: DataFrame, *required: str, totals: bool = False
) -> DataFrame:
    """Add ``is_total``, plus ``seats``, ``applicant_count`` and ``ratio_value`` if their source columns exist.

    Rows missing any ``required`` measure are dropped. Total rows are also dropped unless ``totals`` is true.
    """
    filtered_df = history if totals else history.filter(~is_total())
    for source_column, is_valid, _ in map(_NUMERIC_COLUMNS.get, required):
        filtered_df = filtered_df.filter(is_valid(source_column))
    measures = {
        name: parse(source_column, checked=name in required)
        for name, (source_column, _, parse) in _NUMERIC_COLUMNS.items()
        if source_column in filtered_df.columns
    }
    return filtered_df.withColumns({**measures, "is_total": is_total()})


def select_capture_per_site(
    df: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return the rows of each site's earliest (``F.min``) or latest (``F.max``) capture.

    The selected capture keys are materialized first so that Spark knows their size. If they are small
    enough to broadcast, ``df`` is filtered without a shuffle.
    """
    capture_keys_df = materialize(
        df.groupBy("site").agg(agg_func("captured_at").alias("captured_at"))
    )
    return df.join(capture_keys_df, list(CAPTURE_KEY), "semi")


def get_latest_board(history: DataFrame) -> DataFrame:
    """Return the deduplicated readings of each site's latest capture."""
    return select_capture_per_site(history, F.max).dropDuplicates(list(READING_KEY))


def get_snapshot_board(history: DataFrame, snapshot: str) -> DataFrame:
    """Return the deduplicated readings of each site's first capture in the ``snapshot`` minute."""
    return select_capture_per_site(
        history.filter(col("snapshot") == snapshot), F.min
    ).dropDuplicates(list(READING_KEY))


def fill_null_labels(df: DataFrame) -> DataFrame:
    """Replace null labels with ``''``, since sheets do not distinguish null from an empty string."""
    return df.withColumns({label: blank_if_null(label) for label in LABELS})


def rekey_without_quota(history: DataFrame) -> DataFrame:
    """Recompute ``occurrence`` from the labels alone, so that a series keeps its key when the quota changes."""
    readings_df = deduplicate_by_capture(
        history.select(
            *READING_KEY, *RECORD_KEY, col("occurrence").alias("old_occurrence")
        )
    )
    occurrence_count = count("*").over(Window.partitionBy(*CAPTURE_KEY, *LABELS))
    return with_occurrence(readings_df, LABELS).withColumn("repeats", occurrence_count)
