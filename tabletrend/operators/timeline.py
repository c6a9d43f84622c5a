"""Skew-safe, time-ordered window operations per site or per unit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from tabletrend.functions.clock import MICROS_PER_MINUTE, period_index
from tabletrend.operators.joins import null_safe_join
from tabletrend.operators.skew import SkewedSites, Transform, apply_by_skew
from tabletrend.schemas import READING_ORDER, UNIT

_SLICE_DURATION = 10 * MICROS_PER_MINUTE


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows partitioned by ``keys`` and sorted by ``order``.

    ``order`` must start with ``captured_at``, and only duplicate rows may tie on it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. Duplicates are adjacent in the window sort, which the other methods need anyway."""
        sort_key = struct(*self.order)
        is_first = ~sort_key.eqNullSafe(lag(sort_key).over(self.window))
        return (
            df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
        )

    def neighbours(self, df: DataFrame, **specs: tuple[str, int]) -> DataFrame:
        """Add lag and lead columns: ``name=(column, -1)`` reads the previous row, and ``1`` the next row."""
        return df.withColumns(
            {
                name: lead(column, offset).over(self.window)
                for name, (column, offset) in specs.items()
            }
        )

    def value_ago(
        self, df: DataFrame, name: str, column: str, lag_micros: int
    ) -> DataFrame:
        """Add ``name``, the value of ``column`` in the latest row that is at least ``lag_micros`` older."""
        time_window = Window.partitionBy(*self.keys).orderBy(unix_micros("captured_at"))
        lookback_window = time_window.rangeBetween(
            Window.unboundedPreceding, -lag_micros
        )
        return df.withColumn(
            name, max_by(column, struct(*self.order)).over(lookback_window)
        )

    def runs(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row per run of consecutive equal, non-null values of ``column`` (gaps and islands).

        Each run has a 1-based ``run_no``, a ``length``, the timestamps ``first_at`` and ``last_at``, and
        ``next_at``, the start of the following run.
        """
        is_run_start = ~col(column).eqNullSafe(lag(column).over(self.window))
        cumulative_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        runs = (
            df.withColumn("_starts", is_run_start)
            .withColumn("run_no", count_if("_starts").over(cumulative_window))
            .groupBy(*self.keys, "run_no", column)
            .agg(
                count("*").alias("length"),
                F.min("captured_at").alias("first_at"),
                F.max("captured_at").alias("last_at"),
            )
        )
        return runs.withColumn(
            "next_at",
            lead("first_at").over(Window.partitionBy(*self.keys).orderBy("run_no")),
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A :class:`Timeline` that returns the same results for partitions too large to sort in one task.

    Each partition is split into ten-minute slices, which are processed in parallel. A second window merges
    them; it reads only a few rows per slice, so its size depends on the time range and not on the row count.
    """

    @property
    def _within_slices(self) -> Timeline:
        return Timeline((*self.keys, "_slice"), self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    @staticmethod
    def _sliced(df: DataFrame, time_column: str = "captured_at") -> DataFrame:
        return df.withColumn("_slice", period_index(time_column, _SLICE_DURATION))

    def distinct(self, df: DataFrame) -> DataFrame:
        # All duplicates of a row would land in the same slice, so they must be removed map-side.
        return df.distinct()

    def neighbours(self, df: DataFrame, **specs: tuple[str, int]) -> DataFrame:
        slice_timeline = self._within_slices
        max_offset = max(abs(offset) for _, offset in specs.values())

        def is_near_boundary(num_rows: int) -> Column:
            before, after = (
                lead("_slice", offset).over(slice_timeline.window)
                for offset in (-num_rows, num_rows)
            )
            return before.isNull() | after.isNull()

        flagged_df = slice_timeline.neighbours(self._sliced(df), **specs).withColumns(
            {
                "_unfinished": is_near_boundary(max_offset),
                "_needed": is_near_boundary(2 * max_offset),
            }
        )
        boundary_df = (
            super()
            .neighbours(flagged_df.filter("_needed"), **specs)
            .filter("_unfinished")
        )
        return (
            flagged_df.filter(~col("_unfinished"))
            .unionByName(boundary_df)
            .drop("_slice", "_unfinished", "_needed")
        )

    def value_ago(
        self, df: DataFrame, name: str, column: str, lag_micros: int
    ) -> DataFrame:
        # As-of join: union the rows with copies shifted forward by `lag_micros`, then forward-fill the shifted values.
        shifted_df = df.select(
            *self.keys,
            timestamp_micros(unix_micros("captured_at") + lag_micros).alias("_at"),
            struct(*self.order, col(column).alias("value")).alias("_echo"),
        )
        combined_df = df.withColumn("_at", col("captured_at")).unionByName(
            shifted_df, allowMissingColumns=True
        )
        combined_df = self._sliced(combined_df, "_at")
        slice_keys = self._within_slices.keys
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_df = (
            combined_df.groupBy(*slice_keys)
            .agg(F.max("_echo").alias("_last"))
            .select(
                *slice_keys, F.max("_last").over(preceding_slices).alias("_handed_over")
            )
        )
        filled_df = combined_df.withColumn(
            "_heard",
            F.max("_echo").over(Window.partitionBy(*slice_keys).orderBy("_at")),
        )
        joined_df = null_safe_join(
            filled_df.filter(col("_echo").isNull()), carryover_df, slice_keys
        )
        return joined_df.select(
            *df.columns, coalesce("_heard", "_handed_over")["value"].alias(name)
        )

    def runs(self, df: DataFrame, column: str) -> DataFrame:
        slice_keys = self._within_slices.keys
        partial_runs = self._within_slices.runs(self._sliced(df), column)
        slice_summaries = partial_runs.groupBy(*slice_keys).agg(
            F.max("run_no").alias("_pieces"),
            min_by(column, "run_no").alias("_first"),
            max_by(column, "run_no").alias("_last"),
            F.min("first_at").alias("_starts_at"),
        )
        continues_run = (
            col("_first").eqNullSafe(lag("_last").over(self._across_slices)).cast("int")
        )
        cumulative_runs = F.sum(col("_pieces") - col("_continues")).over(
            self._across_slices
        )
        slice_offsets = slice_summaries.withColumn("_continues", continues_run).select(
            *slice_keys,
            (cumulative_runs - col("_pieces")).alias("_offset"),
            lead("_starts_at").over(self._across_slices).alias("_next_slice_at"),
        )
        return (
            null_safe_join(partial_runs, slice_offsets, slice_keys)
            .groupBy(
                *self.keys, (col("run_no") + col("_offset")).alias("run_no"), column
            )
            .agg(
                F.sum("length").alias("length"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                max_by(coalesce("next_at", "_next_slice_at"), "_slice").alias(
                    "next_at"
                ),
            )
        )


SITE_CAPTURE_TIMELINE = Timeline(("site",), ("captured_at",))
UNIT_CAPTURE_TIMELINE = Timeline(UNIT, ("captured_at",))
UNIT_READING_TIMELINE = Timeline(UNIT, READING_ORDER)


def apply_over_timeline(
    timeline: Timeline,
    df: DataFrame,
    skewed_sites: SkewedSites,
    operation: Callable[[Timeline, DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate and apply ``operation(timeline, rows)``, using a :class:`SlicedTimeline` for ``skewed_sites``."""

    def make_transform(variant: Timeline) -> Transform:
        return lambda rows: operation(variant, variant.distinct(rows))

    return apply_by_skew(
        df,
        skewed_sites,
        make_transform(timeline),
        make_transform(SlicedTimeline(timeline.keys, timeline.order)),
    )


def with_neighbours(
    timeline: Timeline,
    df: DataFrame,
    skewed_sites: SkewedSites,
    **specs: tuple[str, int],
) -> DataFrame:
    """Apply :meth:`Timeline.neighbours` with skew handling for ``skewed_sites``."""
    return apply_over_timeline(
        timeline,
        df,
        skewed_sites,
        lambda variant, rows: variant.neighbours(rows, **specs),
    )


def find_runs(
    timeline: Timeline, df: DataFrame, skewed_sites: SkewedSites, column: str
) -> DataFrame:
    """Apply :meth:`Timeline.runs` with skew handling for ``skewed_sites``."""
    return apply_over_timeline(
        timeline, df, skewed_sites, lambda variant, rows: variant.runs(rows, column)
    )
