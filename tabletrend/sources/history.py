"""The history table: observations stored in Parquet, partitioned by capture date and ingest ID."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from tabletrend.functions.clock import utc_date
from tabletrend.operators.joins import filter_by_keys, join_summary, split_by_keys
from tabletrend.schemas import (
    CAPTURE_KEY,
    OBSERVATION_COLUMNS,
    RATIO_HISTORY_SCHEMA,
    READING_KEY,
)
from tabletrend.session import discarding_intermediates, materialize, get_rows_per_task
from tabletrend.sources.store import TableStore, partition_value

PARTITION_COLUMNS = ("capture_date", "ingest_id")
STORED_HISTORY_SCHEMA = f"{RATIO_HISTORY_SCHEMA}, capture_date date, ingest_id string"
COMPACTED_INGEST_ID = "_compacted"
# Schema evolution: default values for files written before a column was added.
_COLUMN_DEFAULTS = {"quota": ""}
# Each task writes one file per date. Above this average, a shuffle is preferable to the resulting small files.
_MAX_DATES_PER_TASK = 4


def with_capture_date(df: DataFrame) -> DataFrame:
    """Add ``capture_date``, the UTC date of ``captured_at``."""
    return df.withColumn("capture_date", utc_date("captured_at"))


def get_ingest_id(part: str) -> str:
    """Return the ``ingest_id`` partition value of a history part."""
    return partition_value(part, "ingest_id")


def _filter_parts_by_date(parts: Sequence[str], dates: Iterable[object]) -> list[str]:
    target_dates = set(map(str, dates))
    return [
        part for part in parts if partition_value(part, "capture_date") in target_dates
    ]


def _range_partition_by_capture(df: DataFrame) -> DataFrame:
    """Add ``capture_date`` and range-partition by date and capture key, matching the sort order of the files.

    Duplicates of a reading land in the task that writes it, so deduplication needs no second shuffle. A site's
    pages also stay adjacent in the shuffle, where they compress far better than scattered rows.
    """
    return with_capture_date(df).repartitionByRange("capture_date", *CAPTURE_KEY)


def _count_by_row_block(df: DataFrame) -> DataFrame:
    """Count total ``rows`` and distinct ``readings`` per block of 64 row positions in each capture.

    Positions are aggregated into a bitmap, so each reading costs only one bit in the shuffle.
    """
    row_order = col("row_order").cast("bigint")
    bitmask = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        coalesce(row_order.bitwiseAND(63).cast("int"), lit(0)),
    )
    blocks = df.groupBy(*CAPTURE_KEY, shiftright(row_order, 6))
    return blocks.agg(
        count("*").alias("rows"), bit_count(bit_or(bitmask)).alias("readings")
    )


def count_distinct_readings(df: DataFrame) -> int:
    """Return the exact number of distinct readings."""
    return _count_by_row_block(df).agg(F.sum("readings")).first()[0] or 0


def _is_clustered_by_date(df: DataFrame) -> bool:
    """Return whether ``df`` can be written without a shuffle.

    This requires at least one scan task per core, with few rows and dates per task.
    """
    spark = df.sparkSession
    per_task_date = df.groupBy(
        spark_partition_id().alias("task"), utc_date("captured_at")
    ).count()
    per_task = per_task_date.groupBy("task").agg(
        F.sum("count").alias("rows"), count("*").alias("dates")
    )
    num_tasks, max_rows, avg_dates = per_task.agg(
        count("*"), F.max("rows"), avg("dates")
    ).first()
    # Allow twice the row limit: a task that only sorts holds each row once, while deduplicating too holds it twice.
    is_well_sized = (
        num_tasks >= spark.sparkContext.defaultParallelism
        and max_rows <= 2 * get_rows_per_task(spark)
    )
    return is_well_sized and avg_dates <= _MAX_DATES_PER_TASK


def _deduplicate_by_date(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``capture_date``, keeping the number of dates per partition small.

    A table built incrementally is already clustered by date, so only captures with duplicate readings are shuffled.
    """
    if not _is_clustered_by_date(df):
        return _range_partition_by_capture(df).distinct()
    without_duplicates, with_duplicates = split_by_keys(
        df, _count_by_row_block(df).filter(col("rows") > col("readings")), CAPTURE_KEY
    )
    return with_capture_date(without_duplicates).unionByName(
        _range_partition_by_capture(materialize(with_duplicates)).distinct()
    )


def exclude_stored_captures(
    captures: DataFrame,
    store: TableStore,
    parts: Sequence[str],
    join: Callable[..., DataFrame] = join_summary,
) -> DataFrame:
    """Anti-join ``captures`` against the given ``parts`` of a table partitioned by capture date.

    The scan is pruned to the dates and time range of ``captures``, and to the two capture key columns.
    """
    if not parts:
        return captures
    captured_micros = unix_micros("captured_at")
    time_ranges = (
        captures.groupBy(utc_date("captured_at"))
        .agg(F.min(captured_micros), F.max(captured_micros))
        .collect()
    )
    if not time_ranges:
        return captures
    dates, min_times, max_times = zip(*time_ranges)
    in_range = col("captured_at").between(
        *(timestamp_micros(lit(bound)) for bound in (min(min_times), max(max_times)))
    )
    stored_keys = (
        store.read(_filter_parts_by_date(parts, dates))
        .filter(in_range)
        .select(*CAPTURE_KEY)
        .distinct()
    )
    return join(captures, stored_keys, CAPTURE_KEY, "anti")


class History:
    """The history table at ``path``. Every change is one atomic commit, so an interrupted job changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, STORED_HISTORY_SCHEMA, PARTITION_COLUMNS)

    def read(self, ingest_id: str | None = None) -> DataFrame:
        """Read all rows, or those of one ingest. A missing table reads as empty; any other error is raised."""
        return self.read_parts(
            [
                part
                for part in self.store.parts()
                if ingest_id in (None, get_ingest_id(part))
            ]
        )

    def read_parts(self, parts: Sequence[str] | None) -> DataFrame:
        """Read the given parts of the store, or all of them if ``parts`` is None."""
        return self.store.read(parts).fillna(_COLUMN_DEFAULTS)

    def _stage(self, df: DataFrame) -> list[str]:
        # Rebalancing writes one file for a low-volume date and splits a high-volume date into well-sized files.
        return self._write(with_capture_date(df).hint("rebalance", "capture_date"))

    def _write(self, partitioned_df: DataFrame) -> list[str]:
        # Sorted files compress far better and enable data skipping when filtering by site.
        return self.store.stage(
            partitioned_df.sortWithinPartitions(*PARTITION_COLUMNS, *READING_KEY)
        )

    def unseen(self, captures: DataFrame, ingest_id: str) -> DataFrame:
        """Return the rows of ``captures`` whose capture key is not stored by any ingest other than ``ingest_id``."""
        other_parts = [
            part for part in self.store.parts() if get_ingest_id(part) != ingest_id
        ]
        return exclude_stored_captures(
            captures, self.store, other_parts, join=filter_by_keys
        )

    def append(
        self, observations: DataFrame, ingest_id: str, distinct: bool = False
    ) -> None:
        """Write ``observations`` as one ingest. Reusing an ``ingest_id`` overwrites only that ingest.

        With ``distinct``, rows are deduplicated on write, which is much cheaper than deduplicating beforehand.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", ingest_id):
            raise ValueError(
                f"An ingest's name takes letters, digits, '_', '.' and '-', not {ingest_id!r}."
            )
        if "ingested_at" not in observations.columns:
            observations = observations.withColumn("ingested_at", current_timestamp())
        rows = observations.withColumn("ingest_id", lit(ingest_id))
        with discarding_intermediates(rows.sparkSession):
            staged_parts = (
                self._write(_deduplicate_by_date(rows))
                if distinct
                else self._stage(rows)
            )
        self.store.commit(
            staged_parts,
            removed=[
                part for part in self.store.parts() if get_ingest_id(part) == ingest_id
            ],
        )

    def merge_ingests(self, prefix: str, but: str) -> None:
        """Compact small ingests whose IDs start with ``prefix`` into one named ``prefix``, on dates that have many.

        The ingest ``but`` is excluded so that it can still be overwritten.
        """
        parts = [
            part
            for part in self.store.parts()
            if get_ingest_id(part).startswith(prefix) and get_ingest_id(part) != but
        ]
        if small_parts := self.store.small_parts(parts, ["capture_date"]):
            self.store.commit(
                self._stage(
                    self.read_parts(small_parts).withColumn("ingest_id", lit(prefix))
                ),
                removed=small_parts,
            )

    def replace_captures(self, observations: DataFrame) -> None:
        """Replace all rows of each matching stored capture with its rows in ``observations``.

        Captures stay in their original ingests, and only the affected parts are rewritten. Captures that
        are not already stored are ignored.
        """
        parts = self.store.parts()
        matched_rows = self.read_parts(parts).join(
            observations.select(*CAPTURE_KEY).distinct(), list(CAPTURE_KEY), "semi"
        )
        capture_partitions = materialize(
            matched_rows.groupBy(*CAPTURE_KEY, *PARTITION_COLUMNS).agg(
                F.min("ingested_at").alias("ingested_at")
            )
        )
        affected_partitions = {
            (str(date), ingest_id)
            for date, ingest_id in capture_partitions.select(*PARTITION_COLUMNS)
            .distinct()
            .collect()
        }
        stale_parts = [
            part
            for part in parts
            if (partition_value(part, "capture_date"), get_ingest_id(part))
            in affected_partitions
        ]
        if not stale_parts:
            return
        first_ingests = capture_partitions.groupBy(*CAPTURE_KEY).agg(
            F.min(struct("ingested_at", "ingest_id")).alias("first")
        )
        replacement_rows = observations.select(*OBSERVATION_COLUMNS).join(
            first_ingests.select(*CAPTURE_KEY, "first.*"), list(CAPTURE_KEY)
        )
        unchanged_rows = (
            self.read_parts(stale_parts)
            .join(capture_partitions, list(CAPTURE_KEY), "anti")
            .drop("capture_date")
        )
        self.store.commit(
            self._stage(unchanged_rows.unionByName(replacement_rows)),
            removed=stale_parts,
        )

    def compact(
        self, dates: Iterable[object] | None = None, adding: DataFrame | None = None
    ) -> None:
        """Compact all ingests, or only those on ``dates``, into large files of deduplicated readings.

        Rows in ``adding`` are included as well. The new files are committed only if their row count matches
        the number of distinct input readings.
        """
        stale_parts = (
            self.store.parts()
            if dates is None
            else _filter_parts_by_date(self.store.parts(), dates)
        )
        rows = self.read_parts(stale_parts).drop(*PARTITION_COLUMNS)
        if adding is not None:
            rows = rows.unionByName(adding)
        deduplicated = (
            _range_partition_by_capture(rows)
            .groupBy("capture_date", *OBSERVATION_COLUMNS)
            .agg(F.min("ingested_at").alias("ingested_at"))
        )
        staged_parts = self._write(
            deduplicated.withColumn("ingest_id", lit(COMPACTED_INGEST_ID))
        )
        expected_count = count_distinct_readings(rows)
        written_count = self.store.read(staged_parts).count()
        if written_count != expected_count:
            raise ValueError(
                f"Compaction gave {written_count} rows for {expected_count} readings, and was not committed."
            )
        self.store.commit(staged_parts, removed=stale_parts)
