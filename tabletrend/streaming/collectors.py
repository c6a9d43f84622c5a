"""Monitor the collectors as their captures arrive.

Both jobs must count each capture exactly once, however late a duplicate arrives. Deduplicating in Spark's state
store would require unbounded state, so they use a *ledger* instead: a Parquet table with one small row per
capture. Each micro-batch reads only the date partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from tabletrend.analysis.monitoring import with_poll_schedule
from tabletrend.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    period_index,
    utc_hour,
)
from tabletrend.schemas import CAPTURE_KEY
from tabletrend.sources.history import exclude_stored_captures, with_capture_date
from tabletrend.sources.site_table import SiteTable
from tabletrend.sources.store import TableStore
from tabletrend.streaming.runner import start

HOURLY_ACTIVITY_SCHEMA = "hour_start timestamp, layout string, captures bigint, empty_pages bigint, late_pages bigint, html_bytes bigint"
SESSIONS_SCHEMA = (
    "site string, session_start timestamp, session_end timestamp, captures bigint"
)
LATE_THRESHOLD = MICROS_PER_HOUR


def _make_idempotent_batch_handler(
    captures: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    table: TableStore | SiteTable,
    ledger_path: str,
) -> Callable[[DataFrame, int], None]:
    """Build a micro-batch handler that updates ``table`` with ``merge_fn(current_rows, new_captures)``.

    The ledger and the table both record the parts of the last ledger entry they committed as their progress marker.
    If the markers differ, the job stopped between the two commits, and the pending entry is applied to the table
    first. This ensures that no capture is lost or counted twice.
    """
    ledger = TableStore(
        captures.sparkSession,
        ledger_path,
        with_capture_date(captures).schema,
        ["capture_date"],
    )
    if table.exists() and not ledger.exists():
        raise FileNotFoundError(
            f"The table has rows but no ledger at {ledger_path}, so captures would count twice."
        )

    def apply_pending_entry() -> None:
        if (entry_parts := ledger.progress()) and entry_parts != table.progress():
            table.update(ledger.read(entry_parts), merge_fn, progress=entry_parts)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_pending_entry()
        new_captures = with_capture_date(
            exclude_stored_captures(batch_df.distinct(), ledger, ledger.parts())
        )
        if entry_parts := ledger.stage(new_captures.hint("rebalance", "capture_date")):
            ledger.commit(entry_parts, progress=entry_parts)
            apply_pending_entry()
            ledger.merge_small_parts()
            ledger.discard_own_history()

    return process_batch


def count_hourly_activity(
    captures: DataFrame,
    sites: DataFrame,
    table: TableStore,
    ledger_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a :data:`HOURLY_ACTIVITY_SCHEMA` table of total, empty and late page counts per hour and layout."""

    def merge_counts(totals: DataFrame, new_captures: DataFrame) -> DataFrame:
        counts = new_captures.join(
            sites.select("site", "layout"), "site", "left"
        ).select(
            utc_hour("captured_at").alias("hour_start"),
            coalesce("layout", lit("unknown")).alias("layout"),
            lit(1).alias("captures"),
            (col("html_bytes") == 0).cast("int").alias("empty_pages"),
            col("is_late").cast("int").alias("late_pages"),
            "html_bytes",
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("captures", "empty_pages", "late_pages", "html_bytes")
        ]
        return totals.unionByName(counts).groupBy("hour_start", "layout").agg(*sums)

    page_metrics = captures.select(
        *CAPTURE_KEY,
        coalesce(octet_length("html"), lit(0)).alias("html_bytes"),
        (micros_between("captured_at", "received_at") > LATE_THRESHOLD).alias(
            "is_late"
        ),
    )
    return start(
        page_metrics,
        _make_idempotent_batch_handler(page_metrics, merge_counts, table, ledger_path),
        checkpoint,
        trigger_interval,
    )


def extend_sessions(
    sessions: DataFrame, captures: DataFrame, sites: DataFrame
) -> DataFrame:
    """Merge new ``captures`` into a :data:`SESSIONS_SCHEMA` table. Each may extend a session, start one or merge two.

    No poll interval is shorter than a minute, so captures are pre-aggregated by minute. This limits a site's window
    partition to one row per minute plus one per stored session, regardless of how often its page was loaded.
    """
    per_minute_df = captures.groupBy(
        "site", period_index("captured_at", MICROS_PER_MINUTE)
    ).agg(
        F.min("captured_at").alias("session_start"),
        F.max("captured_at").alias("session_end"),
        count("*").alias("captures"),
    )
    intervals = with_poll_schedule(
        sessions.unionByName(per_minute_df.select(*sessions.columns)), sites
    )
    site_window = Window.partitionBy("site").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_gap",
            micros_between(max_previous_end, "session_start") > col("patience"),
        )
        .withColumn("session", count_if("follows_gap").over(site_window))
        .groupBy("site", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("captures").alias("captures"),
        )
        .drop("session")
    )


def track_sessions(
    readings: DataFrame,
    sites: DataFrame,
    table: SiteTable,
    ledger_path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a :data:`SESSIONS_SCHEMA` table. A session is a run of a site's captures with no missed poll."""
    captures = readings.select(*CAPTURE_KEY)
    batch_handler = _make_idempotent_batch_handler(
        captures, partial(extend_sessions, sites=sites), table, ledger_path
    )
    return start(captures, batch_handler, checkpoint, trigger_interval)
