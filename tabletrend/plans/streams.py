"""Streaming jobs.

Each job processes the available input in a few micro-batches and returns its stored output. If ``every`` is set
to a trigger interval such as ``"10 minutes"``, the job keeps polling its input table instead. Rerun a job with
the same output directory to resume from its checkpoint, which is named after the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tabletrend.schemas import (
    CAPTURE_KEY,
    FIELDS,
    RECORD_KEY,
    LABELS,
    READING_ORDER,
    UNIT,
)
from tabletrend.session import resolve_output_dir
from tabletrend.sources.history import History
from tabletrend.sources.site_table import SiteTable
from tabletrend.sources.store import TableStore
from tabletrend.sources.tables import read_table
from tabletrend.sources.workbook_reader import read_saved_rows
from tabletrend.streaming import alerts, collectors, ingest, latest
from tabletrend.streaming.runner import TableStreamSource


def _prepare_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    table: str,
    columns: Sequence[str],
) -> tuple[str, TableStreamSource, str]:
    """Return a job's output path, streaming source and checkpoint location."""
    output_path = resolve_output_dir(spark, output_dir, job)
    return (
        output_path,
        TableStreamSource(
            spark, data_dir, table, columns, f"{output_path}/inboxes/{job}"
        ),
        f"{output_path}/checkpoints/{job}",
    )


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to ``history`` as pages arrive, handling restarts, replays and late captures."""
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, "ingest_stream", "captures", [*CAPTURE_KEY, "html"]
    )
    history = History(spark, f"{output_path}/history")
    source.supply(
        ingest.ingest_stream(
            source.stream,
            read_table(spark, data_dir, "sites"),
            history,
            checkpoint,
            every,
        )
    )
    return history.read().select(
        *CAPTURE_KEY, "capture_date", "snapshot", "row_order", *FIELDS, "occurrence"
    )


def stream_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh each site's trend workbook as its pages arrive. Returns the ratio cells read back from the workbooks."""
    columns = [*CAPTURE_KEY, "html"]
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, "stream_workbook_refresh", "captures", columns
    )
    sites_df = read_table(spark, data_dir, "sites")
    history = History(spark, f"{output_path}/history")
    readings_table = SiteTable(
        spark, f"{output_path}/sheet_readings", ingest.SHEET_READINGS_SCHEMA
    )
    workbooks_dir = f"{output_path}/workbooks"
    source.supply(
        ingest.refresh_workbooks(
            source.stream,
            sites_df,
            history,
            readings_table,
            workbooks_dir,
            checkpoint,
            every,
        )
    )
    rows_df = read_saved_rows(
        readings_table.read().select("site").distinct(), workbooks_dir
    )
    return rows_df.select("site", "position", *LABELS, inline("cells"))


def stream_latest_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the ``board`` table in sync with each site's latest page, deleting units that are no longer listed."""
    columns = [
        "site",
        "row_order",
        "captured_at",
        "snapshot",
        *RECORD_KEY,
        "occurrence",
        "applicants",
        "ratio",
    ]
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, "stream_latest_board", "ratio_history", columns
    )
    board_table = SiteTable(spark, f"{output_path}/board", source.stream.schema)
    source.supply(
        latest.maintain_latest_board(source.stream, board_table, checkpoint, every)
    )
    return board_table.read()


def stream_ratio_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Log to ``alerts`` when a unit's ratio first reaches 1, 5, 10 and 20. Returns alerts with corrections applied."""
    columns = [*UNIT, *READING_ORDER, "ratio"]
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, "stream_ratio_alerts", "ratio_history", columns
    )
    alert_log = TableStore(spark, f"{output_path}/alerts", alerts.ALERT_LOG_SCHEMA)
    source.supply(
        alerts.start_alert_stream(source.stream, alert_log, checkpoint, every)
    )
    return alerts.get_current_alerts(alert_log.read())


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write collector metrics to ``activity``: total, empty and late page counts per hour and layout."""
    columns = [*CAPTURE_KEY, "received_at", "html"]
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, "stream_hourly_activity", "captures", columns
    )
    sites_df = read_table(spark, data_dir, "sites")
    ledger_path = f"{output_path}/activity_ledger"
    table = TableStore(
        spark, f"{output_path}/activity", collectors.HOURLY_ACTIVITY_SCHEMA
    )
    source.supply(
        collectors.count_hourly_activity(
            source.stream, sites_df, table, ledger_path, checkpoint, every
        )
    )
    return table.read()


def stream_capture_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each collector's captures into uptime periods in ``sessions``; a late capture may merge two sessions."""
    job = "stream_capture_sessions"
    output_path, source, checkpoint = _prepare_stream_job(
        spark, data_dir, output_dir, job, "ratio_history", CAPTURE_KEY
    )
    sites_df = read_table(spark, data_dir, "sites")
    ledger_path = f"{output_path}/sessions_ledger"
    table = SiteTable(spark, f"{output_path}/sessions", collectors.SESSIONS_SCHEMA)
    source.supply(
        collectors.track_sessions(
            source.stream, sites_df, table, ledger_path, checkpoint, every
        )
    )
    return table.read()
