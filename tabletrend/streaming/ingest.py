"""Streaming ingestion of captured pages into the history, with incremental workbook refresh."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabletrend.files import Folder
from tabletrend.operators.joins import join_summary
from tabletrend.operators.layouts import BUILT_IN_LAYOUTS, Layout
from tabletrend.operators.observations import extract_observations
from tabletrend.operators.trend import build_trend_rows
from tabletrend.schemas import CAPTURE_KEY
from tabletrend.sources.history import History, get_ingest_id
from tabletrend.sources.site_table import SiteTable
from tabletrend.sources.workbook_writer import save_workbooks
from tabletrend.streaming.runner import start

# The columns needed to build a worksheet.
SHEET_READINGS_SCHEMA = (
    "site string, captured_at timestamp, snapshot string, row_order bigint, track string, college string, "
    "major string, quota string, occurrence int, ratio string"
)


def ingest_stream(
    captures: DataFrame,
    sites: DataFrame,
    history: History,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
    after_ingest: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch of pages to the history as one ingest, and pass its ID to ``after_ingest``.

    Captures are deduplicated against the history, so the stream is stateless and stored pages are not parsed
    again. The ingest ID combines the checkpoint's query ID and the batch ID: a replayed batch overwrites its own
    output, and a new checkpoint overwrites nothing. Completed batches are compacted under the stream name alone.
    """
    checkpoint_folder = Folder(captures.sparkSession, checkpoint_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_name = (
            "stream-" + json.loads(checkpoint_folder.read_text("metadata"))["id"]
        )
        ingest_id = f"{stream_name}-{batch_id}"
        history.merge_ingests(stream_name, but=ingest_id)
        history.append(
            extract_observations(history.unseen(batch_df, ingest_id), sites, layouts),
            ingest_id,
        )
        if after_ingest:
            after_ingest(ingest_id)

    return start(captures, ingest_batch, checkpoint_dir, trigger_interval)


def _upsert_captures(old: DataFrame, new: DataFrame) -> DataFrame:
    return join_summary(
        old, new.select(*CAPTURE_KEY).distinct(), CAPTURE_KEY, "anti"
    ).unionByName(new)


def refresh_workbooks(
    captures: DataFrame,
    sites: DataFrame,
    history: History,
    site_table: SiteTable,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
) -> StreamingQuery:
    """Run :func:`ingest_stream` and, after each batch, save the workbooks of the sites that received records.

    The history is partitioned by date, so a site's rows span many partitions. Sheets are therefore rebuilt from
    ``site_table``, which has :data:`SHEET_READINGS_SCHEMA`, is loaded incrementally from the history's new parts,
    and retains the quota that sheets omit. A batch replayed after a restart reads the same ingest ID, so it saves
    the same sites.
    """

    def refresh_updated_sites(ingest_id: str) -> None:
        # Skip this stream's compacted batches, which have already been loaded.
        parts = [
            part
            for part in history.store.parts()
            if get_ingest_id(part) != ingest_id.rpartition("-")[0]
        ]
        if new_parts := sorted(set(parts) - set(site_table.progress() or ())):
            readings = history.read_parts(new_parts).select(*site_table.schema.names)
            site_table.update(
                readings, _upsert_captures, progress=parts, keys=CAPTURE_KEY
            )
        save_workbooks(
            build_trend_rows(site_table.read(sites=history.read(ingest_id))), output_dir
        )

    return ingest_stream(
        captures,
        sites,
        history,
        checkpoint_dir,
        trigger_interval,
        layouts,
        refresh_updated_sites,
    )
