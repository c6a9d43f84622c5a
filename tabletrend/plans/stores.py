"""Jobs that maintain stored tables. Rerun a job with the same output directory to resume or repeat it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tabletrend.operators.layouts import POOLED_LAYOUTS, REPAIRED_LAYOUTS
from tabletrend.operators.observations import (
    extract_observations,
    observations_from_page_rows,
)
from tabletrend.schemas import CAPTURE_KEY, FIELDS, READING_KEY, UNIT
from tabletrend.session import materialize, resolve_output_dir, ensure_parallelism, tidy
from tabletrend.sources.history import History, with_capture_date
from tabletrend.sources.migration import changed_records
from tabletrend.sources.site_table import SiteTable
from tabletrend.sources.tables import read_optional_table, read_table, read_tables
from tabletrend.streaming import latest

# Ingest ID for the initial load of a new history table.
SEED = "seed"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``history`` table with a fixed schema, even if it is missing or older files lack the quota column."""
    history_df = History(spark, f"{data_dir}/history").read()
    return history_df.select(
        *READING_KEY, "capture_date", "snapshot", *FIELDS, "occurrence"
    )


@tidy
def append_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ingest_id: str | None = None,
) -> DataFrame:
    """Ingest pending pages into ``history`` idempotently, so that replays and restarts create no duplicates.

    The first run seeds the history from ``ratio_history``, if it exists. Passing an existing ``ingest_id``
    overwrites that ingest; by default, a new ID is generated. Returns the row counts of previous ingests and
    of this one, per site and date.
    """
    ingest_id = ingest_id or f"pages-{uuid.uuid4().hex}"
    captures_df, sites_df = read_tables(spark, data_dir, "captures", "sites")
    history = History(
        spark, f"{resolve_output_dir(spark, output_dir, 'append_history')}/history"
    )
    if (
        not history.store.exists()
        and (seed_df := read_optional_table(spark, data_dir, "ratio_history"))
        is not None
    ):
        history.append(seed_df, SEED, distinct=True)
    history.append(
        extract_observations(
            history.unseen(ensure_parallelism(captures_df), ingest_id), sites_df
        ),
        ingest_id,
    )
    is_new = col("ingest_id") == ingest_id
    return (
        history.read()
        .groupBy("site", "capture_date")
        .agg(
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            count_distinct("captured_at").alias("captures"),
            F.max("captured_at").alias("newest_at"),
        )
    )


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact ``ratio_history`` together with the existing ``history``, dropping only duplicates from replays."""
    fragmented_df = read_table(spark, data_dir, "ratio_history")
    history = History(
        spark, f"{resolve_output_dir(spark, output_dir, 'compact_history')}/history"
    )
    history.compact(adding=fragmented_df)
    counts_before_df = (
        with_capture_date(fragmented_df)
        .groupBy("capture_date")
        .agg(count("*").alias("rows_before"))
    )
    site_counts_df = (
        history.read()
        .groupBy("capture_date", "site")
        .agg(count("*").alias("rows"), count_distinct("captured_at").alias("captures"))
    )
    counts_after_df = site_counts_df.groupBy("capture_date").agg(
        F.sum("rows").alias("rows_after"),
        F.sum("captures").alias("captures"),
        count("*").alias("sites"),
    )
    return counts_before_df.join(counts_after_df, "capture_date", "right").fillna(
        0, ["rows_before"]
    )


@tidy
def backfill_repaired_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess the stored track and series captures with the corrected forward fill, and return the changes.

    The first run seeds ``history`` with records decoded using the unrepaired layouts. Only captures that changed
    are replaced, so a second backfill is a no-op.
    """
    page_rows_df, sites_df = read_tables(spark, data_dir, "page_rows", "sites")
    history = History(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'backfill_repaired_layouts')}/history",
    )
    if not history.store.exists():
        history.append(
            observations_from_page_rows(page_rows_df, sites_df, POOLED_LAYOUTS), SEED
        )
    original_df = history.read()
    repaired_df = materialize(
        observations_from_page_rows(page_rows_df, sites_df, REPAIRED_LAYOUTS)
    )
    changed_keys_df = materialize(
        changed_records(original_df, repaired_df, FIELDS)
        .select(*CAPTURE_KEY)
        .distinct()
    )
    history.replace_captures(
        repaired_df.join(changed_keys_df, list(CAPTURE_KEY), "semi")
    )
    return changed_records(
        original_df, history.read(), ("college", "major", "quota", "ratio")
    )


def upsert_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each unit's last known values into ``latest_values``, in one batch per ingested day."""
    output_path = resolve_output_dir(spark, output_dir, "upsert_latest_values")
    table = SiteTable(
        spark, f"{output_path}/latest_values", latest.LATEST_VALUES_SCHEMA
    )
    latest.upsert_changed_days(table, read_table(spark, data_dir, "ratio_history"))
    return table.read().select(
        *UNIT,
        "first_seen",
        col("captured_at").alias("last_seen"),
        "applicants",
        "ratio",
    )
