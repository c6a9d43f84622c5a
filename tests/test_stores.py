"""Tests for TableStore and History, including idempotent reruns and failure recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tabletrend.plans import stores, workbooks
from tabletrend.plans.stores_sql import (
    BACKFILL_REPAIRED_LAYOUTS_SQL,
    UPSERT_LATEST_VALUES_SQL,
)
from tabletrend.schemas import OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from tabletrend.session import (
    discarding_intermediates,
    materialize,
    get_shared_dir,
    tidy,
)
from tabletrend.sources.history import (
    COMPACTED_INGEST_ID,
    History,
    count_distinct_readings,
)
from tabletrend.sources.store import TableStore, publish, read_published
from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    snapshot_file_stats,
    read_input_rows,
    stop_at_call,
    to_tuples,
)


def page(spark, capture_time: str, *ratios: str | None, site: str = "a"):
    rows = [
        (
            site,
            utc_timestamp(capture_time),
            capture_time,
            row_order,
            None,
            None,
            "",
            "Law",
            "10",
            "5",
            ratio,
            row_order + 1,
        )
        for row_order, ratio in enumerate(ratios)
    ]
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def read_history_rows(history: History) -> list[tuple]:
    return to_tuples(
        history.read(), "ingest_id", "ratio", order=["captured_at", "site", "row_order"]
    )


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, tmp_path / "기록 1")


def test_missing_history_reads_as_empty_with_full_schema(history):
    assert history.read().columns == [
        *OBSERVATION_COLUMNS,
        "ingested_at",
        "capture_date",
        "ingest_id",
    ]
    assert history.read().isEmpty()


def test_read_raises_on_corrupt_files_and_invalid_paths(spark, history, tmp_path):
    history.append(page(spark, "10:00", "1"), "first")
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"made-up damage")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        history.read().collect()
    with pytest.raises(OSError, match="is not a table"):
        History(spark, tmp_path).read()
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path / "absent")


def test_read_fills_default_quota_for_older_schema(spark, history):
    history.append(page(spark, "23:59:59.999999", "").drop("quota"), "007")
    history.append(page(spark, "2025-09-09 00:00", None), "new")
    columns = (
        "captured_at",
        "capture_date",
        "ingest_id",
        "track",
        "college",
        "quota",
        "ratio",
    )
    assert to_tuples(history.read(), *columns, order="captured_at") == [
        (utc_timestamp("23:59:59.999999"), date(2025, 9, 8), "007", None, "", "", ""),
        (
            utc_timestamp("2025-09-09 00:00"),
            date(2025, 9, 9),
            "new",
            None,
            "",
            "10",
            None,
        ),
    ]


def test_replayed_ingest_overwrites_only_its_own_rows(spark, history, tmp_path):
    history.append(page(spark, "10:00", "1"), "first")
    stats_before = snapshot_file_stats(tmp_path)
    history.append(page(spark, "2025-09-09 10:00", "2", "3"), "second")
    history.append(page(spark, "11:00", "4"), "second")
    assert read_history_rows(history) == [("first", "1"), ("second", "4")]
    assert stats_before.items() <= snapshot_file_stats(tmp_path).items()
    assert len(history.store.superseded()) == 1
    with pytest.raises(ValueError):
        history.append(page(spark, "11:00", "4"), "../second")


def test_uncommitted_ingest_is_not_visible_and_can_be_retried(spark, history):
    with stop_at_call(TableStore, "commit"):
        history.append(page(spark, "10:00", "1"), "first")
    assert read_history_rows(history) == []
    history.append(page(spark, "10:00", "1"), "first")
    assert read_history_rows(history) == [("first", "1")]


def test_replace_captures_overwrites_whole_captures_and_preserves_other_partitions(
    spark, history
):
    monday_df = page(spark, "10:00", "1", "2").union(
        page(spark, "10:00", "3", site="b")
    )
    history.append(monday_df.union(page(spark, "2025-09-09 10:00", "4")), "first")
    unaffected_parts = [part for part in history.store.parts() if "2025-09-09" in part]
    history.replace_captures(
        page(spark, "10:00", "9").union(page(spark, "12:00", "never stored"))
    )
    assert read_history_rows(history) == [
        ("first", "9"),
        ("first", "3"),
        ("first", "4"),
    ]
    assert set(unaffected_parts) < set(history.store.parts())


def test_compaction_merges_ingests_and_drops_only_duplicates(spark, history):
    for ingest_id, capture_time in {
        "a": "10:00:05",
        "b": "10:00:05",
        "c": "10:00:40",
        "d": "2025-09-09 10:00",
    }.items():
        history.append(page(spark, capture_time, "", None), ingest_id)
    history.compact(dates=["2025-09-08"])
    assert read_history_rows(history) == [
        (COMPACTED_INGEST_ID, ""),
        (COMPACTED_INGEST_ID, None),
    ] * 2 + [("d", ""), ("d", None)]
    history.compact()
    assert history.read().count() == 6 and len(history.read().inputFiles()) == 2


def test_compaction_row_count_mismatch_leaves_store_unchanged(spark, history):
    history.append(page(spark, "10:00", "1"), "first")
    history.append(page(spark, "10:00", "other"), "second")
    with pytest.raises(ValueError, match="2 rows for 1 readings"):
        history.compact()
    assert sorted(read_history_rows(history)) == [("first", "1"), ("second", "other")]


def test_count_distinct_readings_handles_null_and_boundary_row_orders(spark):
    row_orders = [None, -1, 0, 1, 31, 32, 63, 64, 127, 1 << 40]
    rows = [
        (site, utc_timestamp("10:00"), row_order)
        for site in ("a", "b", None)
        for row_order in row_orders
    ] * 2
    readings_df = spark.createDataFrame(
        rows, "site string, captured_at timestamp, row_order bigint"
    )
    assert (
        count_distinct_readings(readings_df),
        count_distinct_readings(readings_df.limit(0)),
    ) == (30, 0)


def test_concurrent_commits_preserve_rows_or_raise_on_conflict(spark, tmp_path):
    store = TableStore(spark, tmp_path, "id bigint")
    store.append(spark.range(1))
    old_parts = store.parts()
    staged_parts = store.stage(spark.range(10, 11))
    TableStore(spark, tmp_path).append(spark.range(1, 2))
    store.commit(staged_parts, removed=old_parts)
    assert to_tuples(store.read(), order="id") == [(1,), (10,)]
    with pytest.raises(RuntimeError, match="Another writer"):
        store.commit(staged_parts, removed=old_parts)


def test_store_deletes_only_its_own_superseded_writes(spark, tmp_path):
    previous_run_df = publish(spark.range(1), tmp_path)
    store = TableStore(spark, tmp_path)
    for _ in range(4):
        store.replace(store.read().select((col("id") + 1).alias("id")))
        store.discard_own_history(keep=2)
    assert (to_tuples(previous_run_df), to_tuples(store.read())) == ([(0,)], [(4,)])
    assert len(list(tmp_path.glob("write=*"))) == 3


def test_append_history_job(spark, data_dir, tmp_path):
    for _ in range(2):
        counts_df = stores.append_history(spark, data_dir, tmp_path, "monday")
        assert_same_rows(counts_df, brute_force.appended_counts(data_dir))
    assert (
        stores.append_history(spark, data_dir, tmp_path)
        .filter("new_rows > 0")
        .isEmpty()
    )
    stored_df = History(spark, tmp_path / "history").read().select(*OBSERVATION_COLUMNS)
    expected_rows = brute_force.readings(data_dir) + brute_force.new_observations(
        data_dir
    )
    assert_same_rows(
        stored_df,
        [
            brute_force.select_columns(row, *OBSERVATION_COLUMNS)
            for row in expected_rows
        ],
    )


def test_backfill_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with stop_at_call(TableStore, "commit", number=2):
        stores.backfill_repaired_layouts(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        stores.backfill_repaired_layouts(spark, awkward_dir, tmp_path),
        BACKFILL_REPAIRED_LAYOUTS_SQL,
        awkward_dir,
    )
    stats_before = snapshot_file_stats(tmp_path)
    assert stores.backfill_repaired_layouts(spark, awkward_dir, tmp_path).isEmpty()
    assert snapshot_file_stats(tmp_path) == stats_before


def test_upsert_resumes_after_interruption(spark, awkward_dir, tmp_path):
    with stop_at_call(TableStore, "commit", number=3):
        stores.upsert_latest_values(spark, awkward_dir, tmp_path)
    assert not read_published(spark, tmp_path / "latest_values").isEmpty()
    assert_matches_sql(
        stores.upsert_latest_values(spark, awkward_dir, tmp_path),
        UPSERT_LATEST_VALUES_SQL,
        awkward_dir,
    )


def test_upsert_handles_out_of_order_and_late_arriving_data(
    spark, awkward_dir, tmp_path
):
    rows = sorted(
        read_input_rows(awkward_dir, "ratio_history"),
        key=lambda row: row["ingested_at"],
        reverse=True,
    )
    for row_count in (len(rows) // 3, len(rows) * 2 // 3, len(rows)):
        input_dir = write_tables(tmp_path / "in", ratio_history=rows[:row_count])
        result_df = stores.upsert_latest_values(spark, input_dir, tmp_path)
    assert_matches_sql(result_df, UPSERT_LATEST_VALUES_SQL, awkward_dir)
    stats_before = snapshot_file_stats(tmp_path)
    stores.upsert_latest_values(spark, input_dir, tmp_path)
    assert snapshot_file_stats(tmp_path) == stats_before


def test_read_history_job(spark, tmp_path):
    assert stores.read_history(spark, tmp_path).isEmpty()
    History(spark, tmp_path / "history").append(
        page(spark, "10:00", "1.5").drop("quota"), "old"
    )
    assert to_tuples(stores.read_history(spark, tmp_path)) == [
        (
            "a",
            utc_timestamp("10:00"),
            0,
            date(2025, 9, 8),
            "10:00",
            None,
            None,
            "",
            "Law",
            "",
            "5",
            "1.5",
            1,
        )
    ]


def test_small_ingest_writes_one_file_per_date_partition(spark, history):
    history.append(
        page(spark, "10:00", *"12345678").union(
            page(spark, "2025-09-09 10:00", *"12345678")
        ),
        "first",
    )
    assert len(history.read().inputFiles()) == 2


def test_merge_small_parts_does_not_rewrite_large_part(spark, tmp_path):
    store = TableStore(spark, tmp_path, "id bigint")
    for row_count in (100_000, 1, 1, 1):
        store.commit(store.stage(spark.range(row_count)), progress=row_count)
    large_part = store.parts()[0]
    store.merge_small_parts(max_parts=3)
    assert (store.parts()[:-1], store.read().count(), store.progress()) == (
        [large_part],
        100_003,
        1,
    )


def test_job_retains_only_intermediate_tables_referenced_by_result(
    spark, awkward_dir, tmp_path
):
    def count_intermediate_tables() -> int:
        return len(list(Path(get_shared_dir(spark)).glob("*/step-*")))

    count_before = count_intermediate_tables()
    workbooks.import_workbooks(spark, awkward_dir, tmp_path)
    assert count_intermediate_tables() == count_before
    result_df = tidy(lambda df: materialize(materialize(df)))(spark.range(3))
    assert count_intermediate_tables() == count_before + 1 and result_df.count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_discarding_intermediates_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    with discarding_intermediates(spark):
        inner_files = [
            Path(urlparse(uri).path) for uri in materialize(outer_df).inputFiles()
        ]
        assert all(map(Path.exists, inner_files))
    assert inner_files and not any(map(Path.exists, inner_files))
    assert outer_df.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
