"""Tests for physical query plans: scans, shuffles and Python UDF evaluation."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, minute, timestamp_seconds, when

from tabletrend.analysis import sketches
from tabletrend.operators import skew
from tabletrend.operators.decode import decode_page_rows
from tabletrend.operators.joins import join_summary
from tabletrend.operators.observations import count_deliveries
from tabletrend.operators.readings import deduplicate_readings
from tabletrend.plans import (
    analytics,
    decoding,
    learning,
    pages,
    quality,
    reports,
    stores,
    workbooks,
)
from tabletrend.schemas import UNIT
from tabletrend.session import (
    TASK_BYTES_SETTING,
    TASK_ROWS_SETTING,
    materialize,
    setting,
    tune_partition_sizes,
)
from tabletrend.sources.tables import read_table, table_path
from tests.support import assert_same_rows, get_physical_plan, to_tuples


@pytest.fixture(scope="module")
def many_files_dir(spark, sample_dir, tmp_path_factory):
    """Return a data directory with one captures file per core, to mimic a production-sized table."""
    data_dir = tmp_path_factory.mktemp("many_files")
    for name, num_files in {
        "captures": spark.sparkContext.defaultParallelism,
        "sites": 1,
    }.items():
        read_table(spark, sample_dir, name).repartition(num_files).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"\bExchange (.*), [A-Z_]+, ", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        pages.extract_observations,
        pages.table_cells,
        pages.section_rows,
        pages.expand_merged_cells,
        pages.decode_by_headers,
    ],
)
def test_pages_are_shuffled_once_and_parsed_once(spark, many_files_dir, job):
    plan = get_physical_plan(job(spark, many_files_dir))
    assert extract_shuffle_keys(plan) == [["site", "captured_at"]]
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_single_file_input_is_repartitioned_round_robin(spark, sample_dir):
    assert "RoundRobinPartitioning" in get_physical_plan(
        pages.table_rows(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        decoding.clean_rows,
        decoding.decode_college,
        decoding.decode_repaired,
        decoding.keyword_watch,
    ],
)
def test_decoding_shuffles_once_without_python_udfs(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert extract_shuffle_keys(plan) == [["site", "captured_at"]]
    assert (
        plan.count("Window [") == 1 and "Python" not in plan and "headers" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.to_wide,
        reports.first_write_wins,
        analytics.hourly_ratio_grid,
        analytics.ratio_intervals,
    ],
)
def test_unused_history_columns_are_pruned(spark, sample_dir, job):
    assert not re.search(
        "series|applicants|ingested_at", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.trend_report,
        reports.composite_key,
        pages.minute_label,
        decoding.decode_rows,
        analytics.similar_sites,
    ],
)
def test_unbounded_tables_respect_broadcast_threshold(spark, sample_dir, job):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition",
            get_physical_plan(job(spark, sample_dir)),
        )


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds to kilobyte scale."""
    overrides = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": 2,
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.enabled": False,
    }
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(setting(spark, f"spark.sql.{name}", value))
        yield


def collect_job_plans(job, spark, data_dir) -> list[str]:
    """Return the physical plan of each Parquet write in a job, followed by the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write), setting(
        spark, "spark.sql.maxMetadataStringLength", 1000
    ):
        result = job(spark, data_dir)
        return [*plans, get_physical_plan(result)]


def test_trend_report_scans_history_once_and_joins_only_aggregated_rows(
    spark, awkward_dir, as_if_large
):
    (plan,) = [
        plan
        for plan in collect_job_plans(reports.trend_report, spark, awkward_dir)
        if "ratio_history" in plan
    ]
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_layout_accuracy_parses_each_page_once(spark, awkward_dir):
    assert (
        "".join(collect_job_plans(learning.layout_accuracy, spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_non_duplicate_pages_are_validated_without_shuffle(spark, many_files_dir):
    (plan,) = [
        plan
        for plan in collect_job_plans(pages.validate_captures, spark, many_files_dir)
        if "html#" in plan
    ]
    assert extract_shuffle_keys(plan) == [["site", "captured_at"]]
    assert plan.index("LeftAnti") < plan.index(" Exchange") < plan.index("LeftSemi")


def test_bitmap_collisions_do_not_affect_delivery_counts(spark, awkward_dir):
    captures = read_table(spark, awkward_dir, "captures")
    expected = captures.groupBy(captures.columns).agg(count("*").alias("deliveries"))
    assert_same_rows(count_deliveries(captures, bitmap_words=1), expected)


def make_skewed_df(spark):
    site = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100).cast("string")
    return spark.range(0, 4000, numPartitions=8).select(
        site.alias("site"), timestamp_seconds("id").alias("captured_at")
    )


def largest_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_join_summary_splits_hot_key(spark, as_if_large):
    skewed_df = make_skewed_df(spark)
    assert (
        largest_task_share(
            join_summary(skewed_df, skewed_df.groupBy("site").count(), ["site"])
        )
        < 0.25
    )


def get_history_shuffle_keys(job, spark, data_dir) -> list[list[str]]:
    """Return the shuffle keys from the job's plans that scan ``ratio_history``."""
    return extract_shuffle_keys(
        "\n".join(
            plan
            for plan in collect_job_plans(job, spark, data_dir)
            if "ratio_history" in plan
        )
    )


def test_initial_history_load_shuffles_once_by_page(spark, awkward_dir):
    assert get_history_shuffle_keys(stores.append_history, spark, awkward_dir) == [
        ["capture_date", "site", "captured_at"]
    ]


def test_layout_accuracy_shuffles_by_page_then_only_aggregates(spark, awkward_dir):
    plan = get_physical_plan(learning.layout_accuracy(spark, awkward_dir))
    assert extract_shuffle_keys(plan) == [
        ["site", "layout", "field_name"],
        ["site", "captured_at"],
        ["site", "captured_at"],
    ]


def make_small_task_session(spark, data_dir, table: str, tasks: int):
    """Return a new session whose target task size is small enough to split ``table`` into ``tasks`` tasks."""
    session = spark.newSession()
    session.conf.set(
        TASK_BYTES_SETTING, Path(table_path(data_dir, table)).stat().st_size // tasks
    )
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def test_scan_partitions_scale_with_table_size(spark, awkward_dir):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    session = make_small_task_session(spark, awkward_dir, "ratio_history", num_tasks)
    history = read_table(session, awkward_dir, "ratio_history")
    read_table(session, awkward_dir, "sites")
    assert history.rdd.getNumPartitions() >= num_tasks
    assert_same_rows(history, read_table(spark, awkward_dir, "ratio_history"))


def test_partition_tuning_preserves_higher_counts_and_custom_partition_size(spark):
    user_conf = {
        "spark.sql.files.minPartitionNum": "5000",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "5000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    }
    session = spark.newSession()
    for name, value in user_conf.items():
        session.conf.set(name, value)
    tune_partition_sizes(session, 1 << 30)
    assert {name: session.conf.get(name) for name in user_conf} == user_conf


def test_history_compaction_shuffles_once_by_page(spark, awkward_dir):
    plan = collect_job_plans(stores.compact_history, spark, awkward_dir)[0]
    assert extract_shuffle_keys(plan) == [["capture_date", "site", "captured_at"]]


@pytest.mark.parametrize("job", [reports.trend_report, workbooks.export_workbooks])
def test_trend_jobs_shuffle_history_once_by_unit(spark, awkward_dir, job):
    assert get_history_shuffle_keys(job, spark, awkward_dir) == [list(UNIT)]


@pytest.mark.parametrize("job", [quality.unit_churn, quality.unit_lineage])
def test_unit_change_detection_shuffles_by_page(spark, awkward_dir, job):
    shuffle_keys = get_history_shuffle_keys(job, spark, awkward_dir)
    assert ["site", "captured_at"] in shuffle_keys and [
        *UNIT,
        "captured_at",
    ] not in shuffle_keys


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reports.parse_measures, "ratio_history"),
        (analytics.hourly_ratio_grid, "ratio_history"),
        (analytics.approx_ratio_quantiles, "ratio_history"),
        (pages.expand_merged_cells, "captures"),
        (analytics.deadline_profile, "ratio_history"),
        (stores.upsert_latest_values, "ratio_history"),
    ],
)
def test_shuffle_partitions_scale_with_table_size(spark, awkward_dir, job, table):
    plans = collect_job_plans(
        job, make_small_task_session(spark, awkward_dir, table, tasks=10), awkward_dir
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", "\n".join(plans)
    )
    assert partition_counts and min(map(int, partition_counts)) >= 20


def test_first_write_wins_shuffles_once_by_unit_and_day(spark, awkward_dir):
    assert get_history_shuffle_keys(reports.first_write_wins, spark, awkward_dir) == [
        [*UNIT, "_day"]
    ]


def test_daily_summary_shuffles_readings_once_then_only_daily_aggregates(
    spark, awkward_dir
):
    assert get_history_shuffle_keys(
        analytics.daily_ratio_summary, spark, awkward_dir
    ) == [list(UNIT), [*UNIT, "local_day"]]


def test_legacy_history_merge_shuffles_by_site_and_snapshot(spark, awkward_dir):
    assert get_history_shuffle_keys(workbooks.merge_legacy_history, spark, awkward_dir)[
        0
    ] == ["site", "snapshot"]


def test_readings_are_sorted_by_label_before_shuffle(spark, awkward_dir):
    plan = collect_job_plans(workbooks.export_workbooks, spark, awkward_dir)[0]
    assert re.search(
        r"Exchange .*\n.*Sort \[track#.* college#.* major#.*\n.*FileScan", plan
    )


def test_export_computes_rank_window_once(spark, awkward_dir):
    assert (
        "".join(
            collect_job_plans(workbooks.export_workbooks, spark, awkward_dir)
        ).count("Window [rank(")
        == 1
    )


def assert_no_sort_or_agg_before_shuffle(job, spark, data_dir, column: str) -> None:
    """Assert that no stage scanning ``column`` from the history or captures sorts or aggregates before its shuffle."""
    plan_lines = "\n".join(collect_job_plans(job, spark, data_dir)).splitlines()
    scan_pattern = (
        rf"FileScan parquet \[[^]]*\b{column}#.*/(ratio_history|captures)\.parquet"
    )
    scan_indices = [
        index for index, line in enumerate(plan_lines) if re.search(scan_pattern, line)
    ]
    assert scan_indices
    for scan_index in scan_indices:
        scan_stage = re.split(r"\bExchange ", "\n".join(plan_lines[:scan_index]))[-1]
        assert not re.search("Sort|Aggregate", scan_stage)


def test_parse_measures_has_no_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        reports.parse_measures, spark, awkward_dir, "major"
    )


def test_unit_lineage_has_no_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        quality.unit_lineage, spark, awkward_dir, "major"
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_apply_per_unit_splits_skewed_site_and_colocates_unit_rows(
    spark, broadcast_limit
):
    label_columns = dict.fromkeys(UNIT[1:], lit(None).cast("string")) | {
        "major": minute("captured_at").cast("string")
    }
    skewed_df = make_skewed_df(spark).withColumns(label_columns)
    hot_sites = spark.range(1).select(lit("0").alias("site"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        counts = skew.apply_per_unit(
            skewed_df, hot_sites, lambda df: df.groupBy(*UNIT).count()
        )
        assert_same_rows(counts, skewed_df.groupBy(*UNIT).count())
        assert_same_rows(
            counts.groupBy("site").agg(F.sum("count").alias("count")),
            skewed_df.groupBy("site").count(),
        )
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
            assert (
                largest_task_share(
                    skew.apply_per_unit(skewed_df, hot_sites, lambda df: df)
                )
                < 0.25
            )


def test_hourly_grid_shuffles_once_without_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        analytics.hourly_ratio_grid, spark, awkward_dir, "major"
    )
    assert get_history_shuffle_keys(
        analytics.hourly_ratio_grid, spark, awkward_dir
    ) == [["site"]]


def test_approx_quantiles_have_no_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        analytics.approx_ratio_quantiles, spark, awkward_dir, "major"
    )


def make_duplicated_page_history(spark, num_readings: int):
    """Build a synthetic history of one page with ratios 1 to ``num_readings``, with every row stored twice."""
    row_order = col("id") % num_readings
    history = spark.range(2 * num_readings).select(
        lit("a").alias("site"),
        timestamp_seconds(lit(0)).alias("captured_at"),
        row_order.alias("row_order"),
        lit("Law").alias("major"),
        (row_order + 1).cast("string").alias("ratio"),
    )
    return materialize(history)


@pytest.mark.parametrize("readings_per_core", [300, 1200])
def test_deduplication_partition_size_stays_bounded_as_history_grows(
    spark, readings_per_core
):
    history = make_duplicated_page_history(
        spark, readings_per_core * spark.sparkContext.defaultParallelism
    )
    with setting(spark, TASK_ROWS_SETTING, 200):
        readings = deduplicate_readings(history, "major", "ratio")
    assert max(readings.rdd.glom().map(len).collect()) <= 200
    assert_same_rows(readings, history.distinct())


def test_approx_quantiles_deduplicate_readings_across_partitions(spark):
    with setting(spark, TASK_ROWS_SETTING, 10):
        result = sketches.approx_ratio_quantiles(
            make_duplicated_page_history(spark, 500)
        )
    assert to_tuples(result, "readings", "p50", "p90", "p99") == [
        (500, 250.0, 450.0, 495.0)
    ]


@pytest.mark.parametrize(
    "job",
    [analytics.approx_ratio_quantiles, reports.parse_measures, quality.ratio_audit],
)
def test_deduplication_partitions_are_not_coalesced(spark, awkward_dir, job):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    with setting(
        spark,
        TASK_ROWS_SETTING,
        read_table(spark, awkward_dir, "ratio_history").count() // num_tasks,
    ):
        plans = "\n".join(collect_job_plans(job, spark, awkward_dir))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*row_order#.*, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert partition_counts and min(map(int, partition_counts)) >= num_tasks


def test_expand_merged_cells_has_no_map_side_buffering(spark, many_files_dir):
    assert_no_sort_or_agg_before_shuffle(
        pages.expand_merged_cells, spark, many_files_dir, "html"
    )


def test_deadline_profile_shuffles_once_without_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        analytics.deadline_profile, spark, awkward_dir, "major"
    )
    assert get_history_shuffle_keys(analytics.deadline_profile, spark, awkward_dir) == [
        ["site"]
    ]


def test_upsert_latest_values_has_no_map_side_buffering(spark, awkward_dir):
    assert_no_sort_or_agg_before_shuffle(
        stores.upsert_latest_values, spark, awkward_dir, "major"
    )
