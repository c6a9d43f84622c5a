"""Helpers for building inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tabletrend.sources.tables import TABLE_SCHEMAS


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2025-09-08 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-09-08 {text}"
    ).replace(tzinfo=UTC)


@contextmanager
def stop_at_call(owner, name: str, number: int = 1):
    """Simulate a crash just before the ``number``-th call to attribute ``name`` of ``owner``, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def raise_or_delegate(*args, **kwargs):
        if next(call_counter) == number:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, raise_or_delegate), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables. Entries in ``tables`` add to or override those inputs."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - tables.keys():
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
        return pa.table(connection.sql(sql))


def to_dicts(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def to_tuples(
    df: DataFrame, *columns: str, order: str | list[str] | None = None
) -> list[tuple]:
    df = df.orderBy(order) if order else df
    return [
        tuple(row.values()) for row in to_dicts(df.select(*columns) if columns else df)
    ]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that both results are non-empty and have the same columns and rows, counting duplicates and ignoring order."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert expected, "The input doesn't exercise this job."
    columns = sorted(expected[0])
    assert actual and sorted(actual[0]) == columns
    actual_counts, expected_counts = (
        Counter(
            tuple(_to_comparable(row[column]) for column in columns) for row in rows
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, **tables: pa.Table
) -> None:
    expected = run_sql(sql, data_dir, **tables)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffle_writes(spark):
    """Yield a counter of the shuffle ``rows`` and ``bytes`` written inside the block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    # Spark evicts skipped stages from the status store early, so keep only those still tracked.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(jvm_context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


def snapshot_file_stats(
    directory: Path, pattern: str = "*.parquet"
) -> dict[Path, tuple[int, int]]:
    """Return the inode and modification time of each matching file, for detecting rewrites."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob(pattern)
    }
