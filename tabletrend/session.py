"""Spark session configuration and the shared directory for intermediate tables."""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tabletrend.files import Folder, count_input_files, get_input_file_names

_DEFAULT_SETTINGS = {
    # Captures of a page are near duplicates and compress to a few bytes per record. Spark's default minimums for a
    # scan split (4 MB) and a shuffle partition (1 MB) would leave most cores idle on modest inputs.
    "spark.sql.files.openCostInBytes": "131072",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "131072",
    # Operators after a join on site can reuse its partitioning. By default Spark prefers that to splitting a
    # skewed site, which would then be joined, parsed and aggregated in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page and text values are large, and each Arrow batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}

TASK_BYTES_SETTING = "spark.tabletrend.taskBytes"
# Readings and pages expand to about 30x their on-disk size in a sort or a hash table.
_DEFAULT_TASK_BYTES = str(4 << 20)
_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

TASK_ROWS_SETTING = "spark.tabletrend.taskRows"
# This many readings take about 60 MB in a hash table.
_DEFAULT_TASK_ROWS = "500000"

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tabletrend").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default settings that the jobs rely on, without overriding any that are already set."""
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_partition_sizes(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the scan and shuffle partition counts with table size to keep task size bounded.

    Spark sizes tasks by compressed bytes, which could put many millions of readings in one task. Partition counts
    are only increased and never restored, because a job's result is evaluated lazily after the job returns.
    """
    conf = spark.conf
    num_tasks = stored_bytes // int(conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES))
    if num_tasks > int(
        conf.get(_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        conf.set(_SCAN_PARTITIONS_SETTING, num_tasks)
    # Rows are larger in a shuffle than on disk. AQE coalesces any partitions that turn out small.
    if 2 * num_tasks > int(
        conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(_SHUFFLE_PARTITIONS_SETTING, 2 * num_tasks)
    if conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) is None:
        conf.set(_ADVISORY_PARTITION_SIZE_SETTING, "16m")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of readings for one task to hold in a hash table."""
    return int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``keys``, using ``estimated_rows`` to size the partitions to fit in memory.

    AQE coalesces partitions by compressed size, so narrower rows mean more rows per task, but it respects an
    explicit partition count. If the rows fit in one task per core, the count is left to AQE.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        estimated_rows
        / (cores * int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS)))
    )
    return (
        df.repartition(cores * tasks_per_core, *keys)
        if tasks_per_core > 1
        else df.repartition(*keys)
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabletrend-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/tabletrend/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so that it is computed only once.

    The result survives executor loss, and Spark can plan joins using its actual size.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[list[str]]:
    """Yield the list of paths that :func:`materialize` writes within the block, and delete them on exit."""
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield tracked_paths
    finally:
        _intermediate_paths.reset(token)
        for parent, name in map(posixpath.split, tracked_paths):
            Folder(spark, parent).remove(name)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job or operator to clean up the intermediate tables that its result does not depend on."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark_or_df = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, SparkSession | DataFrame)
        )
        outer_paths = _intermediate_paths.get()
        with discarding_intermediates(
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        ) as tracked_paths:
            result = step(*args, **kwargs)
            input_files = get_input_file_names(result) if tracked_paths else ""
            for path in [
                path
                for path in tracked_paths
                if posixpath.basename(path) in input_files
            ]:
                tracked_paths.remove(path)
                if outer_paths is not None:
                    outer_paths.append(path)
        return result

    return wrapper


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before expensive work if it has fewer input files than cores.

    A large table already has enough scan splits and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if count_input_files(df) < cores else df


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path in the shared directory."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, job_name)
    )
