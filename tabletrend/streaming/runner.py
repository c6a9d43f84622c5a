"""File-based streaming sources and a ``foreachBatch`` query runner."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabletrend.files import Folder, count_input_files
from tabletrend.session import discarding_intermediates, is_local, setting
from tabletrend.sources.store import TableStore
from tabletrend.sources.tables import (
    STORED_TABLE_NAMES,
    read_stored_table,
    read_table,
    table_path,
)

# Caps the files per core in one micro-batch, regardless of the backlog after downtime.
_MAX_FILES_PER_CORE = 4
_POLL_SECONDS = 5
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark ignores files older than maxFileAge relative to the latest file. 10,000 years effectively disables the limit.
_UNLIMITED_FILE_AGE = "3652500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, passing ``options`` to Spark's reader."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **options
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


class TableStreamSource:
    """Expose selected columns of an input table as ``stream``.

    The backlog is processed in about ``target_batches`` micro-batches, or more for a large table.

    A directory of Parquet files is streamed in place. Spark cannot split a single file across batches, detect that
    it was rewritten, or tell which parts of a stored table are committed. New data from those sources is therefore
    copied to ``staging_dir``, which tracks the source versions it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        columns: Sequence[str],
        staging_dir: str,
        target_batches: int = 3,
    ):
        source_df = read_table(spark, data_dir, name).select(*columns)
        num_cores = spark.sparkContext.defaultParallelism
        self._spark = spark
        self._data = Folder(spark, data_dir)
        self._name = name
        self._pieces = target_batches * num_cores
        self._file = next(
            (
                file
                for file in (f"{name}.parquet", f"{name}.json")
                if self._data.exists(file)
            ),
            None,
        )
        in_place = (
            self._file == f"{name}.parquet"
            and self._data.file_version(self._file) is None
        )
        self._inbox = (
            None if in_place else TableStore(spark, staging_dir, source_df.schema)
        )
        self._top_up()

        path, backlog_df = (
            (table_path(data_dir, name), source_df)
            if in_place
            else (staging_dir, self._inbox.read())
        )
        files_per_batch = min(
            math.ceil(count_input_files(backlog_df) / target_batches) or num_cores,
            _MAX_FILES_PER_CORE * num_cores,
        )
        self.stream = read_parquet_stream(
            spark,
            path,
            source_df.schema,
            files_per_batch,
            recursiveFileLookup=not in_place,
        )

    def _top_up(self) -> None:
        if (staging_store := self._inbox) is None:
            return
        source_args = (self._spark, self._data.uri, self._name)
        staged_versions = set(staging_store.progress() or ())
        if self._file:
            versions = [self._data.file_version(self._file)]
        else:
            versions = TableStore(
                self._spark, f"{self._data.uri}/{STORED_TABLE_NAMES[self._name]}"
            ).parts()
        if staging_store.exists() and staged_versions.issuperset(versions):
            return
        new_df = (
            read_table(*source_args)
            if self._file
            else read_stored_table(
                *source_args, sorted(set(versions) - staged_versions)
            )
        )
        new_df = new_df.select(*staging_store.schema.names)
        rows_per_file = math.ceil(new_df.count() / self._pieces)
        # A version that replaces an earlier one mostly duplicates it, so drop the rows already staged.
        if not staged_versions.issubset(versions):
            new_df = new_df.subtract(staging_store.read())
        staging_store.commit(
            staging_store.stage(new_df, maxRecordsPerFile=rows_per_file),
            progress=versions,
        )

    def supply(self, query: StreamingQuery) -> None:
        """Poll the source table and stage new rows until ``query`` terminates."""
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self._top_up()
        finally:
            query.stop()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for a streaming query.

    Stateful partitions are never coalesced, so local mode uses the default parallelism instead of the default 200.
    """
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    Without a ``trigger_interval`` such as ``"1 hour"``, the query processes the available data and then stops.
    """
    spark = stream.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(mode)
        .option("checkpointLocation", str(checkpoint_dir))
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with setting(spark, _SHUFFLE_PARTITIONS_KEY, _get_state_partition_count(spark)):
        return writer.start()
