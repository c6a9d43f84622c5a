"""A Parquet table with atomic commits.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails in
between loses data, and a job can't read the table it overwrites. Here, each write goes to a new
directory, and a small numbered commit file then lists the directories (parts) that make up the table::

    table/_commits/0000000002.json
    table/write=w6f1c.../capture_date=2025-09-08/part-00000.parquet

Readers use the latest commit. Concurrent writers, such as a stream and a compaction, are safe if the file
system rejects a rename onto an existing file, as HDFS does. Otherwise, a table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabletrend.files import Folder

_COMMITS_DIR = "_commits"
_WRITE_DIR_PREFIX = "write="
_MAX_LOOSE_PARTS = 8


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010}.json"


def _get_write_dir(part: str) -> str:
    return part.partition("/")[0]


def partition_value(part: str, column: str) -> str:
    """Return the value of a partition column from a path listed by :meth:`TableStore.parts`."""
    return unquote(dict(segment.split("=", 1) for segment in part.split("/"))[column])


class TableStore:
    """A versioned table at ``path``. If ``schema`` is omitted, the table must exist and its latest schema is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._own_parts: set[str] = set()
        self._retired_by_commit: list[set[str]] = []
        self._last_number = 0
        if schema is None:
            if not self.exists():
                raise FileNotFoundError(f"No table at {self._folder.uri}")
            schema = StructType.fromJson(self._last_commit()["schema"])
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _last_commit(self) -> dict:
        if not self._last_number:
            names = [
                name.removesuffix(".json") for name in self._folder.list(_COMMITS_DIR)
            ]
            self._last_number = max(map(int, filter(str.isdigit, names)), default=0)
        # Probe for the next commit so that a long-running stream doesn't have to list the whole commit log.
        while self._folder.exists(_commit_path(self._last_number + 1)):
            self._last_number += 1
        if self._last_number:
            return json.loads(self._folder.read_text(_commit_path(self._last_number)))
        if any(
            not name.startswith((_WRITE_DIR_PREFIX, "_", "."))
            for name in self._folder.list()
        ):
            raise OSError(
                f"{self._folder.uri} exists, but is not a table written by this library."
            )
        return {"number": 0, "parts": [], "progress": None}

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._last_commit()["number"] > 0

    def parts(self) -> list[str]:
        """Return the table's current data directories, one per write and partition."""
        return self._last_commit()["parts"]

    def progress(self) -> Any:
        """Return the latest progress marker: any JSON value that a writer committed to track processed input."""
        return self._last_commit()["progress"]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current version of the table, or only the given ``parts``. Later commits don't affect the result.

        A missing table is read as empty, and columns missing from older files are null.
        """
        paths = [
            f"{self._folder.uri}/{part}"
            for part in (self.parts() if parts is None else parts)
        ]
        if not paths:
            return self._spark.createDataFrame([], self.schema).limit(0)
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self._folder.uri
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def stage(self, df: DataFrame, **options: object) -> list[str]:
        """Write ``df`` with the Spark writer ``options`` and return its parts, which are invisible until committed."""
        write_dir = f"{_WRITE_DIR_PREFIX}w{uuid.uuid4().hex}"
        df.write.options(**options).partitionBy(*self._partition_by).parquet(
            f"{self._folder.uri}/{write_dir}"
        )
        parts = [write_dir]
        for _ in self._partition_by:
            parts = [
                f"{part}/{name}"
                for part in parts
                for name in self._folder.list(part)
                if "=" in name
            ]
        if not parts:
            self._folder.remove(write_dir)
        self._own_parts.update(parts)
        return parts

    def commit(
        self, added: Sequence[str], removed: Collection[str] = (), progress: Any = None
    ) -> None:
        """Atomically add staged parts and remove others. If ``progress`` is omitted, the previous value is kept."""
        last_commit, removed = self._last_commit(), set(removed)
        progress = last_commit["progress"] if progress is None else progress
        if not removed <= set(last_commit["parts"]):
            raise RuntimeError(
                f"Another writer has replaced the same rows of {self._folder.uri}."
            )
        parts = [
            *(part for part in last_commit["parts"] if part not in removed),
            *added,
        ]
        commit = {
            "number": last_commit["number"] + 1,
            "schema": self.schema.jsonValue(),
            "parts": parts,
            "progress": progress,
        }
        self._folder.create_text(_commit_path(commit["number"]), json.dumps(commit))
        self._retired_by_commit.append(removed & self._own_parts)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.commit(self.stage(df))

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with ``df``, which may itself read from this table."""
        old_parts = self.parts()
        self.commit(self.stage(df), removed=old_parts, progress=progress)

    def update(
        self,
        new_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Overwrite the table with ``merge_fn(current_df, new_df)``. Intended for small, frequently updated tables."""
        self.replace(merge_fn(self.read(), new_df), progress)
        self.discard_own_history()

    def small_parts(
        self,
        parts: Sequence[str],
        partition_cols: Sequence[str],
        max_parts: int = _MAX_LOOSE_PARTS,
    ) -> list[str]:
        """Select compaction candidates from ``parts``, where more than ``max_parts`` share the same ``partition_cols``.

        The largest part is skipped as long as it exceeds all smaller ones combined. A row is therefore rewritten
        only when its part doubles in size, which keeps the cost of an append nearly independent of table size.
        """
        groups, candidates = defaultdict(list), []
        for part in parts:
            groups[
                tuple(partition_value(part, column) for column in partition_cols)
            ].append(part)
        for group in (group for group in groups.values() if len(group) > max_parts):
            parts_by_size = sorted((self._folder.size(part), part) for part in group)
            while parts_by_size and parts_by_size[-1][0] > sum(
                size for size, _ in parts_by_size[:-1]
            ):
                parts_by_size.pop()
            candidates += [part for _, part in parts_by_size]
        return candidates

    def merge_small_parts(self, max_parts: int = _MAX_LOOSE_PARTS) -> None:
        """Compact the :meth:`small_parts` of each partition so that appends don't accumulate small files."""
        if candidates := self.small_parts(self.parts(), self._partition_by, max_parts):
            self.commit(
                self.stage(
                    self.read(candidates).hint("rebalance", *self._partition_by)
                ),
                removed=candidates,
            )

    def superseded(self) -> list[str]:
        """List unreferenced write directories, which a retention policy can delete while no job is writing."""
        referenced_dirs = set(map(_get_write_dir, self.parts()))
        return [
            name
            for name in self._folder.list()
            if name.startswith(_WRITE_DIR_PREFIX) and name not in referenced_dirs
        ]

    def discard_own_history(self, keep: int = 3) -> None:
        """Delete parts that this instance wrote and later replaced, except those the last ``keep`` versions need.

        This prevents a stream that overwrites a table on every batch from filling the disk. Files from other
        runs are never deleted.
        """
        while len(self._retired_by_commit) >= keep:
            expired_parts = self._retired_by_commit.pop(0)
            self._own_parts -= expired_parts
            retained_dirs = set(map(_get_write_dir, self._own_parts))
            for name in {
                part if _get_write_dir(part) in retained_dirs else _get_write_dir(part)
                for part in expired_parts
            }:
                self._folder.remove(name)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the result, read back from storage."""
    store = TableStore(df.sparkSession, path, df.schema, partition_by)
    store.replace(df)
    return store.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of any table written by a job."""
    return TableStore(spark, path).read()
