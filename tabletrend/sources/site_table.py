"""A table bucketed by site, so that updates read and rewrite only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tabletrend.operators.joins import filter_by_keys
from tabletrend.sources.store import TableStore, partition_value

BUCKETS_SETTING = "spark.tabletrend.siteBuckets"


class SiteTable:
    """The table at ``path``, bucketed by a hash of ``site``.

    The bucket count is fixed at creation by ``spark.tabletrend.siteBuckets``, which defaults to two per core.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.store = TableStore(
            spark,
            path,
            StructType(list(self.schema)).add("bucket", "integer"),
            ["bucket"],
        )
        default_buckets = int(
            spark.conf.get(
                BUCKETS_SETTING, str(2 * spark.sparkContext.defaultParallelism)
            )
        )
        self._buckets = self._notes().get("buckets", default_buckets)

    def _notes(self) -> dict:
        metadata = self.store.progress()
        return metadata if isinstance(metadata, dict) else {}

    def _bucket(self) -> Column:
        return pmod(xxhash64("site"), lit(self._buckets)).cast("int")

    def _parts_for(self, df: DataFrame) -> list[str]:
        """Return the parts that may contain the sites in ``df``. Unbucketed parts may contain any site."""
        buckets = {
            str(bucket) for (bucket,) in df.select(self._bucket()).distinct().collect()
        }
        return [
            part
            for part in self.store.parts()
            if "/" not in part or partition_value(part, "bucket") in buckets
        ]

    def _parts_to_merge(
        self, parts: Sequence[str], updates: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Return the parts whose bucket has rows matching ``updates`` on ``keys``, plus small parts to compact."""
        existing_keys, incoming_keys = (
            df.select(*keys).distinct() for df in (self.store.read(parts), updates)
        )
        small_parts = self.store.small_parts(
            [part for part in parts if "/" in part], ["bucket"]
        )
        return sorted(
            {
                *self._parts_for(incoming_keys.join(existing_keys, list(keys), "semi")),
                *small_parts,
            }
        )

    def exists(self) -> bool:
        return self.store.exists()

    def progress(self) -> Any:
        """Return the progress marker from the last update, which records the input processed so far."""
        return self._notes().get("input")

    def read(self, sites: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those for the sites in ``sites``, pruning the other buckets."""
        if sites is None:
            return self.store.read().drop("bucket")
        rows = self.store.read(self._parts_for(sites)).drop("bucket")
        return filter_by_keys(rows, sites.select("site").distinct(), ["site"], "semi")

    def update(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Any = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Overwrite the buckets of the sites in ``updates`` with ``merge_fn(existing_rows, updates)``, in one commit.

        Pass join ``keys``, which must include ``site``, if ``merge_fn`` changes only rows that match ``updates`` on
        them. Buckets with no matching rows then get a new part appended instead of being rewritten.
        """
        stale_parts = self._parts_for(updates) if self.exists() else []
        if stale_parts and keys:
            stale_parts = self._parts_to_merge(stale_parts, updates, keys)
        merged = merge_fn(
            self.store.read(stale_parts).drop("bucket"), updates
        ).withColumn("bucket", self._bucket())
        staged_parts = self.store.stage(merged.hint("rebalance", "bucket"))
        self.store.commit(
            staged_parts,
            removed=stale_parts,
            progress={"buckets": self._buckets, "input": progress},
        )
        self.store.discard_own_history()
