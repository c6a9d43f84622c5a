"""Partition records into shards of nearly equal size using a fixed set of virtual slots.

Records are hashed to slots by text, and a small, versioned map assigns each slot to a shard. Rebalancing or changing
the shard count updates the map. The only records that move are those in reassigned slots and the duplicates of a
text that has become too skewed for a single slot.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, when, xxhash64

from tabletrend.files import Folder
from tabletrend.llm.frames import encode_utf8


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 text length (zero for null) plus one for the record terminator."""
    return length(encode_utf8()).cast("bigint") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``owners`` holds the shard ID of each slot.

    Identical texts share a slot unless their hash is in ``scattered``. These skewed texts would fill half a shard or
    more, so their records are hashed by ``doc_id`` instead, in this and all later versions.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self) -> Column:
        text_hash = xxhash64(encode_utf8())
        key = when(
            text_hash.isin(self.scattered), xxhash64(col("doc_id").cast("bigint"))
        ).otherwise(text_hash)
        return pmod(key, lit(len(self.owners))).cast("int")

    def owner(self, slot: Column) -> Column:
        return expr(f"array({','.join(map(str, self.owners))})")[slot]

    def slot_bytes(self, docs: DataFrame) -> np.ndarray:
        sizes = np.zeros(len(self.owners), np.int64)
        for slot, size in (
            docs.select("doc_id", "text")
            .groupBy(self.slot())
            .agg(F.sum(record_size()))
            .collect()
        ):
            sizes[slot] = size
        return sizes

    def rebalanced(
        self, slot_sizes: np.ndarray, shards: int, tolerance: float
    ) -> SlotMap:
        """Return the next version, reassigning slots until shard sizes differ by at most ``tolerance`` of their mean.

        Each step greedily moves the slot that reduces the imbalance most to the smallest shard. Stops early if no
        move improves the balance.
        """
        owners = np.array(self.owners)
        owners = np.where(owners < shards, owners, np.arange(len(owners)) % shards)
        while True:
            shard_sizes = np.bincount(owners, slot_sizes, shards)
            gains = slot_sizes * (shard_sizes[owners] - shard_sizes.min() - slot_sizes)
            if (
                np.ptp(shard_sizes) <= tolerance * shard_sizes.mean()
                or gains.max() <= 0
            ):
                return replace(
                    self,
                    version=self.version + 1,
                    shards=shards,
                    owners=owners.tolist(),
                )
            owners[gains.argmax()] = shard_sizes.argmin()


class SlotMapStore:
    """An append-only store of immutable slot map versions, each a small JSON file in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.list()
            if name.endswith(".json")
        ]

    def read(self, version: int) -> SlotMap:
        return SlotMap(**json.loads(self._folder.read_text(f"{version:08d}.json")))

    def balance(
        self, docs: DataFrame, shards: int, slots: int = 4096, tolerance: float = 0.005
    ) -> SlotMap:
        """Return the latest map, first saving a rebalanced version if needed to spread ``docs`` evenly over ``shards``.

        The first version fixes the number of ``slots``. Allow at least 100 per shard at the largest expected count.
        """
        versions = self.versions()
        # With no stored version, start from one shard per slot.
        current = (
            self.read(versions[-1])
            if versions
            else SlotMap(0, slots, list(range(slots)), [])
        )
        if not 0 < shards <= len(current.owners):
            raise ValueError(
                f"shards must be between 1 and the number of slots, {len(current.owners)}."
            )
        candidate = replace(
            current,
            scattered=sorted(
                {*current.scattered, *_find_skewed_text_hashes(docs, shards)}
            ),
        )
        updated = candidate.rebalanced(candidate.slot_bytes(docs), shards, tolerance)
        if versions and replace(updated, version=current.version) == current:
            return current
        self._folder.create_text(
            f"{updated.version:08d}.json", json.dumps(asdict(updated))
        )
        return updated


def _find_skewed_text_hashes(docs: DataFrame, shards: int) -> list[int]:
    """Return the hashes of texts whose duplicates would fill half a shard or more."""
    text_sizes = docs.select(
        xxhash64(encode_utf8()).alias("content"), record_size().alias("size")
    )
    total_bytes = text_sizes.agg(F.sum("size")).first()[0] or 0
    # Safe to collect: at most 2 * shards texts can reach this threshold.
    skewed = (
        text_sizes.groupBy("content")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") >= total_bytes / (2 * shards))
    )
    return [row["content"] for row in skewed.collect()]


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or overwrite the ``virtual_slot``, ``shard`` and ``map_version`` columns, without a shuffle.

    All rows are kept, including duplicates and rows with a null ID. Null text is treated as empty.
    """
    with_slots = docs.withColumn("virtual_slot", slot_map.slot())
    return with_slots.withColumns(
        {
            "shard": slot_map.owner(col("virtual_slot")),
            "map_version": lit(slot_map.version),
        }
    )


def find_moved_records(docs: DataFrame, old: SlotMap, new: SlotMap) -> DataFrame:
    """Return the records whose shard differs between two map versions, with their assignment under ``new``."""
    return assign_shards(docs, new).filter(col("shard") != old.owner(old.slot()))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Multiple tasks can write to each shard."""
    assign_shards(docs, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
