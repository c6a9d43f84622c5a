"""Run NumPy code over a DataFrame in size-bounded chunks, and pack small records for efficient shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabletrend.llm.arrays import runs, slice_by_weight

# Takes a batch of rows and returns the output columns in schema order.
BatchFunction = Callable[..., Sequence]

# Per-row overhead added to the text size, so that chunks of short texts are bounded too.
ROW_BYTES = 256


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _pieces(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, chunk_bytes
    )


def _copy_function_name(func: BatchFunction, wrapper: Callable) -> Callable:
    """Name ``wrapper`` after ``func`` so that query plans show the wrapped function."""
    wrapper.__name__ = getattr(func, "func", func).__name__.lstrip("_")
    return wrapper


def columns_to_numpy(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def map_text_batches(
    df: DataFrame, func: BatchFunction, schema: str, chunk_bytes: int = 1 << 20
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``chunk_bytes`` of ``text`` in total, or to a single longer text."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(batches):
        for batch in batches:
            for chunk in _pieces(batch["text"], chunk_bytes):
                yield _to_record_batch(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(_copy_function_name(func, apply), schema)


def apply_text_udf(
    func: BatchFunction, schema: str, text: Column, chunk_bytes: int
) -> Column:
    """Build a struct column with ``func``, which takes a list of byte strings and returns one row for each."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(texts):
        batches = [
            _to_record_batch(func(texts[chunk].to_pylist()), arrow_schema)
            for chunk in _pieces(texts, chunk_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    # Spark pushes down filters on a deterministic UDF's result, which would evaluate the UDF twice per row.
    return arrow_udf(
        _copy_function_name(func, apply), StructType.fromDDL(schema)
    ).asNondeterministic()(text)


def map_each_group(
    df: DataFrame, key: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that a group fits in one task."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(rows):
        return pa.Table.from_batches([_to_record_batch(func(rows), arrow_schema)])

    return df.groupBy(key).applyInArrow(_copy_function_name(func, apply), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: BatchFunction,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each group that has rows on both sides."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(left_rows, right_rows):
        if not left_rows.num_rows or not right_rows.num_rows:
            return arrow_schema.empty_table()
        return pa.Table.from_batches(
            [_to_record_batch(func(left_rows, right_rows), arrow_schema)]
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(_copy_function_name(func, apply), schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending_batches, batch])
        if last_group_start := int(
            runs(*columns_to_numpy(rows, *keys))[0].max(initial=0)
        ):
            yield rows[:last_group_start]
        pending_batches = rows[last_group_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def map_sorted_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Repartition and sort by numeric ``keys``, then apply ``func`` to batches of small groups, never splitting one."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(batches):
        return (
            _to_record_batch(func(rows), arrow_schema)
            for rows in _iter_complete_groups(batches, keys)
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_copy_function_name(func, apply), schema)
    )


class Packing:
    """Pack fixed-width records into one row per bucket for a shuffle, storing each field's values contiguously.

    With one row per record, row overhead would be several times the record size and dominate processing time.
    """

    def __init__(self, **fields: object):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(
            ["bucket bigint", *(f"{name} binary" for name in fields)]
        )

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> list:
        # Downcast the bucket ids, because NumPy uses radix sort for narrow integer types.
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts, _ = runs(buckets[order])
        packed = [buckets[order[starts]].astype(np.int64)]
        for dtype, column in zip(self._fields.values(), columns, strict=True):
            offsets = np.append(starts, len(order)) * dtype.itemsize
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(column[order].astype(dtype.base, copy=False).ravel()),
            ]
            packed.append(
                pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            )
        return packed

    def unpack(self, rows: pa.Table) -> list[np.ndarray]:
        return [
            np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
            for name, dtype in self._fields.items()
        ]
