"""Convert between Arrow batches and Python rows inside a task, in small chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_ROWS = 256


def _to_python_values(array: pa.Array) -> list:
    if pa.types.is_list(array.type) and array.type.value_type == pa.string():
        # 10x faster than to_pylist, which first creates an Arrow scalar for each string.
        return [
            strings if strings is None else strings.tolist()
            for strings in array.to_numpy(zero_copy_only=False)
        ]
    return array.to_pylist()


def _iter_python_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _CHUNK_ROWS):
        yield from zip(
            *(_to_python_values(column.slice(start, _CHUNK_ROWS)) for column in columns)
        )


def _iter_arrow_chunks(values: Iterable, data_type: pa.DataType) -> Iterator[pa.Array]:
    values = iter(values)
    while chunk := list(islice(values, _CHUNK_ROWS)):
        yield pa.array(chunk, data_type)


def map_values(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to each row's ``columns`` as an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays):
        results = (func(*values) for values in _iter_python_rows(arrays))
        return pa.chunked_array(
            _iter_arrow_chunks(results, arrow_type), arrow_type
        ).combine_chunks()

    apply.__name__ = func.__name__
    # Mark the UDF nondeterministic, or Spark pushes down filters on its result and evaluates it twice per row.
    return arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through the generator ``func``."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in _iter_python_rows(batch.columns)
        )
        return map(
            pa.RecordBatch.from_struct_array, _iter_arrow_chunks(results, arrow_type)
        )

    return df.mapInArrow(apply, spark_type)
