"""Column helpers for snapshots and wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def column_named(name: str) -> Column:
    """Return a column by its exact name, escaping the dots and backticks that sheet headers may contain."""
    return col("`" + name.replace("`", "``") + "`")


def with_constant(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add or replace a column with a literal value."""
    return df.withColumn(name, lit(value))


def label_snapshot(df: DataFrame, value: str, label: str) -> DataFrame:
    """Rename the ``value`` column to the snapshot's label so it can be merged into a wide table."""
    return df.withColumnRenamed(value, label)


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add any missing columns with their default values."""
    return df.withColumns(
        {name: lit(value) for name, value in defaults.items() if name not in df.columns}
    )


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that don't exist."""
    return df.drop(*names)


def move_labels_first(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Move the ``labels`` columns to the front, preserving the order of the others."""
    other_columns = [name for name in df.columns if name not in labels]
    return df.select(*map(column_named, [*labels, *other_columns]))
