"""Read the jobs' input tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabletrend import schemas
from tabletrend.files import Folder
from tabletrend.session import apply_defaults, tune_partition_sizes
from tabletrend.sources.history import History
from tabletrend.sources.store import TableStore

TABLE_SCHEMAS = {
    "sites": schemas.SITES_SCHEMA,
    "layout_rules": schemas.LAYOUT_RULES_SCHEMA,
    "captures": schemas.CAPTURES_SCHEMA,
    "trial_captures": schemas.CAPTURES_SCHEMA,
    "page_files": schemas.PAGE_FILES_SCHEMA,
    "page_rows": schemas.PAGE_ROWS_SCHEMA,
    "ratio_history": schemas.RATIO_HISTORY_SCHEMA,
    "workbooks": schemas.WORKBOOKS_SCHEMA,
    "past_boards": schemas.PAST_BOARDS_SCHEMA,
    # This table has one column per snapshot, so its schema is inferred from the files.
    "wide_board": None,
}
# Maps input table names to the names under which upstream jobs store them.
STORED_TABLE_NAMES = {"captures": "captures", "ratio_history": "history"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table listed in :data:`TABLE_SCHEMAS`, or return None if it is not in ``data_dir``.

    Tries ``<name>.parquet``, then ``<name>.json``, an array of objects used for manually maintained settings.
    Captures and history fall back to the output of earlier jobs in the same directory, so jobs can be chained.
    """
    apply_defaults(spark)
    folder = Folder(spark, data_dir)
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema) if schema else spark.read
    if folder.exists(f"{name}.parquet"):
        tune_partition_sizes(spark, folder.size(f"{name}.parquet"))
        return reader.parquet(table_path(data_dir, name))
    if folder.exists(f"{name}.json"):
        return reader.json(f"{folder.uri}/{name}.json", multiLine=True, mode="FAILFAST")
    if name in STORED_TABLE_NAMES and folder.exists(STORED_TABLE_NAMES[name]):
        tune_partition_sizes(spark, folder.size(STORED_TABLE_NAMES[name]))
        return read_stored_table(spark, data_dir, name)
    return None


def read_stored_table(
    spark: SparkSession, data_dir: str, name: str, parts: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, or only the given ``parts``, from the output of an earlier job."""
    path = f"{data_dir}/{STORED_TABLE_NAMES[name]}"
    if name == "captures":
        stored_df = (
            TableStore(spark, path).read(parts).filter(col("outcome") == "accepted")
        )
    else:
        stored_df = History(spark, path).read_parts(parts)
    return stored_df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`read_optional_table`, raising ``FileNotFoundError`` if it is missing."""
    if (table := read_optional_table(spark, data_dir, name)) is None:
        raise FileNotFoundError(f"The table {table_path(data_dir, name)} is missing.")
    return table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several required tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_all_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of ``captures`` and, if present, ``trial_captures`` (pages from unconfigured sites)."""
    captures = read_table(spark, data_dir, "captures")
    trial_captures = read_optional_table(spark, data_dir, "trial_captures")
    return captures if trial_captures is None else captures.unionByName(trial_captures)
