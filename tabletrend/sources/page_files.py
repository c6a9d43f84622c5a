"""Load saved page files as captures, parsing site and timestamp from the path and decoding the content."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    substr,
    substring,
    try_make_timestamp,
    try_validate_utf8,
    when,
)

from tabletrend.batches import map_values
from tabletrend.files import Folder
from tabletrend.sources.listing import list_files, with_content

_PATH_PATTERN = r"\Apages/([^/]+)/(?!0000)([0-9]{8}T(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9])Z\.html\z"
# (position, length) of the year, month, day, hour, minute and second in a file name's timestamp.
_TIMESTAMP_SLICES = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
# Pages that declare EUC-KR are actually encoded in its superset, code page 949.
_KOREAN_CHARSETS = ("euc-kr", "cp949")


def read_page_files(
    spark: SparkSession, pages_dir: str, charset: str | None = None
) -> DataFrame:
    """Read a directory of ``<site>/<time>.html`` files into the ``page_files`` schema, with one ``charset`` for all."""
    if not Folder(spark, pages_dir).exists():
        raise FileNotFoundError(f"The folder {pages_dir} is missing.")
    return with_content(list_files(spark, pages_dir, recursive=True), pages_dir).select(
        concat(lit("pages/"), "file_name").alias("path"),
        "modified_at",
        lit(charset).cast("string").alias("charset"),
        "content",
    )


def _from_code_page_949(content: bytes | None) -> str | None:
    try:
        return None if content is None else content.decode("cp949")
    except UnicodeDecodeError:
        return None


def read_captures(page_files: DataFrame) -> DataFrame:
    """Decode each file into a capture with its ``path`` and a ``status``.

    The status is ``ok`` or the first validation failure: ``bad_path``, ``empty``, ``bad_charset`` or
    ``undecodable``. A byte order mark overrides the declared charset. Encodings are never guessed and
    invalid bytes are never replaced. Only pages in legacy Korean encodings are sent to Python for decoding.
    """
    timestamp_str = nullif(regexp_extract("path", _PATH_PATTERN, 2), lit(""))
    timestamp_fields = [
        substring("stamp", *field_slice).cast("int")
        for field_slice in _TIMESTAMP_SLICES
    ]
    has_bom = substring("content", 1, len(codecs.BOM_UTF8)) == lit(codecs.BOM_UTF8)
    files = page_files.withColumn("stamp", timestamp_str).select(
        "path",
        "modified_at",
        try_make_timestamp(*timestamp_fields, lit("UTC")).alias("captured_at"),
        (coalesce(length("content"), lit(0)) == 0).alias("is_empty"),
        when(has_bom | col("charset").isNull(), "utf-8")
        .otherwise(lower("charset"))
        .alias("encoding"),
        when(has_bom, substr("content", lit(len(codecs.BOM_UTF8) + 1)))
        .otherwise(col("content"))
        .alias("body"),
    )
    is_korean = col("encoding").isin(*_KOREAN_CHARSETS)
    validation_error = (
        when(col("captured_at").isNull(), "bad_path")
        .when(col("is_empty"), "empty")
        .when(~is_korean & (col("encoding") != "utf-8"), "bad_charset")
    )
    valid_body = when(col("problem").isNull(), col("body"))
    html = coalesce(
        map_values(_from_code_page_949, "string", when(is_korean, valid_body)),
        try_validate_utf8(when(~is_korean, valid_body).cast("string")),
    )
    return (
        files.withColumn("problem", validation_error)
        .withColumn("html", html)
        .select(
            "path",
            when(
                col("captured_at").isNotNull(), regexp_extract("path", _PATH_PATTERN, 1)
            ).alias("site"),
            "captured_at",
            col("modified_at").alias("received_at"),
            coalesce(
                "problem", when(col("html").isNull(), "undecodable"), lit("ok")
            ).alias("status"),
            "html",
        )
    )
