"""Column expressions for strings and arrays of table cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

# All Unicode whitespace; the highest is U+3000, the ideographic space. Spark's trim only removes U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def blank_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_text(value: Column | str) -> Column:
    """Cast a value to string and strip whitespace; null becomes ``''``."""
    return strip_text(blank_if_null(as_column(value).cast("string")))


def clean_texts(texts: Column | str) -> Column:
    """Apply :func:`clean_text` to every element of an array."""
    return transform(texts, clean_text)


def composite_key(parts: Sequence[Column | str], separator: str = "_") -> Column:
    """Concatenate cleaned parts into one key. Separators are not escaped, so use the parts as join keys instead."""
    return concat_ws(separator, *map(clean_text, parts))


def qualified_label(major: Column | str, subject: Column | str) -> Column:
    """Build a label from a major followed by its practical exam subject."""
    return concat(major, lit(" (실기: "), subject, lit(")"))


def first_keyword(text: Column | str, keywords: Column | Sequence[str]) -> Column:
    """Return the first keyword that is a case-sensitive literal substring of ``text``, or null if none is.

    Null and empty keywords never match.
    """
    if not isinstance(keywords, Column):
        keywords = array(*map(lit, keywords)).cast("array<string>")
    return get(
        F.filter(
            keywords,
            lambda keyword: (keyword != "") & as_column(text).contains(keyword),
        ),
        0,
    )


def contains_any(text: Column | str, keywords: Column | Sequence[str]) -> Column:
    """Check whether ``text`` contains any of the keywords. The result is never null."""
    return first_keyword(text, keywords).isNotNull()


def cell_at(
    cells: Column | str, index: Column | int, default: str | None = ""
) -> Column:
    """Return the cell at a zero-based ``index`` (negative counts from the end), or ``default`` if missing or null."""
    index = lit(index)
    return coalesce(
        get(cells, when(index < 0, size(cells) + index).otherwise(index)), lit(default)
    )


def row_fingerprint(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*columns, *map(isnull, columns))
