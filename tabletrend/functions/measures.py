"""Parse counts and ratios from strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, substring_index, when

from tabletrend.functions.text import as_column

# Korean labels for a table's total and grand total rows.
TOTAL_LABEL = "합계"
GRAND_TOTAL_LABEL = "총계"

_COUNT_PATTERN = r"\A,*+(?:[0-9],*+){1,9}\z"
_RATIO_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,6})?(?: *: *1)?\z"


def is_count(text: Column | str) -> Column:
    """Check whether a string consists of one to nine digits, ignoring commas."""
    text = as_column(text)
    # A cheap first-byte comparison rejects words before the regex runs.
    return (text < ":") & text.rlike(_COUNT_PATTERN)


def is_ratio(text: Column | str) -> Column:
    """Check whether a string is formatted like ``3.50 : 1``, ``3.50:1`` or ``3.50``."""
    return as_column(text).rlike(_RATIO_PATTERN)


def count_value(text: Column | str, checked: bool = False) -> Column:
    """Parse a count as a long. Set ``checked`` after filtering with :func:`is_count` to skip revalidation."""
    number = replace(text, lit(","), lit("")).try_cast("bigint")
    return number if checked else when(is_count(text), number)


def ratio_value(
    text: Column | str, checked: bool = False, data_type: str = "double"
) -> Column:
    """Parse a ratio as ``data_type``; ``decimal(15,6)`` is lossless. See :func:`count_value` for ``checked``."""
    number = substring_index(text, ":", 1).try_cast(data_type)
    return number if checked else when(is_ratio(text), number)


def is_total(major: Column | str = "major") -> Column:
    """Check whether a record is a total row.

    A total row whose label is a header cell has one fewer data cell, which shifts a count into the major column.
    """
    return coalesce(
        as_column(major).isin(TOTAL_LABEL, GRAND_TOTAL_LABEL) | is_count(major),
        lit(False),
    )
