"""Normalize names for matching. Spark has no built-in Unicode normalization, so these run as Python UDFs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column

from tabletrend.batches import map_values


def _normalize_name(name: str) -> str:
    return unicodedata.normalize("NFKC", name).lower()


def _without_spaces(name: str | None) -> str | None:
    return name and "".join(_normalize_name(name).split())


def _letters_and_digits(name: str | None) -> str | None:
    return name and "".join(
        char for char in _normalize_name(name) if char.isalpha() or char.isdecimal()
    )


def compact_name(name: Column | str) -> Column:
    """Normalize a name to lowercase NFKC and remove all whitespace."""
    return map_values(_without_spaces, "string", name)


def alphanumeric_name(name: Column | str) -> Column:
    """Normalize a name to lowercase NFKC and keep only letters and decimal digits."""
    return map_values(_letters_and_digits, "string", name)
