"""Date and time expressions that are independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    split,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from tabletrend.functions.text import as_column

# Durations in microseconds, the precision of a Spark timestamp.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# IANA zone names that the JVM doesn't list, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def zone_or_utc(zone: Column | str) -> Column:
    """Resolve an IANA zone name to a time zone that Spark supports, falling back to UTC for any other value."""
    zone = as_column(zone)
    java = SparkSession.active()._jvm.java
    jvm_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_names = ",".join(
        sorted(name for name in jvm_zone_ids if not name.startswith("SystemV/"))
    )
    resolved_zone = when(array_contains(split(lit(zone_names), ","), zone), zone)
    for name, zone_id in _ZONE_ALIASES.items():
        resolved_zone = resolved_zone.when(zone == name, zone_id)
    return resolved_zone.otherwise("UTC")


def format_local_minute(timestamp: Column | str, zone: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in ``zone``, which is a column or a zone name."""
    # date_format would apply the session time zone; TIMESTAMP_NTZ casts to string without conversion.
    minutes = period_index(from_utc_timestamp(timestamp, zone), MICROS_PER_MINUTE)
    wall_clock = timestamp_add(
        "MINUTE", minutes, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return substring_index(wall_clock.cast("string"), ":", 2)
