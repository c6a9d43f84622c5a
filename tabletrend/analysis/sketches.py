"""Approximate aggregates over the full history, using fixed-size sketches that support map-side merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tabletrend.functions.clock import utc_date
from tabletrend.functions.text import row_fingerprint
from tabletrend.operators.readings import deduplicate_readings, with_numeric_measures
from tabletrend.schemas import UNIT

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Log2 of the HyperLogLog register count; 14 gives a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_ratio_quantiles(history: DataFrame) -> DataFrame:
    """Return the count and approximate ratio quantiles of the readings that have a ratio, per UTC day."""
    percentiles = percentile_approx(
        "ratio_value", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    # The total row count comes from Parquet metadata. Counting only rows with a ratio would need another scan.
    return (
        deduplicate_readings(
            with_numeric_measures(history, "ratio_value"),
            "ratio_value",
            expected_rows=history.count(),
        )
        .groupBy(utc_date("captured_at").alias("capture_date"))
        .agg(
            count("*").alias("readings"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_units(history: DataFrame) -> DataFrame:
    """Return approximate distinct unit and major counts per UTC day, plus the cumulative distinct unit count."""
    daily_sketches = history.groupBy(utc_date("captured_at").alias("capture_date")).agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg(row_fingerprint(*UNIT), _HLL_PRECISION).alias("unit_sketch"),
        hll_sketch_agg(row_fingerprint("major"), _HLL_PRECISION).alias("major_sketch"),
    )
    # An unpartitioned window is safe here: there is only one small row per calendar day.
    cumulative_sketch = hll_union_agg("unit_sketch").over(
        Window.orderBy("capture_date")
    )
    return daily_sketches.select(
        "capture_date",
        "stored_rows",
        hll_sketch_estimate("unit_sketch").alias("units"),
        hll_sketch_estimate("major_sketch").alias("majors"),
        hll_sketch_estimate(cumulative_sketch).alias("units_so_far"),
    )
