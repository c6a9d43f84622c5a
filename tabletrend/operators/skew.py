"""Detect and handle data skew from sites too large for a single window partition.

A window sorts each partition in one task. That is the fastest plan for nearly all sites, but one
site may hold a third of a table. Operators that order rows per site or per unit therefore split their
input in two, and route skewed sites through a plan that subdivides each partition. Both plans return
the same rows; the choice only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabletrend.schemas import UNIT
from tabletrend.session import materialize

SKEW_THRESHOLD_SETTING = "spark.tabletrend.busySiteRows"
_DEFAULT_SKEW_THRESHOLD = "1000000"

Transform = Callable[[DataFrame], DataFrame]
# A DataFrame with one row per skewed ``site``, or None if no site is skewed.
SkewedSites = DataFrame | None


def find_skewed_sites(df: DataFrame, weight: Column | int = 1) -> SkewedSites:
    """Return the sites whose row count exceeds the skew threshold, or None if there are none.

    Each row counts as ``weight`` rows, to account for rows that hold arrays.
    """
    threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, _DEFAULT_SKEW_THRESHOLD)
    )
    row_counts = df.groupBy("site").agg(F.sum(lit(weight)).alias("rows"))
    skewed_sites = row_counts.filter(col("rows") > threshold).select("site")
    return None if skewed_sites.isEmpty() else materialize(skewed_sites)


def apply_by_skew(
    df: DataFrame,
    skewed_sites: SkewedSites,
    default_fn: Transform,
    skewed_fn: Transform,
) -> DataFrame:
    """Apply ``skewed_fn`` to the rows of ``skewed_sites`` and ``default_fn`` to the rest, and union the results."""
    if skewed_sites is None:
        return default_fn(df)
    unskewed_df, skewed_df = (
        df.join(skewed_sites, "site", how).select(df.columns)
        for how in ("anti", "semi")
    )
    return default_fn(unskewed_df).unionByName(skewed_fn(skewed_df))


def apply_per_unit(
    readings: DataFrame, skewed_sites: SkewedSites, transform: Transform
) -> DataFrame:
    """Repartition to co-locate each unit's readings, then apply ``transform``, whose groups must not span units.

    By default Spark runs a partial aggregation in the scan stage, holding up to a row group of any size in a sort or a
    hash table. Post-shuffle tasks have a bounded size. Rows are partitioned by site, which compresses best, except
    those of ``skewed_sites``, which are partitioned by unit.
    """
    return apply_by_skew(
        readings,
        skewed_sites,
        lambda df: transform(df.repartition("site")),
        lambda df: transform(df.repartition(*UNIT)),
    )
