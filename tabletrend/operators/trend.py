"""Trend tables: one row per unit, in page order, with a value per snapshot.

Snapshots differ between sites, so they can't be the columns of one DataFrame. A *trend row* stores its
values in ``cells``, an array of (snapshot, ratio) in time order. Readings are downsampled to one per minute
before they are collected, so array length is bounded by the sheet's column count, however often a page was captured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    get,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tabletrend.operators.joins import join_summary
from tabletrend.operators.ranking import with_ranks
from tabletrend.operators.readings import earliest_value
from tabletrend.operators.skew import SkewedSites, find_skewed_sites
from tabletrend.schemas import LABELS, UNIT
from tabletrend.session import materialize


def with_position(
    units: DataFrame, keys: Sequence[str], skewed_sites: SkewedSites
) -> DataFrame:
    """Add each unit's 0-based ``position`` within its site by ``newest_row_order``, with nulls last in key order."""
    sort_columns = [
        asc_nulls_last("newest_row_order"),
        *[key for key in keys if key != "site"],
    ]
    return with_ranks(units, ["site"], skewed_sites, position=sort_columns).withColumn(
        "position", col("position") - 1
    )


def _last_seen() -> Column:
    """Return an aggregate of a unit's latest capture time and its lowest ``row_order`` in that capture, negated."""
    return F.max(struct("captured_at", (-col("row_order")).alias("height")))


def _with_page_position(
    units: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    units = materialize(units)
    skewed_sites = find_skewed_sites(units, weight)
    latest_capture_at = F.max("sighting.captured_at")
    if skewed_sites:
        units = join_summary(
            units,
            units.groupBy("site").agg(latest_capture_at.alias("newest_at")),
            ["site"],
        )
    else:
        units = units.withColumn(
            "newest_at", latest_capture_at.over(Window.partitionBy("site"))
        )
    row_order = when(
        col("sighting.captured_at") == col("newest_at"), -col("sighting.height")
    )
    return with_position(
        units.withColumn("newest_row_order", row_order).drop("sighting", "newest_at"),
        keys,
        skewed_sites,
    )


def order_rows(history: DataFrame, keys: Sequence[str] = UNIT) -> DataFrame:
    """Return each unit's ``position`` in its site's latest capture, with units missing from that capture last."""
    # max() over a struct needs a sort aggregate, so first reduce the data with a hash aggregate on plain timestamps.
    pre_aggregated = history.groupBy(*keys, "row_order").agg(
        F.max("captured_at").alias("captured_at")
    )
    return _with_page_position(
        pre_aggregated.groupBy(*keys).agg(_last_seen().alias("sighting")), keys
    )


def build_trend_rows(
    history: DataFrame, keys: Sequence[str] = UNIT, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`order_rows` plus ``cells``: the earliest non-null ratio of each minute in which the unit appears.

    The ``detail_columns`` are taken from the same reading and added to the cell.
    """
    first_reading = earliest_value(
        struct("ratio", *detail_columns), where=col("ratio").isNotNull()
    )
    # Few readings share a minute, so pre-aggregating would only shuffle the history twice, with poor locality.
    # Labels make up most of a reading and compress far better when equal values are adjacent, even across sites.
    by_unit = history.sortWithinPartitions(
        *[key for key in keys if key != "site"], "site"
    ).repartition(*keys)
    per_minute = by_unit.groupBy(*keys, "snapshot").agg(
        first_reading.alias("first"), _last_seen().alias("sighting")
    )
    units = per_minute.groupBy(*keys).agg(
        sort_array(collect_list(struct("snapshot", "first.*"))).alias("cells"),
        F.max("sighting").alias("sighting"),
        count("*").alias("minutes"),
    )
    return _with_page_position(units, keys, weight=col("minutes")).drop("minutes")


def build_trend_report(history: DataFrame) -> DataFrame:
    """Return trend rows with their site's ``snapshots``, oldest first, and the ``snapshot_count``.

    Only ``cells`` with a non-null ratio are kept, each with ``column``, its 0-based index in ``snapshots``. The history
    is scanned once; the snapshot labels are derived from the aggregated trend rows.
    """
    trend_rows = build_trend_rows(history)
    site_snapshots = trend_rows.select(
        "site", explode("cells.snapshot").alias("snapshot")
    ).distinct()
    headers = site_snapshots.groupBy("site").agg(
        sort_array(collect_list("snapshot")).alias("snapshots"),
        count("*").alias("snapshot_count"),
    )
    non_null_cells = F.filter(
        _cells_with_column_index(), lambda cell: cell["ratio"].isNotNull()
    ).alias("cells")
    return join_summary(trend_rows, headers, ["site"]).select(
        "site", "position", *LABELS, *headers.columns[1:], non_null_cells
    )


def _cells_with_column_index() -> Column:
    """Return a row's ``cells``, each with a ``column`` field holding its index in ``snapshots``.

    Both arrays are sorted, so a cell's column exceeds its index by at most the number of snapshots missing from the row.
    A binary search over just that range is skipped for complete rows and is cheap for sparse rows of a wide sheet.
    """
    missing_count = (size("snapshots") - size("cells")).cast("bigint")
    bit_positions = sequence(length(F.bin(missing_count)) - 1, lit(0))

    def add_column_index(cell: Column, index: Column) -> Column:
        def search_step(column: Column, bit: Column) -> Column:
            candidate = column + call_function("shiftleft", lit(1), bit)
            return when(
                get("snapshots", candidate) <= cell["snapshot"], candidate
            ).otherwise(column)

        is_aligned = get("snapshots", index) == cell["snapshot"]
        return cell.withField(
            "column",
            when(is_aligned, index).otherwise(
                aggregate(bit_positions, index, search_step)
            ),
        )

    return transform("cells", add_column_index)


def concat_ratios(separator: str = "|") -> Column:
    """Format a :func:`build_trend_report` row as a delimited string: one ratio per snapshot, empty where missing.

    Each gap is written with a single ``repeat``, so the cost of a sparse row depends on its values, not the sheet width.
    """
    column_indices = col("cells.column")
    gaps = zip_with(
        array_prepend(column_indices, 0),
        array_append(column_indices, col("snapshot_count").cast("int") - 1),
        lambda previous, current: repeat(lit(separator), current - previous),
    )
    return concat_ws(
        "", zip_with(gaps, "cells.ratio", lambda gap, ratio: concat_ws("", gap, ratio))
    )


def pivot_site_report(report: DataFrame, site: str) -> DataFrame:
    """Pivot one site's :func:`build_trend_report` rows to wide format: label columns, then a column per snapshot."""
    site_df = report.filter(col("site") == site)
    header = site_df.agg(
        first("snapshots").alias("snapshots"),
        *[count(name).alias(name) for name in LABELS],
    ).first()
    label_columns = [name for name in LABELS if header[name] or name == "major"]
    snapshot_map = map_from_arrays("snapshots", "snapshots")
    ratio_map = map_from_arrays("cells.snapshot", "cells.ratio")
    aligned_ratios = sort_array(
        map_entries(map_zip_with(snapshot_map, ratio_map, lambda _, __, ratio: ratio))
    )["value"]
    snapshot_columns = [
        col("ratios")[index].alias(label)
        for index, label in enumerate(header["snapshots"] or [])
    ]
    return (
        site_df.withColumn("ratios", aligned_ratios)
        .orderBy("position")
        .select(*label_columns, *snapshot_columns)
    )
