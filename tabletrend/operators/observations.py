"""Extract timestamped, keyed records from captured pages, for all sites and layouts in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    when,
    xxhash64,
)

from tabletrend.functions.clock import format_local_minute, zone_or_utc
from tabletrend.operators.decode import (
    decode_page_rows,
    decode_site_rows,
    is_record_row,
    uses_headed_layout,
    uses_layout,
)
from tabletrend.operators.extract import (
    has_section,
    extract_page_rows,
    require_section_rows,
    extract_rows_and_grids,
    parse_page_rows,
    explode_grid_slots,
)
from tabletrend.operators.layouts import BUILT_IN_LAYOUTS, Layout
from tabletrend.operators.readings import select_capture_per_site
from tabletrend.operators.rows import with_occurrence
from tabletrend.schemas import CAPTURE_KEY, OBSERVATION_COLUMNS
from tabletrend.session import materialize, ensure_parallelism

# Number of 64-bit words in the bitmap that flags duplicate captures. This caps the broadcast size.
_DUPLICATE_BITMAP_WORDS = 1 << 21


def _select_site_settings(sites: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return sites.filter(uses_layout(layouts)).select(
        "site",
        "layout",
        "keywords",
        "fixed_college",
        when(uses_headed_layout(layouts), col("heading")).alias("heading"),
        zone_or_utc("time_zone").alias("time_zone"),
    )


def with_snapshot(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``snapshot``, the minute of ``captured_at`` in the site's time zone, or in UTC if the zone is unknown."""
    joined_df = df.join(
        sites.select("site", zone_or_utc("time_zone").alias("_zone")), "site", "left"
    )
    return joined_df.withColumn(
        "snapshot", format_local_minute("captured_at", coalesce("_zone", lit("UTC")))
    ).drop("_zone")


def label_captures(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each capture's ``snapshot`` label and its sequence number within that site and snapshot."""
    labelled_df = with_snapshot(captures.select(*CAPTURE_KEY), sites).distinct()
    snapshot_window = Window.partitionBy("site", "snapshot").orderBy("captured_at")
    return labelled_df.withColumn("nth_in_minute", row_number().over(snapshot_window))


def _prepare_pages(
    captures: DataFrame, sites: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    pages_df = captures.select(*CAPTURE_KEY, "html").join(
        _select_site_settings(sites, layouts), "site"
    )
    return pages_df.withColumn(
        "snapshot", format_local_minute("captured_at", col("time_zone"))
    )


def decode_captures(
    captures: DataFrame,
    sites: DataFrame,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Decode the records of every capture whose site uses one of ``layouts``, keeping the source row columns.

    Requires one shuffle, on the capture key. A malformed page yields any rows that can be parsed. With
    ``strict``, the job fails if a page is missing the table under its configured heading.
    """
    return decode_site_rows(
        extract_page_rows(
            _prepare_pages(captures, sites, layouts), col("heading"), strict
        ),
        layouts,
    )


def decode_with_grids(
    captures: DataFrame, sites: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """Return the output of :func:`decode_captures` and the grid slots of the same pages, parsing each page once."""
    # Materializing to files loses the partitioning. Restore it, or every later step would shuffle the exploded slots.
    pages_df = materialize(
        extract_rows_and_grids(_prepare_pages(captures, sites, layouts))
    ).repartition(*CAPTURE_KEY)
    return decode_site_rows(
        pages_df.select("*", inline("rows")).drop("rows", "grid"), layouts
    ), explode_grid_slots(pages_df)


def extract_observations(
    captures: DataFrame,
    sites: DataFrame,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Return the output of :func:`decode_captures` as timestamped, keyed observations for the history table."""
    return with_occurrence(decode_captures(captures, sites, layouts, strict)).select(
        *OBSERVATION_COLUMNS
    )


def observations_from_page_rows(
    rows: DataFrame, sites: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Build observations like :func:`extract_observations`, for captures stored only as table rows."""
    records_df = with_occurrence(decode_page_rows(rows, sites, layouts))
    return with_snapshot(records_df, sites).select(*OBSERVATION_COLUMNS)


def extract_first_observations(
    captures: DataFrame, sites: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Return the observations from each site's earliest capture that contains records.

    This is almost always the first capture, so later captures are parsed only for sites whose first has no records.
    """
    first_capture_df = materialize(
        extract_observations(select_capture_per_site(captures, F.min), sites, layouts)
    )
    remaining_sites_df = sites.join(
        first_capture_df.select("site").distinct(), "site", "anti"
    )
    fallback_df = materialize(
        extract_observations(captures, remaining_sites_df, layouts)
    )
    return first_capture_df.unionByName(select_capture_per_site(fallback_df, F.min))


def count_deliveries(
    captures: DataFrame, bitmap_words: int = _DUPLICATE_BITMAP_WORDS
) -> DataFrame:
    """Deduplicate captures and add ``deliveries``, the number of times each one was received.

    Duplicates are detected from the keys alone and flagged in a bitmap, so only flagged pages are shuffled to
    deduplicate them. False positives from hash collisions are shuffled too, which does not affect the result.
    """
    key_hash = xxhash64(*CAPTURE_KEY)
    word_index = pmod(shiftright(key_hash, 6), lit(bitmap_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    duplicate_keys_df = captures.groupBy(*CAPTURE_KEY).count().filter(col("count") > 1)
    bitmap_df = materialize(
        duplicate_keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_flagged = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    unique_df, flagged_df = (
        captures.join(broadcast(bitmap_df), is_flagged, how) for how in ("anti", "semi")
    )
    first_values = [
        first(name).alias(name) for name in captures.columns if name not in CAPTURE_KEY
    ]
    deduplicated_df = flagged_df.groupBy(*CAPTURE_KEY).agg(
        count("*").alias("deliveries"), *first_values
    )
    return (
        ensure_parallelism(unique_df)
        .withColumn("deliveries", lit(1))
        .unionByName(deduplicated_df)
    )


def check_captures(
    captures: DataFrame,
    sites: DataFrame,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate and validate captures, adding ``deliveries`` and ``records`` counts and a ``status``.

    The status is ``ok`` or the first failed check: ``no_layout``, ``empty_page``, ``cut_off``,
    ``no_table``, ``no_section`` or ``no_records``.
    """
    pages_df = count_deliveries(captures).join(
        _select_site_settings(sites, layouts), "site", "left"
    )
    pages_df = pages_df.withColumn("rows", parse_page_rows())
    record_rows = F.filter(
        "rows",
        lambda row: is_record_row(
            layouts, row["cells"], row["section"], row["in_section"]
        ),
    )
    status = (
        when(col("layout").isNull(), "no_layout")
        .when(col("html").isNull() | (col("html") == ""), "empty_page")
        .when(~col("html").rlike("(?i)</html>"), "cut_off")
        .when(size("rows") == 0, "no_table")
        .when(uses_headed_layout(layouts) & ~has_section(), "no_section")
        .when(col("records") == 0, "no_records")
        .otherwise("ok")
    )
    counted_df = (require_section_rows(pages_df) if strict else pages_df).withColumn(
        "records", size(record_rows).cast("bigint")
    )
    return counted_df.select(
        *captures.columns, status.alias("status"), "deliveries", "records"
    )
