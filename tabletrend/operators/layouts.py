"""Page layouts that map cells to fields based on the number of cells in a row.

A merged cell appears only in the first row it spans, so the rows below it have fewer cells. A layout lists
the row shapes of a page. A field missing from a shape is forward-filled from the most recent row that
*anchors* it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when

from tabletrend.schemas import FIELDS, MEASURES

# Marks a cell containing a practical exam subject, which is merged into the major instead of being a separate field.
SUBJECT = "subject"
# Default college for headed layouts when the site doesn't configure one: the department of medicine.
DEFAULT_FIXED_COLLEGE = "의학과"


@dataclass(frozen=True)
class RowShape:
    """A row format: the field in each cell (None to skip the cell) and the fields that the row anchors."""

    cells: tuple[str | None, ...]
    anchors: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_fields := set(self.cells) - {*FIELDS, SUBJECT, None}:
            raise ValueError(f"Unknown fields: {sorted(unknown_fields)}")
        if missing_fields := set(self.anchors) - set(self.cells):
            raise ValueError(
                f"A row can't anchor fields that it doesn't hold: {sorted(missing_fields)}"
            )


@dataclass(frozen=True)
class Layout:
    """Decoding configuration for one type of page.

    :param fallback: also decode rows of other widths, reading measures from the right and the major from the left.
    :param headed: read only the table under the site's ``heading``, using its ``fixed_college``, instead of
        the bodies of all tables.
    :param filtered: read only the rows whose second cell contains one of the site's ``keywords``.
    """

    name: str
    shapes: tuple[RowShape, ...]
    fallback: bool = True
    headed: bool = False
    filtered: bool = False

    def __post_init__(self) -> None:
        if not self.shapes or len(set(self.widths)) < len(self.shapes):
            raise ValueError(
                f"Layout {self.name!r} needs shapes, each of a different width."
            )

    @property
    def widths(self) -> tuple[int, ...]:
        return tuple(len(shape.cells) for shape in self.shapes)

    @property
    def fields(self) -> tuple[str, ...]:
        """The fields populated by this layout; all others are null."""
        shape_fields = {field for shape in self.shapes for field in shape.cells}
        return tuple(
            field
            for field in FIELDS
            if field in shape_fields or (self.headed and field == "college")
        )

    def repaired(self) -> Layout:
        """Return a copy in which every shape with all three measures anchors all of its fields.

        Short rows are then forward-filled with the nearest preceding college, quota and ratio, instead of
        those of the last full-width row.
        """
        shapes = [
            (
                replace(
                    shape,
                    anchors=tuple(field for field in shape.cells if field in FIELDS),
                )
                if set(MEASURES) <= set(shape.cells)
                else shape
            )
            for shape in self.shapes
        ]
        return replace(self, shapes=tuple(shapes))


COLLEGE_LAYOUT = Layout(
    "college",
    (
        RowShape(
            ("college", "major", *MEASURES), anchors=("college", "major", "quota")
        ),
        RowShape(("major", *MEASURES)),
    ),
)
PRACTICAL_LAYOUT = Layout(
    "practical",
    (
        RowShape(
            ("track", "major", SUBJECT, *MEASURES), anchors=("track", "major", "quota")
        ),
        RowShape(("track", "major", *MEASURES), anchors=("track", "major", "quota")),
        RowShape(("major", *MEASURES)),
    ),
)
TRACK_LAYOUT = Layout(
    "track",
    (
        RowShape(
            ("track", "college", "major", *MEASURES),
            anchors=("track", "college", "major", "quota"),
        ),
        RowShape(("college", "major", *MEASURES)),
        RowShape(("major", *MEASURES)),
        RowShape(("major", "college", "applicants")),
        RowShape(("major", "applicants")),
    ),
)
SERIES_LAYOUT = Layout(
    "series",
    (
        RowShape(
            ("series", "college", "major", *MEASURES),
            anchors=("series", "college", "major", "quota", "ratio"),
        ),
        RowShape(("college", "major", *MEASURES)),
        RowShape(("major", *MEASURES)),
        RowShape(("major", "applicants")),
    ),
)
SECTION_LAYOUT = Layout(
    "section", (RowShape((None, "major", *MEASURES)),), fallback=False, headed=True
)
KEYWORD_LAYOUT = Layout(
    "keyword",
    (RowShape(("college", "major", *MEASURES)),),
    fallback=False,
    filtered=True,
)

BUILT_IN_LAYOUTS = (
    COLLEGE_LAYOUT,
    PRACTICAL_LAYOUT,
    TRACK_LAYOUT,
    SERIES_LAYOUT,
    SECTION_LAYOUT,
    KEYWORD_LAYOUT,
)
POOLED_LAYOUTS = (TRACK_LAYOUT, SERIES_LAYOUT)
REPAIRED_LAYOUTS = tuple(layout.repaired() for layout in POOLED_LAYOUTS)

_UNBOUNDED_WIDTH = 2**31 - 1
_RULE_TYPE = pa.struct({"cell_idx": pa.int32(), "anchors": pa.bool_()})
_SHAPES_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "min_cells": pa.int32(),
        "max_cells": pa.int32(),
        "is_fallback": pa.bool_(),
        "subject_idx": pa.int32(),
        **{f"{field}_rule": _RULE_TYPE for field in FIELDS},
    }
)


def _iter_shape_rows(layout: Layout) -> Iterator[dict]:
    shapes_by_width = dict(zip(layout.widths, layout.shapes))
    catch_all_width = max(*shapes_by_width, len(MEASURES)) + 1
    for width in range(1, catch_all_width + 1):
        if shape := shapes_by_width.get(width):
            cell_idxs, anchors = {
                field: index for index, field in enumerate(shape.cells)
            }, shape.anchors
        elif layout.fallback:
            optional_idxs = {"major": 0, "quota": -3} if width >= len(MEASURES) else {}
            cell_idxs, anchors = {**optional_idxs, "applicants": -2, "ratio": -1}, ()
        else:
            continue
        yield {
            "layout": layout.name,
            "min_cells": width,
            "max_cells": _UNBOUNDED_WIDTH if width == catch_all_width else width,
            "is_fallback": shape is None,
            "subject_idx": cell_idxs.get(SUBJECT),
            **{
                f"{field}_rule": (cell_idxs.get(field), field in anchors)
                for field in layout.fields
            },
        }


def shapes_from_layouts(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build the decoder's lookup table, with one row per layout and width range.

    The table is defined in code and has only a few rows per layout, so it is marked for broadcast.
    """
    rows = [row for layout in layouts for row in _iter_shape_rows(layout)]
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(rows, _SHAPES_SCHEMA)))


def shapes_from_rules(layout_rules: DataFrame) -> DataFrame:
    """Build the decoder's lookup table from a rules table with one row per layout, width and field."""
    rule = struct("cell_idx", "anchors")
    return (
        layout_rules.filter(col("field_name").isin(*FIELDS))
        .groupBy("layout", col("cell_count").alias("min_cells"))
        .agg(
            *[
                F.max(when(col("field_name") == field, rule)).alias(f"{field}_rule")
                for field in FIELDS
            ]
        )
        .withColumns(
            {
                "max_cells": col("min_cells"),
                "is_fallback": lit(False),
                "subject_idx": lit(None).cast("int"),
            }
        )
    )
