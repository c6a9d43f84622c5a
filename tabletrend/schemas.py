"""Table schemas and key columns.

A *capture* is one fetch of one site's page. A *reading* is one record parsed from a capture. A *unit*
is the entity tracked over time: a row of the page, identified by its labels and quota, with
``occurrence`` disambiguating rows that share all of them. A blank cell is ``''``, while a field missing
from a layout is null; the two never compare equal.
"""

FIELDS = ("track", "series", "college", "major", "quota", "applicants", "ratio")
MEASURES = ("quota", "applicants", "ratio")
LABELS = ("track", "college", "major")
RECORD_KEY = (*LABELS, "quota")

CAPTURE_KEY = ("site", "captured_at")
READING_KEY = (*CAPTURE_KEY, "row_order")
READING_ORDER = ("captured_at", "row_order")
UNIT = ("site", *RECORD_KEY, "occurrence")
# Workbooks have no quota column, so the key used to join with them excludes it.
SHEET_UNIT_KEY = ("site", *LABELS, "occurrence")
OBSERVATION_COLUMNS = (*CAPTURE_KEY, "snapshot", "row_order", *FIELDS, "occurrence")
WORKBOOK_KEY = ("workbook_id", "site", "season")

SITES_SCHEMA = (
    "site string, url string, layout string, heading string, fixed_college string, "
    "keywords array<string>, time_zone string, poll_minutes int, closes_at timestamp"
)
LAYOUT_RULES_SCHEMA = (
    "layout string, cell_count int, field_name string, cell_idx int, anchors boolean"
)
CAPTURES_SCHEMA = (
    "site string, captured_at timestamp, received_at timestamp, html string"
)
PAGE_FILES_SCHEMA = "path string, modified_at timestamp, charset string, content binary"
PAGE_ROWS_SCHEMA = (
    "site string, captured_at timestamp, table_idx int, row_idx int, section string, "
    "cells array<string>, headers array<string>"
)
OBSERVATIONS_SCHEMA = (
    "site string, captured_at timestamp, snapshot string, row_order bigint, track string, series string, "
    "college string, major string, quota string, applicants string, ratio string, occurrence int"
)
RATIO_HISTORY_SCHEMA = f"{OBSERVATIONS_SCHEMA}, ingested_at timestamp"
WORKBOOKS_SCHEMA = (
    "workbook_id bigint, site string, season int, saved_at timestamp, content binary"
)
PAST_BOARDS_SCHEMA = (
    "site string, row_no bigint, track string, college string, major string, quota string, applicants string, "
    "ratio string"
)
