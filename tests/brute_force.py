"""Row-by-row reference implementations that compute the expected output of the page and workbook jobs."""

import re
import zipfile
from collections import Counter, defaultdict
from functools import cache
from operator import itemgetter

from tabletrend.plans import decoding_sql
from tabletrend.plans.pages_sql import MINUTE_LABEL_SQL
from tabletrend.schemas import FIELDS, RECORD_KEY, LABELS, PAGE_ROWS_SCHEMA
from tests.awkward import build_arrow_table
from tests.browser import Document
from tests.sheets import read_sheet_cells
from tests.support import read_input_rows, run_sql

LAYOUTS = ("college", "practical", "track", "series", "section", "keyword")
HEADERS = {
    "track": ["전형명"],
    "college": ["단과대명"],
    "major": ["학과명", "모집단위"],
    "quota": ["모집인원"],
}
capture_key = itemgetter("site", "captured_at")


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def add_occurrence_numbers(rows, keys, order: str) -> list[dict]:
    key_counts, result = Counter(), []
    for row in sorted(rows, key=itemgetter(order)):
        key_counts[itemgetter(*keys)(row)] += 1
        result.append({**row, "occurrence": key_counts[itemgetter(*keys)(row)]})
    return result


def fill_null_labels(rows) -> list[dict]:
    return [{**row, **{label: row[label] or "" for label in LABELS}} for row in rows]


@cache
def sites(data_dir: str) -> dict[str, dict]:
    return {site["site"]: site for site in read_input_rows(data_dir, "sites")}


@cache
def pages(data_dir: str) -> list[tuple[dict, dict, Document]]:
    """Return the key columns, site config and parsed page of each distinct capture."""
    captures = {
        capture_key(row): row for row in read_input_rows(data_dir, "captures")
    }.values()
    return [
        (
            select_columns(row, "site", "captured_at"),
            sites(data_dir).get(row["site"], {}),
            Document(row["html"]),
        )
        for row in captures
    ]


@cache
def observations(data_dir: str) -> list[dict]:
    rows = [
        capture | page.describe(row)
        for capture, site, page in pages(data_dir)
        for row in (
            page.rows_under(site["heading"])
            if site.get("layout") == "section"
            else page.rows
        )
    ]
    page_rows = build_arrow_table(PAGE_ROWS_SCHEMA, rows)
    snapshot_by_capture = {
        capture_key(row): row["snapshot"]
        for row in run_sql(MINUTE_LABEL_SQL, data_dir).to_pylist()
    }
    decode_queries = [
        getattr(decoding_sql, f"DECODE_{layout.upper()}_SQL") for layout in LAYOUTS
    ]
    records = [
        {
            **dict.fromkeys(FIELDS),
            **record,
            "snapshot": snapshot_by_capture[capture_key(record)],
        }
        for sql in decode_queries
        for record in run_sql(sql, data_dir, page_rows=page_rows).to_pylist()
    ]
    return add_occurrence_numbers(
        records, ("site", "captured_at", *RECORD_KEY), "row_order"
    )


@cache
def readings(data_dir: str) -> list[dict]:
    return list(
        {
            (*capture_key(row), row["row_order"]): row
            for row in read_input_rows(data_dir, "ratio_history")
        }.values()
    )


def rank_keys(records: list[dict], key_fn, extra_keys=()) -> dict:
    """Rank one site's keys: those in its latest capture in page order, then the rest in sorted order."""
    latest_captured_at = max(
        (record["captured_at"] for record in records), default=None
    )
    latest_keys = [
        key_fn(record)
        for record in sorted(records, key=itemgetter("row_order"))
        if record["captured_at"] == latest_captured_at
    ]
    return {
        key: rank
        for rank, key in enumerate(
            latest_keys
            + sorted({*map(key_fn, records), *extra_keys} - set(latest_keys))
        )
    }


def trend_cells(records: list[dict]) -> list[dict]:
    unit_key = itemgetter(*RECORD_KEY, "occurrence")
    cells = {}
    for site, rows in group_rows(records, "site").items():
        positions = rank_keys(rows, unit_key)
        for row in sorted(rows, key=itemgetter("captured_at")):
            cell = {
                "position": positions[unit_key(row)],
                **select_columns(row, "site", *LABELS, "snapshot", "ratio"),
            }
            cells.setdefault((site, unit_key(row), row["snapshot"]), cell)
    return [cell for cell in cells.values() if cell["ratio"]]


def _parse_sheet_values(content: bytes | None) -> list[dict] | str:
    try:
        cells = {
            position: text.strip()
            for position, text in read_sheet_cells(content or b"").items()
        }
    except zipfile.BadZipFile:
        return "unreadable"
    header = {column: text for (row, column), text in cells.items() if row == 1}

    def find_column(*names):
        return min(
            (column for column, text in header.items() if text in names), default=None
        )

    if find_column(*HEADERS["major"]) is None:
        return "no_major_column"
    field_columns = {field: find_column(*names) for field, names in HEADERS.items()}
    snapshot_by_column = {
        find_column(text): text
        for text in header.values()
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", text)
    }
    return [
        {"row_no": row - 2, "snapshot": snapshot_by_column[column], "ratio": text}
        | {
            field: cells.get(
                (row, field_column), "" if field_column or field == "quota" else None
            )
            for field, field_column in field_columns.items()
        }
        for (row, column), text in cells.items()
        if row > 1 and column in snapshot_by_column and text
    ]


@cache
def workbooks(data_dir: str) -> list[tuple[dict, list[dict] | str]]:
    """Return each workbook's key columns with its parsed values, or an error code if parsing fails."""
    rows = read_input_rows(data_dir, "workbooks")
    return [
        (
            select_columns(row, "workbook_id", "site", "season"),
            _parse_sheet_values(row["content"]),
        )
        for row in rows
    ]


@cache
def workbook_cells(data_dir: str) -> list[dict]:
    cells = [
        workbook | cell
        for workbook, values in workbooks(data_dir)
        if isinstance(values, list)
        for cell in values
    ]
    return add_occurrence_numbers(
        cells, ("workbook_id", "snapshot", *RECORD_KEY), "row_no"
    )


def new_observations(data_dir: str) -> list[dict]:
    existing_keys = set(map(capture_key, readings(data_dir)))
    return [
        row for row in observations(data_dir) if capture_key(row) not in existing_keys
    ]


def appended_counts(data_dir: str) -> list[dict]:
    rows = [
        {**row, "capture_date": row["captured_at"].date()}
        for row in readings(data_dir) + new_observations(data_dir)
    ]
    return [
        {
            **select_columns(day_rows[0], "site", "capture_date"),
            "old_rows": sum("ingested_at" in row for row in day_rows),
            "new_rows": sum("ingested_at" not in row for row in day_rows),
            "captures": len({row["captured_at"] for row in day_rows}),
            "newest_at": max(row["captured_at"] for row in day_rows),
        }
        for day_rows in group_rows(rows, "site", "capture_date").values()
    ]
