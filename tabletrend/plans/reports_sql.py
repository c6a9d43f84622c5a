"""DuckDB reference queries for the report jobs."""

from tabletrend.plans.common_sql import (
    BOARD_CTE,
    READING_ORDER,
    KEY_ORDER,
    MEASURED_CTE,
    POSITIONS_CTE,
    READINGS_CTE,
    TREND_CELLS_CTE,
    UNIT_KEY,
    clean_text_sql,
)

_CLEAN_KEYS = ", ".join(
    f"{clean_text_sql(name)} AS {name}"
    for name in ("track", "college", "major", "quota")
)
_SHEETS_CTE = f"sheets AS (SELECT * REPLACE ({_CLEAN_KEYS}) FROM wide_board)"
_PARTITION_BY_KEY = "PARTITION BY site, track, college, major, quota"


def _merge_inputs_cte(capture_table: str) -> str:
    return f"""{_SHEETS_CTE},
old AS (SELECT *, CAST(row_number() OVER ({_PARTITION_BY_KEY} ORDER BY row_no) AS INTEGER) AS occurrence FROM sheets),
new AS (
    SELECT *, CAST(row_number() OVER ({_PARTITION_BY_KEY} ORDER BY row_order) AS INTEGER) AS occurrence
    FROM (SELECT site, {_CLEAN_KEYS}, row_order, snapshot, ratio FROM {capture_table})
),
merged AS (SELECT * FROM old FULL JOIN new USING ({UNIT_KEY}))"""


TREND_REPORT_SQL = f"""
WITH {TREND_CELLS_CTE}
SELECT site, position, track, college, major, count(*) AS snapshot_count, count(ratio) AS filled_count,
    string_agg(coalesce(ratio, ''), '|' ORDER BY snapshot) AS ratios
FROM trend_cells GROUP BY ALL
"""

_EVENING_SNAPSHOT_COLUMNS = ", ".join(
    f"first(ratio ORDER BY {READING_ORDER}) FILTER (ratio IS NOT NULL AND snapshot = '2025-09-{day:02} 18:00')"
    f" AS at_202509{day:02}_1800"
    for day in range(8, 13)
)
TO_WIDE_SQL = (
    f"SELECT {UNIT_KEY}, {_EVENING_SNAPSHOT_COLUMNS} FROM ratio_history GROUP BY ALL"
)

TO_LONG_SQL = f"""
WITH {_SHEETS_CTE}
SELECT site, row_no, track, college, major, quota,
    strftime(strptime(name, 'at_%Y%m%d_%H%M'), '%Y-%m-%d %H:%M') AS snapshot, ratio
FROM sheets UNPIVOT (ratio FOR name IN (COLUMNS('^at_')))
"""

FIRST_WRITE_WINS_SQL = f"""
WITH {READINGS_CTE}
SELECT {UNIT_KEY}, snapshot,
    first(ratio ORDER BY {READING_ORDER}) FILTER (ratio IS NOT NULL) AS ratio,
    min(captured_at) FILTER (ratio IS NOT NULL) AS captured_at,
    count(*) AS readings
FROM readings GROUP BY {UNIT_KEY}, snapshot
"""

ORDER_ROWS_SQL = f"WITH {POSITIONS_CTE} SELECT * FROM positions"

WITH_OCCURRENCE_SQL = f"""
WITH {READINGS_CTE}
SELECT site, captured_at, row_order, track, college, major, quota, occurrence AS old_occurrence,
    CAST(row_number() OVER (namesakes ORDER BY row_order) AS INTEGER) AS occurrence,
    count(*) OVER namesakes AS repeats
FROM readings WINDOW namesakes AS (PARTITION BY site, captured_at, track, college, major)
"""

PARSE_MEASURES_SQL = f"""
WITH {MEASURED_CTE}
SELECT site, captured_at, row_order, seats, applicant_count, ratio_value, is_total FROM measured
"""

MERGE_SNAPSHOT_SQL = f"""
WITH {BOARD_CTE}, {_merge_inputs_cte("board")}
SELECT {UNIT_KEY},
    row_number() OVER (PARTITION BY site ORDER BY row_order NULLS LAST, {KEY_ORDER}) - 1 AS position,
    CASE WHEN row_no IS NULL THEN 'new' WHEN row_order IS NULL THEN 'old' ELSE 'both' END AS side,
    COLUMNS('^at_'), snapshot AS new_snapshot, ratio AS new_ratio
FROM merged
"""

COALESCE_OVERLAP_SQL = f"""
WITH {READINGS_CTE},
rerun AS (
    SELECT * FROM readings WHERE snapshot = '2025-09-10 12:00'
    QUALIFY captured_at = min(captured_at) OVER (PARTITION BY site)
), {_merge_inputs_cte("rerun")}
SELECT {UNIT_KEY}, at_20250908_1100, at_20250908_1700, at_20250909_1100, at_20250909_1700, at_20250910_0700,
    coalesce(m.at_20250910_1200, ratio) AS at_20250910_1200,
    CASE WHEN m.at_20250910_1200 IS NOT NULL THEN 'old' WHEN ratio IS NOT NULL THEN 'new' END AS origin
FROM merged m
"""

COMPOSITE_KEY_SQL = f"""
WITH {_SHEETS_CTE},
keyed AS (
    SELECT site, row_no, [CASE WHEN college = '' THEN track ELSE college END, major, quota] AS parts,
        array_to_string(parts, '_') AS merge_key
    FROM sheets
)
SELECT site, row_no, merge_key, count(*) OVER same_key AS key_rows, count(DISTINCT parts) OVER same_key > 1 AS ambiguous
FROM keyed WINDOW same_key AS (PARTITION BY site, merge_key)
"""
