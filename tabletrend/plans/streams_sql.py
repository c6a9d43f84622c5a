"""DuckDB reference queries for the streaming jobs' stored output once all input has been processed."""

from tabletrend.plans.common_sql import (
    BOARD_CTE,
    READING_ORDER,
    MEASURED_CTE,
    SCHEDULED_CAPTURES_CTE,
    UNIT_KEY,
)

LATEST_BOARD_SQL = f"""
WITH {BOARD_CTE}
SELECT site, row_order, captured_at, snapshot, track, college, major, quota, occurrence, applicants, ratio FROM board
"""

RATIO_ALERTS_SQL = f"""
WITH {MEASURED_CTE}
SELECT {UNIT_KEY}, threshold, captured_at, ratio_value
FROM (SELECT *, unnest([1, 5, 10, 20]) AS threshold FROM measured WHERE NOT is_total)
WHERE ratio_value >= threshold
QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY}, threshold ORDER BY {READING_ORDER}) = 1
"""

HOURLY_ACTIVITY_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', captured_at))) AS hour_start,
    coalesce(layout, 'unknown') AS layout,
    count(*) AS captures,
    count(*) FILTER (html IS NULL OR html = '') AS empty_pages,
    count(*) FILTER (received_at > captured_at + INTERVAL 1 HOUR) AS late_pages,
    CAST(coalesce(sum(strlen(html)), 0) AS BIGINT) AS html_bytes
FROM (SELECT DISTINCT * FROM captures) LEFT JOIN sites USING (site)
GROUP BY 1, 2
"""

CAPTURE_SESSIONS_SQL = f"""
WITH {SCHEDULED_CAPTURES_CTE},
numbered AS (
    SELECT *, count(*) FILTER (minutes_since > 1.5 * planned) OVER (PARTITION BY site ORDER BY captured_at) AS breaks
    FROM scheduled
)
SELECT site, min(captured_at) AS session_start, max(captured_at) AS session_end, count(*) AS captures
FROM numbered GROUP BY site, breaks
"""
