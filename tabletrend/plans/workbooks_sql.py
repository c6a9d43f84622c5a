"""DuckDB SQL for the expected contents of the exported workbooks."""

from tabletrend.plans.common_sql import TREND_CELLS_CTE

EXPORT_WORKBOOKS_SQL = f"""
WITH {TREND_CELLS_CTE},
sheets AS (
    SELECT site, [count(track) > 0, count(college) > 0, true] AS shown, list_sort(list(DISTINCT snapshot)) AS snapshots
    FROM readings GROUP BY site
),
lines AS (
    SELECT site, CAST(1 AS BIGINT) AS row_no,
        ['전형명', '단과대명', CASE WHEN shown[2] THEN '학과명' ELSE '모집단위' END] AS labels, snapshots AS texts
    FROM sheets
    UNION ALL
    SELECT site, position + 2, [track, college, major], list(ratio ORDER BY snapshot) FROM trend_cells GROUP BY ALL
),
cells AS (
    SELECT site, row_no, CAST(generate_subscripts(line, 1) AS INTEGER) AS column_no, unnest(line) AS cell_text
    FROM (SELECT site, row_no, list_where(labels, shown) || texts AS line FROM lines JOIN sheets USING (site))
)
SELECT * FROM cells WHERE cell_text <> ''
"""
