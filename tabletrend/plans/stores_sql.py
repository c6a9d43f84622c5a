"""DuckDB reference queries for the first run of each table maintenance job."""

from tabletrend.plans.common_sql import (
    CAPTURE_DATE,
    CLEAN_ROWS_CTE,
    READING_ORDER_DESC,
    UNIT_KEY,
)
from tabletrend.plans.decoding_sql import pooled_records_cte

COMPACT_HISTORY_SQL = f"""
SELECT {CAPTURE_DATE} AS capture_date, count(*) AS rows_before, count(DISTINCT h) AS rows_after,
    count(DISTINCT (site, captured_at)) AS captures, count(DISTINCT site) AS sites
FROM ratio_history h GROUP BY ALL
"""

BACKFILL_REPAIRED_LAYOUTS_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {pooled_records_cte("old", repaired=False)}, {pooled_records_cte("new", repaired=True)}
SELECT site, captured_at, row_order,
    old.college AS old_college, new.college AS new_college, old.major AS old_major, new.major AS new_major,
    old.quota AS old_quota, new.quota AS new_quota, old.ratio AS old_ratio, new.ratio AS new_ratio
FROM old JOIN new USING (site, captured_at, row_order)
WHERE old_college <> new_college OR old_major <> new_major OR old_quota <> new_quota OR old_ratio <> new_ratio
"""

UPSERT_LATEST_VALUES_SQL = f"""
SELECT {UNIT_KEY}, min(captured_at) OVER (PARTITION BY {UNIT_KEY}) AS first_seen, captured_at AS last_seen, applicants, ratio
FROM ratio_history WHERE ratio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY} ORDER BY {READING_ORDER_DESC}) = 1
"""
