"""DuckDB reference queries for the data quality jobs."""

from tabletrend.plans.common_sql import (
    CLEAN_ROWS_CTE,
    FIELDS,
    READING_ORDER,
    MEASURED_CTE,
    READINGS_CTE,
    SCHEDULED_CAPTURES_CTE,
    UNIT_KEY,
    clean_list_sql,
    parse_count_sql,
    null_safe_equals_sql,
)

CAPTURE_GAPS_SQL = f"""
WITH {SCHEDULED_CAPTURES_CTE}
SELECT site, previous_at AS gap_start, captured_at AS gap_end, minutes_since AS gap_minutes,
    CAST(floor(minutes_since / planned + 0.5) AS BIGINT) - 1 AS missed_runs
FROM scheduled WHERE minutes_since > 1.5 * planned
"""

FROZEN_PAGES_SQL = f"""
WITH {READINGS_CTE},
contents AS (
    SELECT site, captured_at, list((row_order, {FIELDS}) ORDER BY row_order) AS content FROM readings GROUP BY ALL
),
islands AS (
    SELECT *, lead(captured_at) OVER in_time AS next_at,
        row_number() OVER in_time - row_number() OVER (PARTITION BY site, content ORDER BY captured_at) AS island
    FROM contents WINDOW in_time AS (PARTITION BY site ORDER BY captured_at)
)
SELECT site, min(captured_at) AS frozen_from, max(captured_at) AS frozen_to, count(*) AS captures,
    last(next_at ORDER BY captured_at) AS changed_at
FROM islands GROUP BY site, content, island HAVING count(*) > 1
"""

PAGE_STALENESS_SQL = r"""
WITH stamped AS (
    SELECT DISTINCT site, captured_at,
        regexp_extract(html, '([1-9]\d{3}[-.]\d\d[-.]\d\d ([01]\d|2[0-3]):[0-5]\d) ?기준', 1) AS stamp
    FROM captures
)
SELECT site, captured_at, timezone('Asia/Seoul', try_strptime(replace(stamp, '.', '-'), '%Y-%m-%d %H:%M')) AS as_of,
    (epoch_us(captured_at) - epoch_us(as_of)) / 6e7 AS age_minutes,
    row_number() OVER (PARTITION BY site, as_of ORDER BY captured_at) > 1 AS is_redundant
FROM stamped WHERE as_of IS NOT NULL
"""

LAYOUT_DRIFT_SQL = f"""
WITH shapes AS (
    SELECT site, captured_at,
        list_sort(list_distinct(list(nullif(len(cells), 0)))) AS widths,
        list_sort(list_distinct(list_filter(
            flatten(list(CASE WHEN coalesce(len(cells), 0) = 0 THEN {clean_list_sql("headers")} END)),
            lambda name: name <> ''
        ))) AS names
    FROM page_rows GROUP BY site, captured_at
),
compared AS (
    SELECT *, lag(captured_at) OVER in_time AS previous_at, lag(widths) OVER in_time AS widths_before,
        lag(names) OVER in_time AS names_before
    FROM shapes WINDOW in_time AS (PARTITION BY site ORDER BY captured_at)
)
SELECT site, captured_at, previous_at,
    coalesce(array_to_string(widths_before, ','), '') AS old_widths,
    coalesce(array_to_string(widths, ','), '') AS new_widths,
    coalesce(array_to_string([name FOR name IN names IF name NOT IN names_before], '|'), '') AS added_headers,
    coalesce(array_to_string([name FOR name IN names_before IF name NOT IN names], '|'), '') AS removed_headers
FROM compared WHERE widths <> widths_before OR names <> names_before
"""

RATIO_AUDIT_SQL = f"""
WITH {MEASURED_CTE},
checked AS (
    SELECT *, CAST(CAST(ratio_digits AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) AS millionths,
        abs(millionths * nullif(seats, 0) - applicant_count * 1000000) > seats * 10000 AS is_off
    FROM measured
)
SELECT site, captured_at, count(*) AS records, count(*) FILTER (NOT is_off) AS consistent,
    count(*) FILTER (is_off) AS mismatched, count(*) FILTER (is_off IS NULL) AS unreadable,
    min(row_order) FILTER (is_off) AS first_mismatch
FROM checked GROUP BY site, captured_at
"""

TOTAL_ROW_AUDIT_SQL = f"""
WITH {CLEAN_ROWS_CTE},
lines AS (
    SELECT *, list_contains(list_concat(c, h), '합계') AS is_total,
        {parse_count_sql("CASE WHEN n >= 4 THEN c[-2] ELSE c[-1] END")} AS applicant_count
    FROM clean WHERE n >= 2
)
SELECT site, captured_at, table_idx, last({parse_count_sql("c[-2]")} ORDER BY row_idx) FILTER (is_total) AS stated,
    CAST(coalesce(sum(applicant_count) FILTER (NOT is_total), 0) AS BIGINT) AS summed,
    count(applicant_count) FILTER (NOT is_total) AS detail_rows, stated - summed AS difference
FROM lines GROUP BY site, captured_at, table_idx HAVING bool_or(is_total)
"""

POOLED_QUOTA_GROUPS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
marked AS (
    SELECT *, n = 2 OR (n = 3 AND layout = 'track') AS follows,
        count(*) FILTER (NOT follows) OVER (PARTITION BY site, captured_at, table_idx ORDER BY row_idx) AS pool,
        CASE WHEN follows THEN c[-1] ELSE c[-2] END AS applicants
    FROM body WHERE layout IN ('track', 'series')
),
pools AS (
    SELECT site, captured_at, min(row_idx) AS row_idx, arg_min(c, row_idx) AS leader, count(*) AS members,
        CAST(coalesce(sum({parse_count_sql("applicants")}), 0) AS BIGINT) AS applicant_count
    FROM marked GROUP BY site, captured_at, table_idx, pool
)
SELECT site, captured_at, row_idx, leader[-4] AS lead_major, members, {parse_count_sql("leader[-3]")} AS seats,
    applicant_count, leader[-1] AS printed_ratio, applicant_count / nullif(seats, 0) AS pool_ratio
FROM pools WHERE len(leader) >= 4 AND members > 1
"""

APPLICANT_GLITCHES_SQL = f"""
WITH {MEASURED_CTE}
SELECT site, captured_at, row_order, major, lag(applicant_count) OVER unit AS previous_count, applicant_count,
    lead(applicant_count) OVER unit AS next_count,
    CASE WHEN next_count >= previous_count THEN 'dip'
        WHEN lag(applicant_count, 2) OVER unit <= applicant_count THEN 'after_spike'
        WHEN next_count IS NULL THEN 'unconfirmed' ELSE 'withdrawal' END AS kind
FROM measured WHERE applicant_count IS NOT NULL
WINDOW unit AS (PARTITION BY {UNIT_KEY} ORDER BY {READING_ORDER})
QUALIFY applicant_count < previous_count
"""

_CHANGES_CTE = f"""{SCHEDULED_CAPTURES_CTE},
seen AS (SELECT DISTINCT {UNIT_KEY}, captured_at FROM ratio_history),
present AS (SELECT seen.* FROM seen JOIN scheduled USING (site, captured_at) WHERE previous_at IS NOT NULL),
expected AS (
    SELECT seen.* REPLACE (s.captured_at AS captured_at)
    FROM seen JOIN scheduled s ON s.site = seen.site AND s.previous_at = seen.captured_at
),
changes AS (
    SELECT *, true AS entered FROM (FROM present EXCEPT FROM expected)
    UNION ALL SELECT *, false FROM (FROM expected EXCEPT FROM present)
)"""

UNIT_CHURN_SQL = f"""
WITH {_CHANGES_CTE}
SELECT {UNIT_KEY}, captured_at,
    CASE WHEN NOT entered THEN 'vanished'
        WHEN EXISTS (FROM seen s WHERE {null_safe_equals_sql(UNIT_KEY, "s", "c")} AND s.captured_at < c.captured_at) THEN 'returned'
        ELSE 'appeared' END AS change,
    EXISTS (
        FROM changes o WHERE {null_safe_equals_sql("site, captured_at, track, college, major", "o", "c")}
            AND o.quota <> c.quota AND o.entered <> c.entered
    ) AS quota_changed
FROM changes c
"""

UNIT_LINEAGE_SQL = f"""
WITH RECURSIVE {_CHANGES_CTE}, {MEASURED_CTE},
units AS (
    SELECT *, row_number() OVER (ORDER BY site, {READING_ORDER}) AS id
    FROM (FROM measured QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY} ORDER BY {READING_ORDER}) = 1)
),
moves AS (SELECT c.*, id FROM changes c JOIN units u ON {null_safe_equals_sql(UNIT_KEY, "c", "u")} WHERE NOT is_total),
links AS (
    SELECT DISTINCT a.id AS source, b.id AS target
    FROM moves a JOIN moves b ON {null_safe_equals_sql("site, captured_at, track, college", "a", "b")}
    WHERE a.entered <> b.entered AND (a.major = b.major OR a.quota = b.quota)
),
reach AS (
    SELECT id, id AS reached FROM units
    UNION SELECT id, target FROM reach JOIN links ON source = reached
),
lineages AS (SELECT id, min(reached) AS origin, count(*) AS lineage_size FROM reach GROUP BY id)
SELECT u.site, u.track, u.college, u.major, u.quota, u.occurrence, o.captured_at AS origin_at,
    o.row_order AS origin_row_order, o.major AS origin_major, lineage_size
FROM units u JOIN lineages l ON l.id = u.id JOIN units o ON o.id = l.origin
"""
