"""DuckDB reference queries for the decoding jobs. ``c`` is a row's cleaned cells (1-indexed); ``n`` is the cell count."""

from tabletrend.plans.common_sql import CLEAN_ROWS_CTE, FIELDS

_PAGE = "PARTITION BY site, captured_at ORDER BY row_idx"
_READING = f"site, captured_at, row_number() OVER ({_PAGE}) - 1 AS row_order"


def _carry_forward_sql(value: str) -> str:
    return f"coalesce(last_value({value} IGNORE NULLS) OVER ({_PAGE}), '')"


def _matching_keywords_sql(text: str) -> str:
    return f"list_filter(keywords, lambda word: word <> '' AND contains({text}, word))"


CLEAN_ROWS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT site, captured_at, row_idx, row_number() OVER ({_PAGE}) - 1 AS row_order, section,
    CAST(n AS INTEGER) AS cell_count, array_to_string(c, chr(9)) AS cells
FROM clean
"""

FILTER_KEYWORDS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT site, captured_at, row_idx, CAST(n AS INTEGER) AS cell_count, array_to_string(c, chr(9)) AS cells,
    CASE WHEN n >= 3 THEN {_matching_keywords_sql("c[2]")}[1] END AS keyword
FROM clean
WHERE keywords IS NOT NULL AND (n < 3 OR keyword IS NOT NULL)
"""

CARRY_FORWARD_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT r.site, r.captured_at, r.row_idx, r.n >= 5 AS is_anchor, a.row_idx AS anchor_row_idx,
    coalesce(a.c[1], '') AS carried_first, coalesce(a.c[2], '') AS carried_second
FROM body r ASOF LEFT JOIN (SELECT * FROM body WHERE n >= 5) a
    ON a.site = r.site AND a.captured_at = r.captured_at AND r.row_idx >= a.row_idx
"""

_COLLEGE = f"""college_records AS (
    SELECT {_READING}, row_idx, layout, keywords, n,
        {_carry_forward_sql("CASE WHEN n = 5 THEN c[1] END")} AS college,
        CASE WHEN n = 5 THEN c[2] WHEN n >= 3 THEN c[1] ELSE {_carry_forward_sql("CASE WHEN n = 5 THEN c[2] END")} END AS major,
        CASE WHEN n >= 3 THEN c[-3] ELSE {_carry_forward_sql("CASE WHEN n = 5 THEN c[3] END")} END AS quota,
        coalesce(c[-2], '') AS applicants, c[-1] AS ratio
    FROM body
)"""

_EXAM_MAJOR = (
    "CASE n WHEN 6 THEN c[2] || ' (실기: ' || c[3] || ')' WHEN 5 THEN c[2] END"
)
_PRACTICAL = f"""practical_records AS (
    SELECT {_READING}, row_idx, layout, n,
        {_carry_forward_sql("CASE WHEN n IN (5, 6) THEN c[1] END")} AS track,
        CASE WHEN n IN (1, 2, 5, 6) THEN {_carry_forward_sql(_EXAM_MAJOR)} ELSE c[1] END AS major,
        CASE WHEN n >= 3 THEN c[-3] ELSE {_carry_forward_sql("CASE WHEN n IN (5, 6) THEN c[-3] END")} END AS quota,
        coalesce(c[-2], '') AS applicants, c[-1] AS ratio
    FROM body WHERE layout = 'practical'
)"""


def pooled_records_cte(name: str, repaired: bool) -> str:
    """Build a CTE that decodes the records of the track and series sites."""

    def carry_cell_sql(cell_idx: int) -> str:
        min_cell_count = max(-cell_idx, 4) if repaired else 6
        return _carry_forward_sql(
            f"CASE WHEN n BETWEEN {min_cell_count} AND 6 THEN c[{cell_idx}] END"
        )

    return f"""{name} AS (
    SELECT {_READING}, row_idx, layout, n,
        n = 2 OR (n = 3 AND layout = 'track') AS pooled,
        CASE WHEN layout = 'track' THEN {carry_cell_sql(-6)} END AS track,
        CASE WHEN layout = 'series' THEN {carry_cell_sql(-6)} END AS series,
        CASE WHEN n IN (5, 6) THEN c[-5] WHEN n = 3 AND pooled THEN c[2] ELSE {carry_cell_sql(-5)} END AS college,
        CASE WHEN n IN (5, 6) THEN c[-4] WHEN n > 1 THEN c[1] ELSE {carry_cell_sql(-4)} END AS major,
        CASE WHEN n = 1 OR pooled THEN {carry_cell_sql(-3)} ELSE c[-3] END AS quota,
        CASE WHEN pooled THEN c[-1] ELSE coalesce(c[-2], '') END AS applicants,
        CASE WHEN NOT pooled THEN c[-1] WHEN layout = 'series' OR {repaired} THEN {carry_cell_sql(-1)} ELSE '' END AS ratio
    FROM body WHERE layout IN ('track', 'series')
)"""


DECODE_COLLEGE_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {_COLLEGE}
SELECT site, captured_at, row_order, college, major, quota, applicants, ratio
FROM college_records WHERE layout = 'college'
"""

DECODE_PRACTICAL_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {_PRACTICAL}
SELECT site, captured_at, row_order, track, major, quota, applicants, ratio FROM practical_records
"""

DECODE_TRACK_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {pooled_records_cte("records", repaired=False)}
SELECT site, captured_at, row_order, track, college, major, quota, applicants, ratio
FROM records WHERE layout = 'track'
"""

DECODE_SERIES_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {pooled_records_cte("records", repaired=False)}
SELECT site, captured_at, row_order, series, college, major, quota, applicants, ratio
FROM records WHERE layout = 'series'
"""

DECODE_REPAIRED_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {pooled_records_cte("records", repaired=True)}
SELECT site, captured_at, row_order, {FIELDS} FROM records
"""

DECODE_SECTION_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT {_READING}, coalesce(fixed_college, '의학과') AS college,
    c[2] AS major, c[3] AS quota, c[4] AS applicants, c[5] AS ratio
FROM clean WHERE layout = 'section' AND n = 5
"""

DECODE_KEYWORD_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT {_READING}, c[1] AS college, c[2] AS major, c[3] AS quota, c[4] AS applicants, c[5] AS ratio
FROM body WHERE layout = 'keyword' AND n = 5 AND len({_matching_keywords_sql("c[2]")}) > 0
"""

KEYWORD_WATCH_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {_COLLEGE}
SELECT site, captured_at, row_idx, college, major, quota, applicants, ratio, n <> 5 AS missed
FROM college_records WHERE layout = 'keyword' AND len({_matching_keywords_sql("major")}) > 0
"""

DECODE_FALLBACK_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {_COLLEGE}, {_PRACTICAL}, {pooled_records_cte("records", repaired=False)}
SELECT site, captured_at, row_idx, layout, CAST(n AS INTEGER) AS cell_count, major, quota, applicants, ratio
FROM (
    SELECT * FROM college_records WHERE layout = 'college' AND n NOT IN (4, 5)
    UNION ALL BY NAME SELECT * FROM practical_records WHERE n NOT IN (4, 5, 6)
    UNION ALL BY NAME SELECT * FROM records WHERE n NOT IN (4, 5, 6) AND NOT pooled
)
"""

_FIELD_COLUMNS = ", ".join(
    f"max(text) FILTER (field_name = '{name}') AS {name}" for name in FIELDS.split(", ")
)
DECODE_ROWS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
taken AS (
    SELECT site, captured_at, row_idx, field_name, anchors,
        CASE WHEN cell_idx >= 0 THEN coalesce(c[cell_idx + 1], '')
            WHEN cell_idx < 0 THEN coalesce(c[cell_idx], '') END AS own
    FROM body JOIN layout_rules r ON r.layout = body.layout AND cell_count = n
    WHERE list_contains(string_split('{FIELDS}', ', '), field_name)
),
filled AS (
    SELECT *, coalesce(own, last_value(CASE WHEN anchors THEN own END IGNORE NULLS) OVER field_so_far, '') AS text
    FROM taken WINDOW field_so_far AS (PARTITION BY site, captured_at, field_name ORDER BY row_idx)
)
SELECT {_READING}, {_FIELD_COLUMNS} FROM filled GROUP BY site, captured_at, row_idx
"""
