"""Building blocks of the ``*_sql`` modules.

Those state what each job returns in plain DuckDB SQL, over views named after the input tables, without
regard to speed. The tests compare the jobs with them.
"""

UNIT_KEY = "site, track, college, major, quota, occurrence"
FIELDS = "track, series, college, major, quota, applicants, ratio"
READING_ORDER = "captured_at, row_order"
READING_ORDER_DESC = "captured_at DESC, row_order DESC"
KEY_ORDER = "track NULLS FIRST, college NULLS FIRST, major, quota, occurrence"
CAPTURE_DATE = "CAST(timezone('UTC', captured_at) AS DATE)"

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def clean_text_sql(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_list_sql(texts: str) -> str:
    return f"list_transform({texts}, lambda cell: {clean_text_sql('cell')})"


def parse_count_sql(text: str) -> str:
    digits = f"replace({text}, ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{1,9}}') THEN CAST({digits} AS BIGINT) END"


def null_safe_equals_sql(columns: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


READINGS_CTE = "readings AS (SELECT DISTINCT * FROM ratio_history)"

MEASURED_CTE = rf"""{READINGS_CTE},
measured AS (
    SELECT *,
        {parse_count_sql("quota")} AS seats,
        {parse_count_sql("applicants")} AS applicant_count,
        CASE WHEN regexp_full_match(ratio, '[0-9]{{1,9}}(\.[0-9]{{1,6}})?( *: *1)?')
            THEN trim(split_part(ratio, ':', 1)) END AS ratio_digits,
        CAST(ratio_digits AS DOUBLE) AS ratio_value,
        major IN ('합계', '총계') OR {parse_count_sql("major")} IS NOT NULL AS is_total
    FROM readings
)"""

BOARD_CTE = f"""{MEASURED_CTE},
board AS (SELECT * FROM measured QUALIFY captured_at = max(captured_at) OVER (PARTITION BY site))"""

POSITIONS_CTE = f"""{BOARD_CTE},
positions AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY newest_row_order NULLS LAST, {KEY_ORDER}) - 1 AS position
    FROM (
        SELECT *, (SELECT min(row_order) FROM board b WHERE {null_safe_equals_sql(UNIT_KEY, "b", "u")}) AS newest_row_order
        FROM (SELECT DISTINCT {UNIT_KEY} FROM readings) u
    )
)"""

TREND_CELLS_CTE = f"""{POSITIONS_CTE},
first_ratios AS (
    SELECT {UNIT_KEY}, snapshot, first(ratio ORDER BY {READING_ORDER}) AS ratio FROM readings WHERE ratio IS NOT NULL GROUP BY ALL
),
trend_cells AS (
    SELECT p.*, s.snapshot, f.ratio
    FROM positions p
    JOIN (SELECT DISTINCT site, snapshot FROM readings) s ON s.site = p.site
    LEFT JOIN first_ratios f ON f.snapshot = s.snapshot AND {null_safe_equals_sql(UNIT_KEY, "f", "p")}
)"""

SCHEDULED_CAPTURES_CTE = """scheduled AS (
    SELECT site, captured_at,
        lag(captured_at) OVER (PARTITION BY site ORDER BY captured_at) AS previous_at,
        (epoch_us(captured_at) - epoch_us(previous_at)) / 6e7 AS minutes_since,
        CASE WHEN poll_minutes > 0 THEN poll_minutes ELSE 60 END AS planned
    FROM (SELECT DISTINCT site, captured_at FROM ratio_history) LEFT JOIN sites USING (site)
)"""

CLEAN_ROWS_CTE = f"""clean AS (
    SELECT site, captured_at, table_idx, row_idx, section, layout, keywords, fixed_college, len(cells) AS n,
        {clean_list_sql("cells")} AS c, {clean_list_sql("headers")} AS h
    FROM (SELECT DISTINCT * FROM page_rows) LEFT JOIN sites USING (site)
    WHERE len(cells) > 0
),
body AS (SELECT * FROM clean WHERE section = 'tbody')"""
