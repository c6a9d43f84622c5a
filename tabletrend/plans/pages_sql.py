"""DuckDB reference queries for the page jobs that don't parse HTML."""

MINUTE_LABEL_SQL = """
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE (length(name) > 3 AND name NOT LIKE 'SystemV/%')
        OR name IN ('CET', 'EET', 'EST', 'GB', 'HST', 'MET', 'MST', 'NZ', 'PRC', 'ROC', 'ROK', 'WET')
),
labelled AS (
    SELECT DISTINCT site, captured_at,
        strftime(timezone(coalesce(name, 'UTC'), captured_at), '%Y-%m-%d %H:%M') AS snapshot
    FROM captures LEFT JOIN sites USING (site) LEFT JOIN zones ON name = time_zone
)
SELECT *, CAST(row_number() OVER (PARTITION BY site, snapshot ORDER BY captured_at) AS INTEGER) AS nth_in_minute
FROM labelled
"""
