"""DuckDB reference queries for the analytics jobs."""

from tabletrend.plans.common_sql import (
    BOARD_CTE,
    READING_ORDER,
    MEASURED_CTE,
    READING_ORDER_DESC,
    READINGS_CTE,
    UNIT_KEY,
    null_safe_equals_sql,
)

TOP_UNITS_SQL = f"""
WITH {BOARD_CTE}
SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY ratio_value DESC, row_order) AS INTEGER) AS site_rank,
    track, college, major, quota, ratio_value, rank() OVER (ORDER BY ratio_value DESC) AS overall_rank
FROM board WHERE NOT is_total AND ratio_value IS NOT NULL
QUALIFY site_rank <= 5
"""

UNDERSUBSCRIBED_UNITS_SQL = f"""
WITH {BOARD_CTE}
SELECT site, row_order, captured_at, track, college, major, seats, applicant_count, ratio_value,
    seats - applicant_count AS open_seats
FROM board WHERE NOT is_total AND applicant_count < seats AND ratio_value < 1
"""

BOARD_ROLLUP_SQL = f"""
WITH {BOARD_CTE},
kept AS (SELECT * FROM board WHERE NOT is_total AND seats IS NOT NULL AND applicant_count IS NOT NULL),
levels AS (
    SELECT 'college' AS grain, site, track, college, seats AS s, applicant_count AS a FROM kept
    UNION ALL SELECT 'track', site, track, NULL, seats, applicant_count FROM kept
    UNION ALL SELECT 'site', site, NULL, NULL, seats, applicant_count FROM kept
    UNION ALL SELECT 'all', NULL, NULL, NULL, seats, applicant_count FROM kept
)
SELECT grain, site, track, college, count(*) AS units, CAST(sum(s) AS BIGINT) AS seats,
    CAST(sum(a) AS BIGINT) AS applicant_count, sum(a) / nullif(sum(s), 0) AS ratio_value
FROM levels GROUP BY ALL
"""

RATIO_INTERVALS_SQL = f"""
WITH {READINGS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY {UNIT_KEY} ORDER BY {READING_ORDER}) AS place,
        place - row_number() OVER (PARTITION BY {UNIT_KEY}, ratio ORDER BY {READING_ORDER}) AS island
    FROM readings WHERE ratio IS NOT NULL
)
SELECT {UNIT_KEY}, row_number() OVER runs AS interval_no, ratio, min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER runs AS valid_to, count(*) AS readings
FROM islands GROUP BY {UNIT_KEY}, ratio, island
WINDOW runs AS (PARTITION BY {UNIT_KEY} ORDER BY min(place))
"""

DAILY_RATIO_SUMMARY_SQL = f"""
WITH {MEASURED_CTE},
days AS (
    SELECT {UNIT_KEY}, left(snapshot, 10) AS local_day, list(ratio_value ORDER BY {READING_ORDER}) AS ratios
    FROM measured WHERE ratio_value IS NOT NULL GROUP BY ALL
)
SELECT {UNIT_KEY}, local_day, ratios[1] AS open_ratio, ratios[-1] AS close_ratio, list_min(ratios) AS low_ratio,
    list_max(ratios) AS high_ratio, lag(ratios[-1]) OVER (PARTITION BY {UNIT_KEY} ORDER BY local_day) AS previous_close,
    len(ratios) AS readings
FROM days
"""

HOURLY_RATIO_GRID_SQL = f"""
WITH {MEASURED_CTE},
nearby AS (
    SELECT *, to_timestamp(3600 * (epoch_us(captured_at) // 3600000000 + unnest(range(8)))) AS hour_at
    FROM measured WHERE ratio_value IS NOT NULL
)
SELECT {UNIT_KEY}, hour_at, ratio_value, captured_at
FROM nearby WHERE captured_at <= hour_at AND captured_at > hour_at - INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY}, hour_at ORDER BY {READING_ORDER_DESC}) = 1
"""

APPLICANT_GROWTH_SQL = f"""
WITH {MEASURED_CTE},
counts AS (SELECT * FROM measured WHERE applicant_count IS NOT NULL)
SELECT site, captured_at, row_order, major, applicant_count,
    applicant_count - lag(applicant_count) OVER unit AS gained,
    gained / nullif((epoch_us(captured_at) - epoch_us(lag(captured_at) OVER unit)) / 3.6e9, 0) AS per_hour,
    applicant_count - (
        SELECT arg_max(o.applicant_count, (o.captured_at, o.row_order)) FROM counts o
        WHERE {null_safe_equals_sql(UNIT_KEY, "o", "r")} AND o.captured_at <= r.captured_at - INTERVAL 24 HOUR
    ) AS gained_24h
FROM counts r WINDOW unit AS (PARTITION BY {UNIT_KEY} ORDER BY {READING_ORDER})
"""

CLOSING_SURGE_SQL = f"""
WITH {MEASURED_CTE},
units AS (
    SELECT {UNIT_KEY},
        last(ratio_value ORDER BY {READING_ORDER}) FILTER (captured_at <= closes_at - INTERVAL 24 HOUR) AS ratio_before,
        last(ratio_value ORDER BY {READING_ORDER}) AS ratio_final
    FROM measured JOIN sites USING (site) WHERE NOT is_total AND ratio_value IS NOT NULL
    GROUP BY ALL HAVING ratio_before IS NOT NULL AND bool_or(captured_at > closes_at - INTERVAL 24 HOUR)
)
SELECT *, ratio_final / nullif(ratio_before, 0) AS surge,
    rank() OVER (PARTITION BY site ORDER BY ratio_before DESC) AS rank_before,
    rank() OVER (PARTITION BY site ORDER BY ratio_final DESC) AS rank_final
FROM units
"""

DEADLINE_PROFILE_SQL = f"""
WITH {MEASURED_CTE},
counts AS (
    SELECT *, first_value(applicant_count) OVER (unit ORDER BY {READING_ORDER_DESC}) AS final_count
    FROM measured JOIN sites USING (site) WHERE NOT is_total AND applicant_count IS NOT NULL
    WINDOW unit AS (PARTITION BY {UNIT_KEY})
    QUALIFY max(captured_at) OVER unit >= closes_at AND final_count > 0
),
early AS (
    SELECT * FROM (SELECT *, unnest([72, 48, 24, 12, 6, 3, 1]) AS hours_left FROM counts)
    WHERE captured_at <= closes_at - to_hours(hours_left)
    QUALIFY row_number() OVER (PARTITION BY {UNIT_KEY}, hours_left ORDER BY {READING_ORDER_DESC}) = 1
)
SELECT hours_left, count(*) AS units, sum(applicant_count) / sum(final_count) AS pooled_share,
    median(applicant_count / final_count) AS median_share
FROM early GROUP BY hours_left
"""
