"""SQL equivalents of the jobs in ``loading``."""

from panelcast.plans.shared_sql import (
    PANEL_WITH_GRAIN,
    PANEL,
    PRICES,
    TOTALS,
    format_iso_timestamp,
    build_query,
    snap_to_zero,
)

_WIDE_SHEETS = r"""
time_parts AS (
    SELECT *, regexp_extract(
        trim(measured_at, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
            || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['date', 'clock', 'seconds']) AS part
    FROM wide_consumption
), sheets AS (
    SELECT * EXCLUDE (part, measured_at),
           TRY_CAST(part.date || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                    || coalesce(nullif(part.seconds, ''), ':00') AS TIMESTAMP) AS measured_at
    FROM time_parts
)"""

PRICED_PANEL = build_query(
    PANEL,
    PRICES,
    """
    SELECT group_id, measured_at, consumption, readings, eur_per_mwh,
           row_number() OVER (PARTITION BY group_id ORDER BY measured_at) AS position
    FROM panel LEFT JOIN prices USING (measured_at)""",
)

PANEL_WITH_ALL_PRICES = build_query(
    PANEL,
    """
    SELECT group_id, measured_at, price_id, consumption, if(isnan(eur_per_mwh), NULL, eur_per_mwh) AS eur_per_mwh
    FROM panel LEFT JOIN spot_prices USING (measured_at)""",
)

INTERPOLATED_PANEL = build_query(
    PANEL,
    """
    neighbours AS (
        SELECT *, lead(consumption) OVER series - consumption AS rise,
               date_diff('hour', measured_at, lead(measured_at) OVER series) AS span
        FROM panel WHERE consumption IS NOT NULL
        WINDOW series AS (PARTITION BY group_id ORDER BY measured_at)
    ), bridges AS (
        SELECT group_id, measured_at + to_hours(elapsed) AS measured_at,
               consumption + rise * elapsed / span AS on_line
        FROM (SELECT *, unnest(range(1, span)) AS elapsed FROM neighbours WHERE span <= 25)
    )""",
    f"""
    SELECT group_id, measured_at, coalesce(consumption, {snap_to_zero("on_line")}) AS consumption,
           CASE WHEN panel.consumption IS NOT NULL THEN 'measured' WHEN on_line IS NULL THEN 'missing'
                WHEN readings IS NULL THEN 'added' ELSE 'filled' END AS state
    FROM panel FULL JOIN bridges USING (group_id, measured_at)""",
)

MONTHLY_TOTALS = build_query(
    PANEL,
    TOTALS,
    """
    SELECT group_id, ym_index, year, month, measured_at AS month_start, month_consumption, measured_times
    FROM totals""",
)

WALL_CLOCK_TIMES = build_query(
    _WIDE_SHEETS,
    f"SELECT row_id, measured_at AS parsed_at, {format_iso_timestamp('measured_at')} AS iso_text FROM sheets",
)

LONG_SHEET_READINGS = build_query(
    _WIDE_SHEETS,
    """
    SELECT row_id, CAST(label[3:] AS BIGINT) AS group_id, sheet_id, measured_at,
           if(isnan(cell), NULL, cell) AS consumption
    FROM sheets UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^g_[0-9]+$')))""",
)

NATIONWIDE_SHEET = build_query(
    _WIDE_SHEETS,
    """
    areas AS (
        SELECT sheet_id, measured_at, avg(if(isnan(COLUMNS('^g_[0-9]+$')), NULL, COLUMNS('^g_[0-9]+$')))
        FROM sheets WHERE measured_at IS NOT NULL GROUP BY 1, 2
    )""",
    """
    SELECT measured_at, sum(COLUMNS('^g_[0-9]+$')) FROM areas
    WHERE list_count([*COLUMNS('^g_[0-9]+$')]) > 0 GROUP BY 1""",
)

PANEL_IN_HOURS = build_query(
    PANEL,
    PANEL_WITH_GRAIN,
    """
    segmented AS (
        SELECT grained.*, coalesce(nullif(lower(trim(segment, ' ')), ''), 'unknown') AS segment
        FROM grained LEFT JOIN customer_groups USING (group_id)
    ), pattern AS (
        SELECT segment, strftime(measured_at, '%u %H') AS slot, avg(consumption) AS weight
        FROM segmented WHERE NOT is_monthly GROUP BY ALL
    ), covered AS (
        SELECT *, strftime(hour_at, '%u %H') AS slot
        FROM (
            SELECT *, unnest(range(measured_at, covered_until, INTERVAL 1 HOUR)) AS hour_at
            FROM segmented WHERE is_monthly
        )
    )""",
    """
    SELECT group_id, measured_at, consumption, 'kept' AS state FROM segmented WHERE NOT is_monthly
    UNION ALL
    SELECT group_id, hour_at,
           consumption * if(min(coalesce(weight, 0)) OVER reading >= 1e-9,
                            weight / sum(weight) OVER reading, 1 / count(*) OVER reading),
           'spread'
    FROM covered LEFT JOIN pattern USING (segment, slot)
    WINDOW reading AS (PARTITION BY group_id, measured_at)""",
)

DESPIKED_PANEL = build_query(
    PANEL,
    PANEL_WITH_GRAIN,
    """
    judged AS (
        SELECT *, median(hourly) OVER near AS level, median(abs(hourly)) OVER week AS scale,
               count(hourly) OVER near AS level_values
        FROM (SELECT *, if(is_monthly, NULL, consumption) AS hourly FROM grained)
        WINDOW near AS (PARTITION BY group_id ORDER BY measured_at
                        RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 2 HOUR FOLLOWING),
               week AS (PARTITION BY group_id ORDER BY measured_at
                        RANGE BETWEEN INTERVAL 84 HOUR PRECEDING AND INTERVAL 84 HOUR FOLLOWING)
    )""",
    f"""
    SELECT group_id, measured_at, {snap_to_zero("consumption")} AS original,
           coalesce(level_values >= 3 AND scale > 1e-9 AND abs(hourly - level) > 2 * scale + 1e-9, false) AS is_spike,
           if(is_spike, {snap_to_zero("level")}, original) AS consumption
    FROM judged""",
)
