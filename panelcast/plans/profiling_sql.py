"""SQL equivalents of the exact (non-approximate) jobs in ``profiling``."""

from panelcast.plans.shared_sql import (
    PANEL,
    PRICES,
    TOTALS,
    month_index,
    build_query,
    snap_to_zero,
)

_HOURLY_VALUES = """
hourly_values AS (
    SELECT * FROM panel p SEMI JOIN panel earlier
        ON earlier.group_id = p.group_id AND earlier.measured_at = p.measured_at - INTERVAL 1 HOUR
    WHERE consumption IS NOT NULL
)"""


def panel_profile_sql(panel: str) -> str:
    return f"""
    SELECT count(*) AS panel_rows, count(*) - count(consumption) AS missing_values,
           count(DISTINCT group_id) AS group_count, min(measured_at) AS first_time,
           max(measured_at) AS last_time, {month_index("max(measured_at)")} AS last_ym_index
    FROM {panel}"""


PANEL_PROFILE = build_query(PANEL, panel_profile_sql("panel"))

SERIES_COVERAGE = build_query(
    PANEL,
    """
    meter_counts AS (
        SELECT group_id, count(DISTINCT meter_id) AS meters
        FROM meter_readings WHERE measured_at IS NOT NULL GROUP BY 1
    )""",
    """
    SELECT group_id, row_number() OVER (ORDER BY group_id) AS series_no, meters, count(*) AS panel_rows,
           count(*) - count(consumption) AS missing_values,
           count(DISTINCT date_trunc('month', measured_at)) AS months,
           min(measured_at) AS first_time, max(measured_at) AS last_time,
           date_diff('hour', last_time, (SELECT max(measured_at) FROM panel)) AS hours_behind,
           panel_rows >= 168 AS hourly_ready, months >= 12 AS monthly_ready
    FROM panel JOIN meter_counts USING (group_id) GROUP BY group_id, meters""",
)

SERIES_GAPS = build_query(
    PANEL,
    """
    stretches AS (
        SELECT group_id, measured_at + INTERVAL 1 HOUR AS gap_start,
               lead(measured_at) OVER (PARTITION BY group_id ORDER BY measured_at) - INTERVAL 1 HOUR AS gap_end
        FROM panel WHERE consumption IS NOT NULL
    )""",
    """
    SELECT s.group_id, gap_start, gap_end, date_diff('hour', gap_start, gap_end) + 1 AS gap_hours,
           count(measured_at) AS null_hours, gap_hours - null_hours AS absent_hours
    FROM stretches s LEFT JOIN panel p ON p.group_id = s.group_id AND measured_at BETWEEN gap_start AND gap_end
    WHERE gap_start <= gap_end GROUP BY 1, 2, 3""",
)

READING_QUALITY = """
    SELECT group_id, count(DISTINCT reading_id) AS readings, count(*) - readings AS resent_rows,
           count(DISTINCT reading_id) FILTER (measured_at IS NULL) AS missing_times,
           count(DISTINCT reading_id) FILTER (consumption IS NULL OR isnan(consumption)) AS missing_values,
           count(DISTINCT reading_id) FILTER (consumption < 0) AS negative_values,
           max(date_sub('hour', measured_at, received_at)) AS longest_delay_hours
    FROM meter_readings GROUP BY 1"""

STUCK_INTERVALS = build_query(
    """
    meter_hours AS (
        SELECT group_id, meter_id, measured_at, sum(consumption) AS total
        FROM (SELECT DISTINCT * FROM meter_readings WHERE measured_at IS NOT NULL AND NOT isnan(consumption))
        GROUP BY ALL HAVING total <> 0
    ), islands AS (
        SELECT *, measured_at - to_hours(row_number() OVER same_value) AS island FROM meter_hours
        WINDOW same_value AS (PARTITION BY group_id, meter_id, total ORDER BY measured_at)
    )""",
    """
    SELECT group_id, meter_id, min(measured_at) AS first_time, max(measured_at) AS last_time,
           count(*) AS hours, total AS consumption
    FROM islands GROUP BY group_id, meter_id, total, island HAVING hours >= 6""",
)

MEDIAN_TOTAL = build_query(
    PANEL,
    TOTALS,
    "SELECT count(*) AS totals, median(month_consumption) AS median_consumption FROM totals",
)

MONTHLY_SPOT_COST = build_query(
    PANEL,
    PRICES,
    _HOURLY_VALUES,
    f"""
    SELECT group_id, {month_index("measured_at")} AS ym_index, count(eur_per_mwh) AS priced_hours,
           count(*) - count(eur_per_mwh) AS unpriced_hours,
           coalesce(sum(consumption) FILTER (eur_per_mwh IS NOT NULL), 0) AS priced_consumption,
           coalesce(sum(consumption * eur_per_mwh), 0) AS cost_eur, avg(eur_per_mwh) AS mean_price
    FROM hourly_values LEFT JOIN prices USING (measured_at) GROUP BY 1, 2""",
)

WEEKLY_LOAD_PROFILE = build_query(
    PANEL,
    _HOURLY_VALUES,
    f"""
    SELECT group_id, CAST(isodow(measured_at) - 1 AS INT) AS dayofweek,
           CAST(hour(measured_at) AS INT) AS hour, count(*) AS observations,
           {snap_to_zero("avg(consumption)")} AS mean_consumption,
           {snap_to_zero("median(consumption)")} AS median_consumption,
           {snap_to_zero("max(consumption)")} AS peak_consumption
    FROM hourly_values GROUP BY 1, 2, 3""",
)
