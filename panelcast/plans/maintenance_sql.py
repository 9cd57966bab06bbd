"""SQL equivalents of the jobs in ``maintenance``, expressed as full rebuilds."""

from panelcast.feature_sets import HOURLY
from panelcast.plans.profiling_sql import panel_profile_sql
from panelcast.plans.shared_sql import (
    HOURLY_COLUMNS,
    PANEL,
    PRICES,
    TOTALS,
    hourly_forecast,
    hourly_rows,
    leaves,
    month_index,
    build_query,
)

_CORRECTED = """
winners AS (
    SELECT * FROM panel_corrections WHERE measured_at IS NOT NULL
    WINDOW hour AS (PARTITION BY group_id, measured_at ORDER BY issued_at DESC, correction_id DESC)
    QUALIFY row_number() OVER hour = 1
), corrected AS (
    SELECT group_id, measured_at,
           CASE WHEN correction_id IS NULL THEN panel.consumption
                WHEN NOT isnan(winners.consumption) THEN winners.consumption END AS consumption,
           correction_id,
           CASE WHEN correction_id IS NULL THEN 'kept' WHEN readings IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM panel FULL JOIN winners USING (group_id, measured_at)
)"""

CORRECTED_PANEL = build_query(PANEL, _CORRECTED, "SELECT * FROM corrected")

CORRECTED_PANEL_PROFILE = build_query(PANEL, _CORRECTED, panel_profile_sql("corrected"))

CORRECTED_HOURLY_FEATURES = build_query(
    PANEL,
    PRICES,
    _CORRECTED,
    hourly_rows("corrected"),
    f"SELECT {HOURLY_COLUMNS} FROM hourly_rows",
)

RESTATED_MONTHS = build_query(
    PANEL,
    TOTALS,
    _CORRECTED,
    f"""
    SELECT group_id, ym_index, corrected_times, month_consumption AS old_total, new_total
    FROM (
        SELECT group_id, {month_index("measured_at")} AS ym_index, count(correction_id) AS corrected_times,
               coalesce(sum(consumption), 0) AS new_total
        FROM corrected GROUP BY 1, 2 HAVING corrected_times > 0
    ) LEFT JOIN totals USING (group_id, ym_index)""",
)

CORRECTED_FORECAST = build_query(
    PANEL,
    PRICES,
    _CORRECTED,
    leaves(HOURLY),
    hourly_forecast("earlier"),
    hourly_forecast("revised", panel="corrected"),
    """
    SELECT group_id, step, measured_at, revised.prediction AS consumption, earlier.prediction AS previous,
           group_id IN (SELECT w.group_id FROM winners w WHERE w.measured_at <= revised.origin_at) AS affected
    FROM revised LEFT JOIN earlier USING (group_id, step, measured_at)""",
)

LATEST_FORECASTS = """
    SELECT grain, group_id, measured_at, origin_at, forecast_id, prediction,
           count(DISTINCT origin_at) OVER cell AS origins
    FROM forecast_log WHERE NOT isnan(prediction)
    WINDOW cell AS (PARTITION BY grain, group_id, measured_at)
    QUALIFY row_number() OVER (cell ORDER BY origin_at DESC, forecast_id DESC) = 1"""
