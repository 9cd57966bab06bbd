"""Reference SQL for the daily runs: three forecasts, each recomputed from all readings available at run time."""

from collections.abc import Callable

from panelcast.feature_sets import HOURLY
from panelcast.plans.shared_sql import PRICES, hourly_forecast, leaves, build_query

_RUN_DAY_OFFSETS = {"before": -1, "during": 0, "after": 1}


def _uncorrected_panel_sql(name: str) -> str:
    return f"FROM {name}_sums"


def _corrected_panel_sql(name: str) -> str:
    return f"""
    SELECT group_id, measured_at,
           CASE WHEN correction_id IS NULL THEN sums.consumption
                WHEN NOT isnan(winners.consumption) THEN winners.consumption END AS consumption
    FROM {name}_sums sums FULL JOIN (
        SELECT * FROM panel_corrections WHERE issued_at <= (FROM {name}_time) AND measured_at <= (FROM {name}_time)
        QUALIFY row_number() OVER (PARTITION BY group_id, measured_at ORDER BY issued_at DESC, correction_id DESC) = 1
    ) winners USING (group_id, measured_at)"""


def _daily_run_ctes(name: str, day_offset: int, panel_sql: str) -> str:
    return f"""
{name}_time AS (
    SELECT CAST(max(measured_at) AS DATE) + to_hours({24 * day_offset + 6}) AS run_at FROM meter_readings
), {name}_sums AS (
    SELECT group_id, measured_at, sum(if(isnan(consumption), NULL, consumption)) AS consumption
    FROM (SELECT DISTINCT * FROM meter_readings WHERE measured_at IS NOT NULL AND received_at <= (FROM {name}_time))
    GROUP BY ALL
), {name}_panel AS ({panel_sql}),
{hourly_forecast(f"{name}_forecast", f"{name}_panel", f"SELECT max(measured_at) FROM {name}_panel")},
{name}_run AS (
    SELECT (FROM {name}_time) AS run_at, group_id, step, measured_at, prediction AS consumption,
           date_diff('hour', last_time, origin_at) AS hours_behind
    FROM {name}_forecast
    JOIN (SELECT group_id, max(measured_at) AS last_time FROM {name}_panel GROUP BY group_id) USING (group_id)
)"""


def _build_daily_runs_query(build_panel_sql: Callable[[str], str]) -> str:
    return build_query(
        PRICES,
        leaves(HOURLY),
        *(
            _daily_run_ctes(name, day_offset, build_panel_sql(name))
            for name, day_offset in _RUN_DAY_OFFSETS.items()
        ),
        " UNION ALL ".join(f"FROM {name}_run" for name in _RUN_DAY_OFFSETS),
    )


DAILY_FORECASTS = _build_daily_runs_query(_uncorrected_panel_sql)
CORRECTED_DAILY_FORECASTS = _build_daily_runs_query(_corrected_panel_sql)
