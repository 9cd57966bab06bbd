"""SQL equivalents of the jobs in ``forecasting``."""

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.plans.shared_sql import (
    PANEL_WITH_GRAIN,
    MONTH_CALENDAR,
    MONTHLY_ROWS,
    PANEL,
    PRICES,
    TOTALS,
    hourly_forecast,
    hourly_rows,
    leaves,
    month_index,
    monthly_forecast,
    scores,
    build_query,
)

_MONTH_GRID = f"""
month_grid AS (
    SELECT group_id, CAST(step AS INT) AS step, {MONTH_CALENDAR}, measured_at
    FROM (
        SELECT *, (SELECT max(measured_at) FROM totals) + to_months(step) AS measured_at
        FROM (SELECT group_id, unnest(range(1, 13)) AS step FROM (SELECT DISTINCT group_id FROM totals))
    )
)"""

_FILLED_PRICES = """
first_day AS (
    SELECT h.measured_at, coalesce(own.eur_per_mwh, earlier.eur_per_mwh) AS eur_per_mwh
    FROM (SELECT (SELECT max(measured_at) FROM panel) + to_hours(unnest(range(1, 25))) AS measured_at) h
    LEFT JOIN prices own ON own.measured_at = h.measured_at
    LEFT JOIN prices earlier ON earlier.measured_at = h.measured_at - INTERVAL 24 HOUR
), filled_prices AS (
    SELECT * FROM first_day
    UNION ALL
    SELECT d.measured_at + INTERVAL 24 HOUR, coalesce(own.eur_per_mwh, d.eur_per_mwh)
    FROM first_day d LEFT JOIN prices own ON own.measured_at = d.measured_at + INTERVAL 24 HOUR
)"""

HOURLY_FUTURE_GRID = build_query(
    PANEL,
    PRICES,
    """
    SELECT group_id, CAST(step AS INT) AS step, measured_at, eur_per_mwh
    FROM (
        SELECT *, (SELECT max(measured_at) FROM panel) + to_hours(step) AS measured_at
        FROM (SELECT group_id, unnest(range(1, 49)) AS step FROM (SELECT DISTINCT group_id FROM panel))
    ) LEFT JOIN prices USING (measured_at)""",
)

MONTHLY_FUTURE_GRID = build_query(
    PANEL, TOTALS, _MONTH_GRID, "SELECT * FROM month_grid"
)

HOURLY_SCORES = build_query(
    PANEL,
    PRICES,
    hourly_rows(),
    scores(HOURLY),
    "SELECT group_id, measured_at, split, consumption, prediction FROM hourly_scores",
)

MONTHLY_SCORES = build_query(
    PANEL,
    TOTALS,
    MONTHLY_ROWS,
    scores(MONTHLY),
    "SELECT group_id, ym_index, split, month_consumption, prediction FROM monthly_scores",
)

HOURLY_FORECAST = build_query(
    PANEL,
    PRICES,
    leaves(HOURLY),
    hourly_forecast(),
    "SELECT group_id, step, measured_at, prediction AS consumption FROM hourly_forecast",
)

MONTHLY_FORECAST = build_query(
    PANEL,
    TOTALS,
    leaves(MONTHLY),
    monthly_forecast(),
    f"""
    SELECT group_id, step, {month_index("measured_at")} AS ym_index, measured_at,
           prediction AS month_consumption
    FROM monthly_forecast""",
)

FORECAST_WITH_FILLED_PRICES = build_query(
    PANEL,
    PRICES,
    _FILLED_PRICES,
    leaves(HOURLY),
    hourly_forecast("unfilled"),
    hourly_forecast("refilled", future_prices="filled_prices"),
    """
    SELECT group_id, step, measured_at, eur_per_mwh AS price_used,
           unfilled.prediction AS plain, refilled.prediction AS filled
    FROM unfilled JOIN refilled USING (group_id, step, measured_at) JOIN filled_prices USING (measured_at)""",
)

REGIONAL_PURCHASES = build_query(
    PANEL,
    PRICES,
    _FILLED_PRICES,
    leaves(HOURLY),
    hourly_forecast(future_prices="filled_prices"),
    PANEL_WITH_GRAIN,
    """
    active AS (
        SELECT group_id, is_monthly, consumption / date_diff('hour', measured_at, covered_until) AS rate
        FROM (
            SELECT *, (SELECT max(measured_at) FROM panel) AS origin FROM grained WHERE consumption IS NOT NULL
            QUALIFY measured_at = max(measured_at) OVER (PARTITION BY group_id)
        )
        WHERE if(is_monthly, date_diff('month', measured_at, origin) <= 1, measured_at > origin - INTERVAL 7 DAY)
    )""",
    """
    SELECT *, consumption * eur_per_mwh AS cost_eur
    FROM (
        SELECT coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown') AS region, measured_at,
               count(*) FILTER (NOT is_monthly) AS hourly_groups, count(*) FILTER (is_monthly) AS monthly_groups,
               count(*) FILTER (is_monthly IS NULL) AS ended_groups,
               sum(CASE is_monthly WHEN true THEN rate WHEN false THEN prediction ELSE 0 END) AS consumption,
               any_value(eur_per_mwh) AS eur_per_mwh
        FROM hourly_forecast JOIN filled_prices USING (measured_at)
        LEFT JOIN active USING (group_id) LEFT JOIN customer_groups USING (group_id)
        GROUP BY 1, 2
    )""",
)

HISTORY_WITH_LOGGED_MONTHS = build_query(
    PANEL,
    TOTALS,
    _MONTH_GRID,
    f"""
    latest_run AS (
        SELECT group_id, {month_index("measured_at")} AS ym_index, avg(prediction) AS prediction
        FROM (SELECT DISTINCT * FROM forecast_log WHERE grain = 'monthly' AND NOT isnan(prediction))
        WHERE origin_at = (SELECT max(origin_at) FROM forecast_log WHERE grain = 'monthly')
        GROUP BY 1, 2
    )""",
    """
    SELECT group_id, ym_index, month_consumption, 'history' AS source FROM totals
    UNION ALL
    SELECT group_id, ym_index, prediction, if(prediction IS NULL, 'open', 'forecast')
    FROM month_grid LEFT JOIN latest_run USING (group_id, ym_index)""",
)

HISTORY_WITH_LOGGED_HOURS = build_query(
    PANEL,
    PRICES,
    """
    SELECT 'history' AS source, group_id, measured_at, consumption, eur_per_mwh
    FROM panel LEFT JOIN prices USING (measured_at)
    UNION ALL BY NAME
    SELECT 'forecast' AS source, group_id, measured_at, if(isnan(prediction), NULL, prediction) AS consumption,
           forecast_id, origin_at
    FROM forecast_log WHERE grain = 'hourly'""",
)
