"""Reference SQL for the final state of the live tables in ``streams``, after all readings are processed."""

from panelcast.feature_sets import HOURLY
from panelcast.plans.shared_sql import (
    LOGGED_FORECASTS,
    PANEL,
    PRICES,
    hourly_rows,
    leaves,
    month_index,
    predicted,
    build_query,
)

FINAL_PANEL = build_query(
    PANEL, PRICES, "SELECT * FROM panel LEFT JOIN prices USING (measured_at)"
)

FINAL_MONTHLY_TOTALS = build_query(
    PANEL,
    f"""
    SELECT group_id, {month_index("measured_at")} AS ym_index,
           coalesce(sum(consumption), 0) AS month_consumption,
           CAST(sum(readings) AS BIGINT) AS readings, max(measured_at) AS last_time
    FROM panel GROUP BY 1, 2""",
)

NEXT_HOUR_PREDICTIONS = build_query(
    PANEL,
    PRICES,
    """
    next_hours AS (SELECT group_id, max(measured_at) + INTERVAL 1 HOUR AS measured_at FROM panel GROUP BY 1),
    extended AS (SELECT group_id, measured_at, consumption FROM panel UNION ALL SELECT *, NULL FROM next_hours)""",
    hourly_rows("extended"),
    leaves(HOURLY),
    f"""
    SELECT group_id, measured_at, {predicted(HOURLY)} AS prediction
    FROM (SELECT * FROM hourly_all SEMI JOIN next_hours USING (group_id, measured_at)) f""",
)

HOURLY_RUN_ERRORS = build_query(
    PANEL,
    LOGGED_FORECASTS,
    """
    SELECT origin_at, group_id, count(*) AS scored_hours, avg(abs(prediction - consumption)) AS mae,
           max(measured_at) AS last_scored_at
    FROM logged JOIN panel USING (group_id, measured_at)
    WHERE grain = 'hourly' AND consumption IS NOT NULL GROUP BY 1, 2""",
)
