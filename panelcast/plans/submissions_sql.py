"""Reference SQL for the submissions generated with stored models."""

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.plans.shared_sql import (
    LABELS,
    PANEL,
    PRICES,
    TOTALS,
    hourly_forecast,
    leaves,
    monthly_forecast,
    build_query,
    export_lines_cte,
)

STORED_MODEL_LINES = build_query(
    PANEL,
    PRICES,
    TOTALS,
    LABELS,
    leaves(HOURLY),
    leaves(MONTHLY),
    hourly_forecast(),
    monthly_forecast(),
    """
    forecasts AS MATERIALIZED (
        SELECT 'hourly' AS grain, * FROM hourly_forecast UNION ALL SELECT 'monthly', * FROM monthly_forecast
    )""",
    export_lines_cte("forecasts"),
    "SELECT template_id, line_no, line FROM written",
)
