"""Reference SQL for the exact (non-approximate) jobs in ``evaluation``."""

from panelcast.feature_sets import HOURLY, MONTHLY, FeatureSet
from panelcast.plans.shared_sql import (
    ERROR_SUMMARY,
    LOGGED_FORECASTS,
    MONTHLY_ROWS,
    PANEL,
    PRICES,
    SUBMITTED_CELLS,
    TOTALS,
    hourly_forecast,
    hourly_rows,
    leaves,
    month_index,
    monthly_forecast,
    leaf_predicate,
    scores,
    build_query,
)

_HOURLY_SCORE_CTES = (PANEL, PRICES, hourly_rows(), scores(HOURLY))
_ALL_SCORE_CTES = (*_HOURLY_SCORE_CTES, TOTALS, MONTHLY_ROWS, scores(MONTHLY))


def _with_actuals(predictions_table: str) -> str:
    return f"""
    compared AS (
        SELECT f.*, if(grain = 'hourly', consumption, month_consumption) AS actual
        FROM {predictions_table} f
        LEFT JOIN panel p ON p.group_id = f.group_id AND p.measured_at = f.measured_at
        LEFT JOIN totals t ON t.group_id = f.group_id AND t.measured_at = date_trunc('month', f.measured_at)
    )"""


def _errors_by_round(features: FeatureSet) -> str:
    return f"""
    SELECT '{features.grain}' AS grain, round_no, split,
           sum(leaf_value) OVER (PARTITION BY group_id, measured_at ORDER BY round_no)
               - {features.target} AS error
    FROM {features.grain}_rows f JOIN {features.grain}_leaves ON {leaf_predicate(features)}"""


def _method_error(features: FeatureSet, method: str) -> str:
    error_expr = f"{'prediction' if method == 'model' else method} - {features.target}"
    return f"""
    SELECT '{features.grain}' AS grain, '{method}' AS method, count(*) AS valid_rows,
           avg(abs({error_expr})) AS mae, avg({error_expr}) AS bias
    FROM {features.grain}_scores WHERE split = 'valid'"""


HOURLY_BACKTEST = build_query(
    PANEL,
    PRICES,
    leaves(HOURLY),
    hourly_forecast(
        origins="SELECT max(measured_at) - to_hours(unnest([48, 216, 384, 552])) FROM panel"
    ),
    f"""
    SELECT origin_at, step, {ERROR_SUMMARY}
    FROM hourly_forecast LEFT JOIN (SELECT *, consumption AS actual FROM panel) USING (group_id, measured_at)
    GROUP BY 1, 2""",
)

MONTHLY_BACKTEST = build_query(
    PANEL,
    TOTALS,
    leaves(MONTHLY),
    monthly_forecast(
        origins="SELECT max(measured_at) - to_months(unnest([12, 15, 18])) FROM totals"
    ),
    f"""
    SELECT {month_index("origin_at")} AS origin_ym, step, {ERROR_SUMMARY}
    FROM monthly_forecast
    LEFT JOIN (SELECT *, month_consumption AS actual FROM totals) USING (group_id, measured_at)
    GROUP BY 1, 2""",
)

ERRORS_BY_ROUND = build_query(
    *_ALL_SCORE_CTES,
    f"errors AS ({_errors_by_round(HOURLY)} UNION ALL {_errors_by_round(MONTHLY)})",
    """
    SELECT grain, round_no, avg(abs(error)) FILTER (split = 'train') AS train_mae,
           avg(abs(error)) FILTER (split = 'valid') AS valid_mae,
           valid_mae IS NOT NULL
               AND row_number() OVER (PARTITION BY grain ORDER BY valid_mae, round_no) = 1 AS is_best
    FROM model_trees LEFT JOIN errors USING (grain, round_no) GROUP BY 1, 2""",
)

NAIVE_RULE_ERRORS = build_query(
    *_ALL_SCORE_CTES,
    " UNION ALL ".join(
        [
            _method_error(HOURLY, name)
            for name in ("model", "lag_1", "lag_24", "lag_168", "rolling_24h_mean")
        ]
        + [_method_error(MONTHLY, name) for name in ("model", "lag_1m", "lag_12m")]
    ),
)

ERROR_BREAKDOWN = build_query(
    *_HOURLY_SCORE_CTES,
    """
    memberships AS (
        SELECT prediction, consumption, unnest(['group', 'region', 'segment', 'product', 'all']) AS dimension,
               unnest([CAST(group_id AS TEXT), region, segment, product, 'all']) AS name
        FROM hourly_scores LEFT JOIN customer_groups USING (group_id) WHERE split = 'valid'
    )""",
    """
    SELECT dimension, coalesce(nullif(lower(trim(name, ' ')), ''), 'unknown') AS member,
           count(*) AS valid_rows, avg(abs(prediction - consumption)) AS mae,
           sum(abs(prediction - consumption)) / nullif(sum(abs(consumption)), 0) AS relative_error
    FROM memberships GROUP BY 1, 2""",
)

RESIDUAL_ANOMALIES = build_query(
    *_HOURLY_SCORE_CTES,
    """
    usual AS (
        SELECT group_id, avg(consumption - prediction) AS mean, stddev(consumption - prediction) AS spread
        FROM hourly_scores GROUP BY 1
    )""",
    """
    SELECT group_id, measured_at, consumption, prediction, (consumption - prediction - mean) / spread AS z_score
    FROM hourly_scores JOIN usual USING (group_id) WHERE spread >= 1e-9 AND abs(z_score) > 4""",
)

LOGGED_FORECASTS_WITH_ACTUALS = build_query(
    PANEL,
    TOTALS,
    LOGGED_FORECASTS,
    _with_actuals("logged"),
    """
    SELECT *, CAST(if(grain = 'hourly', date_sub('hour', origin_at, measured_at),
                      date_diff('month', origin_at, measured_at)) AS INT) AS step
    FROM compared""",
)

ERROR_BY_STEP = f"SELECT grain, step, {ERROR_SUMMARY} FROM ({LOGGED_FORECASTS_WITH_ACTUALS}) GROUP BY 1, 2"

SUBMISSION_SCORES = build_query(
    PANEL,
    TOTALS,
    SUBMITTED_CELLS,
    """
    graded AS (
        SELECT file_id, grain, group_id, measured_at, prediction
        FROM submission_files JOIN submission_templates USING (template_id) LEFT JOIN sent_cells USING (file_id)
    )""",
    _with_actuals("graded"),
    """
    SELECT file_id, grain, count(group_id) AS cells, count(prediction - actual) AS scored_cells,
           avg(abs(prediction - actual)) AS mae
    FROM compared GROUP BY 1, 2""",
)
