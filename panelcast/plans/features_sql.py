"""Reference SQL for the exact (non-approximate) jobs in ``features``."""

from panelcast.plans.shared_sql import (
    HOUR_CALENDAR,
    HOURLY_COLUMNS,
    MONTHLY_ROWS,
    PANEL,
    PRICES,
    TOTALS,
    hourly_rows,
    month_index,
    build_query,
    snap_to_zero,
)

_HOURLY_CTES = (PANEL, PRICES, hourly_rows())
_MONTHLY_CTES = (PANEL, TOTALS, MONTHLY_ROWS)

READING_CALENDAR = f"""
    SELECT DISTINCT reading_id, {HOUR_CALENDAR}, {month_index("measured_at")} AS ym_index,
           {month_index("measured_at + INTERVAL 1 MONTH")} AS next_ym_index,
           CAST(date_trunc('month', measured_at) AS TIMESTAMP) AS month_start
    FROM meter_readings"""

TARGET_LAGS = build_query(
    *_HOURLY_CTES,
    "SELECT group_id, measured_at, consumption, lag_1, lag_24, lag_168 FROM hourly_all",
)

ROLLING_STATISTICS = build_query(
    *_HOURLY_CTES,
    "SELECT group_id, measured_at, observations, rolling_24h_mean, rolling_24h_std FROM hourly_all",
)

PRICE_LAGS = build_query(
    *_HOURLY_CTES,
    "SELECT group_id, measured_at, eur_per_mwh, price_lag_1, price_lag_24 FROM hourly_all",
)

HOURLY_FEATURES = build_query(
    *_HOURLY_CTES, f"SELECT {HOURLY_COLUMNS} FROM hourly_rows"
)

MONTHLY_FEATURES = build_query(
    *_MONTHLY_CTES,
    "SELECT group_id, year, month, ym_index, lag_1m, lag_12m, month_consumption FROM monthly_rows",
)

FILLED_MONTHLY_LAGS = build_query(
    PANEL,
    TOTALS,
    """
    SELECT group_id, ym_index, month_consumption,
           coalesce(t.lag_1m, median(month_consumption) OVER ()) AS lag_1m,
           coalesce(t.lag_12m, t.lag_1m, median(month_consumption) OVER ()) AS lag_12m,
           CAST(t.lag_1m IS NULL AS INT) + CAST(t.lag_12m IS NULL AS INT) AS filled_lags
    FROM totals t""",
)

INCOMPLETE_ROW_COUNTS = build_query(
    *_HOURLY_CTES,
    """
    reasons AS (
        SELECT group_id,
               CASE WHEN position <= 168 THEN 'warm_up' WHEN consumption IS NULL THEN 'no_target'
                    WHEN lag_1 + lag_24 + lag_168 IS NULL THEN 'no_lag' WHEN observations < 12 THEN 'no_rolling'
                    WHEN eur_per_mwh + price_lag_1 + price_lag_24 IS NULL THEN 'no_price' END AS reason
        FROM hourly_all
    )""",
    """
    SELECT group_id, count(*) AS panel_rows, count(*) FILTER (reason = 'warm_up') AS warm_up,
           count(*) FILTER (reason = 'no_target') AS no_target, count(*) FILTER (reason = 'no_lag') AS no_lag,
           count(*) FILTER (reason = 'no_rolling') AS no_rolling,
           count(*) FILTER (reason = 'no_price') AS no_price, count(*) FILTER (reason IS NULL) AS complete
    FROM reasons GROUP BY 1""",
)

HOURLY_TRAINING_SETS = build_query(
    *_HOURLY_CTES,
    """
    SELECT group_id, measured_at, split,
           [group_id, hour, dayofweek, month, year, is_weekend, hour_sin, hour_cos, lag_1, lag_24, lag_168,
            rolling_24h_mean, rolling_24h_std, eur_per_mwh, price_lag_1, price_lag_24] AS features,
           consumption AS label
    FROM hourly_rows""",
)

MONTHLY_TRAINING_SETS = build_query(
    *_MONTHLY_CTES,
    """
    SELECT group_id, ym_index, split,
           if(date_diff('month', measured_at, max(measured_at) OVER ()) < 6, 'valid', 'train') AS calendar_split,
           [group_id, year, month, ym_index, lag_1m, lag_12m] AS features, month_consumption AS label
    FROM monthly_rows""",
)

NEXT_HOUR_FEATURES = build_query(
    PANEL,
    PRICES,
    """
    extended AS (
        SELECT group_id, measured_at, consumption FROM panel
        UNION ALL
        SELECT DISTINCT group_id, max(measured_at) OVER () + INTERVAL 1 HOUR, NULL FROM panel
    )""",
    hourly_rows("extended"),
    f"""
    SELECT * EXCLUDE (consumption) FROM (SELECT {HOURLY_COLUMNS} FROM hourly_all)
    WHERE measured_at > (SELECT max(measured_at) FROM panel)""",
)

FEATURE_DRIFT = build_query(
    *_HOURLY_CTES,
    f"""
    SELECT split, feature, count(*) AS row_count, {snap_to_zero("avg(value)")} AS mean_value,
           {snap_to_zero("stddev(value)")} AS std_value, {snap_to_zero("min(value)")} AS min_value,
           {snap_to_zero("max(value)")} AS max_value,
           CASE WHEN least(stddev(value), stddev(consumption)) >= 1e-9
                THEN {snap_to_zero("corr(value, consumption)")} END AS target_corr
    FROM hourly_rows
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (group_id, measured_at, consumption, split))))
    GROUP BY 1, 2""",
)
