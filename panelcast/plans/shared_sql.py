"""Shared common table expressions (CTEs) used to build the jobs' reference SQL."""

from panelcast.feature_sets import HOURLY, MONTHLY, FeatureSet


def build_query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by the final query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def month_index(timestamp: str) -> str:
    return f"CAST(year({timestamp}) * 100 + month({timestamp}) AS INT)"


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.000Z')"


def format_decimal_comma(value: str) -> str:
    return f"coalesce(replace(printf('%.9f', if(isnan({value}), NULL, {value}) + 0.0), '.', ','), 'nan')"


def file_lines(content: str) -> str:
    without_bom = rf"regexp_replace({content}, '^\x{{FEFF}}', '')"
    return rf"list_filter(regexp_split_to_array({without_bom}, '\r?\n'), lambda line: line <> '')"


def label_group_id(label: str) -> str:
    return f"CASE WHEN regexp_full_match({label}, '0|[1-9][0-9]*') THEN TRY_CAST({label} AS BIGINT) END"


HOUR_CALENDAR = f"""
    CAST(hour(measured_at) AS INT) AS hour,
    CAST(isodow(measured_at) - 1 AS INT) AS dayofweek,
    CAST(month(measured_at) AS INT) AS month,
    CAST(year(measured_at) AS INT) AS year,
    CASE WHEN isodow(measured_at) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    {snap_to_zero("sin(2 * pi() * hour(measured_at) / 24)")} AS hour_sin,
    {snap_to_zero("cos(2 * pi() * hour(measured_at) / 24)")} AS hour_cos"""

MONTH_CALENDAR = f"""
    CAST(year(measured_at) AS INT) AS year,
    CAST(month(measured_at) AS INT) AS month,
    {month_index("measured_at")} AS ym_index"""

ERROR_SUMMARY = """
    count(*) AS forecast_rows, count(actual) AS scored_rows,
    avg(abs(prediction - actual)) AS mae, avg(prediction - actual) AS bias"""

PANEL = """
panel AS (
    SELECT group_id, measured_at, sum(if(isnan(consumption), NULL, consumption)) AS consumption,
           count(*) AS readings, max(received_at) AS last_received_at
    FROM (SELECT DISTINCT * FROM meter_readings WHERE measured_at IS NOT NULL)
    GROUP BY ALL
)"""

PANEL_WITH_GRAIN = """
grained AS (
    SELECT group_id, measured_at, consumption,
           consumption IS NOT NULL AND measured_at = date_trunc('month', measured_at)
               AND lag(measured_at) OVER series IS DISTINCT FROM measured_at - INTERVAL 1 HOUR
               AND lead(measured_at) OVER series IS DISTINCT FROM measured_at + INTERVAL 1 HOUR AS is_monthly,
           least(lead(measured_at) OVER series, measured_at + INTERVAL 1 MONTH) AS covered_until
    FROM panel
    WINDOW series AS (PARTITION BY group_id ORDER BY measured_at)
)"""

PRICES = """
prices AS (
    SELECT measured_at, if(isnan(eur_per_mwh), NULL, eur_per_mwh) AS eur_per_mwh
    FROM spot_prices
    QUALIFY row_number() OVER (PARTITION BY measured_at ORDER BY price_id) = 1
)"""

TOTALS = f"""
totals AS (
    SELECT *, {MONTH_CALENDAR},
           lag(month_consumption, 1) OVER series AS lag_1m, lag(month_consumption, 12) OVER series AS lag_12m
    FROM (
        SELECT group_id, CAST(date_trunc('month', measured_at) AS TIMESTAMP) AS measured_at,
               coalesce(sum(consumption), 0) AS month_consumption, count(consumption) AS measured_times
        FROM panel GROUP BY 1, 2
    )
    WINDOW series AS (PARTITION BY group_id ORDER BY measured_at)
)"""

MONTHLY_ROWS = """
monthly_rows AS (
    SELECT *, CASE WHEN ym_index < max(ym_index) OVER () - 6 THEN 'train' ELSE 'valid' END AS split
    FROM totals WHERE lag_1m IS NOT NULL AND lag_12m IS NOT NULL
)"""

HOURLY_COLUMNS = ", ".join(
    ["group_id", "measured_at", "consumption", *HOURLY.names[1:]]
)

LOGGED_FORECASTS = """
logged AS (
    SELECT grain, origin_at, group_id, measured_at, avg(prediction) AS prediction
    FROM (SELECT DISTINCT * FROM forecast_log WHERE NOT isnan(prediction))
    GROUP BY ALL
)"""

LABELS = f"""
headers AS (
    SELECT template_id, grain, string_split({file_lines("content")}[1], ';') AS header
    FROM submission_templates
), labels AS (
    SELECT *, {label_group_id("label")} AS group_id
    FROM (
        SELECT template_id, grain, CAST(generate_subscripts(header, 1) AS INT) AS position,
               unnest(header) AS label
        FROM headers
    )
)"""


def hourly_rows(panel: str = "panel") -> str:
    """Build the ``hourly_all`` (all panel rows with features) and ``hourly_rows`` (complete rows only) CTEs."""
    return f"""
hourly_all AS (
    SELECT group_id, measured_at, consumption, eur_per_mwh, {HOUR_CALENDAR},
           row_number() OVER series AS position,
           lag(consumption, 1) OVER series AS lag_1,
           lag(consumption, 24) OVER series AS lag_24,
           lag(consumption, 168) OVER series AS lag_168,
           lag(eur_per_mwh, 1) OVER series AS price_lag_1,
           lag(eur_per_mwh, 24) OVER series AS price_lag_24,
           CAST(count(consumption) OVER frame AS INT) AS observations,
           CASE WHEN observations >= 12 THEN {snap_to_zero("avg(consumption) OVER frame")} END AS rolling_24h_mean,
           CASE WHEN observations >= 12 THEN {snap_to_zero("stddev(consumption) OVER frame")} END AS rolling_24h_std
    FROM {panel} LEFT JOIN prices USING (measured_at)
    WINDOW series AS (PARTITION BY group_id ORDER BY measured_at),
           frame AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
), hourly_rows AS (
    SELECT *, CASE WHEN measured_at < TIMESTAMP '2024-09-01' THEN 'train' ELSE 'valid' END AS split
    FROM (SELECT {HOURLY_COLUMNS} FROM hourly_all) WHERE COLUMNS(*) IS NOT NULL
)"""


def leaves(features: FeatureSet) -> str:
    """Build the ``<grain>_leaves`` CTE: one row per leaf of the stored model, with its per-feature bounds."""
    initial_bounds = (
        f"CAST('-inf' AS DOUBLE) AS above_{n}, CAST('inf' AS DOUBLE) AS upto_{n}"
        for n in features.names
    )
    child_bounds = (
        f"if(node.feature = '{n}' AND NOT goes_left, greatest(above_{n}, node.threshold), above_{n}),"
        f"if(node.feature = '{n}' AND goes_left, least(upto_{n}, node.threshold), upto_{n})"
        for n in features.names
    )
    grain = features.grain
    return f"""
{grain}_paths AS (
    SELECT round_no, nodes, nodes[1] AS node, {", ".join(initial_bounds)} FROM model_trees WHERE grain = '{grain}'
    UNION ALL
    SELECT round_no, nodes, nodes[1 + if(goes_left, node.left_child, node.right_child)], {", ".join(child_bounds)}
    FROM (SELECT *, unnest([true, false]) AS goes_left FROM {grain}_paths WHERE node.feature IS NOT NULL)
), {grain}_leaves AS MATERIALIZED (
    SELECT * EXCLUDE (nodes, node), node.leaf_value FROM {grain}_paths WHERE node.feature IS NULL
)"""


def leaf_predicate(features: FeatureSet) -> str:
    """Build the predicate that matches feature row ``f`` to a leaf from ``leaves``."""
    names_by_selectivity = dict.fromkeys(
        [*(lag.name for lag in features.lags), *features.names]
    )
    conditions = (
        f"coalesce(f.{n}, 0) > above_{n} AND coalesce(f.{n}, 0) <= upto_{n}"
        for n in names_by_selectivity
    )
    return f"({' AND '.join(conditions)}) IS TRUE"


def predicted(features: FeatureSet) -> str:
    """Build a scalar subquery that returns the stored model's prediction for feature row ``f``."""
    return f"(SELECT sum(leaf_value) FROM {features.grain}_leaves WHERE {leaf_predicate(features)})"


def scores(features: FeatureSet) -> str:
    """Build the ``<grain>_scores`` CTE: complete feature rows with the stored model's ``prediction``."""
    return f"""{leaves(features)},
{features.grain}_scores AS (SELECT *, {predicted(features)} AS prediction FROM {features.grain}_rows f)"""


def hourly_forecast(
    cte_name: str = "hourly_forecast",
    panel: str = "panel",
    origins: str = "SELECT max(measured_at) FROM panel",
    future_prices: str = "prices",
) -> str:
    """Build recursive hourly forecast CTEs that track each group's values and prices as lists, newest first."""
    return f"""
{cte_name}_steps(origin_at, group_id, step, past, past_prices) AS (
    SELECT origin_at, group_id, 0,
           list(consumption ORDER BY measured_at DESC)[:168], list(eur_per_mwh ORDER BY measured_at DESC)[:24]
    FROM {panel} LEFT JOIN prices USING (measured_at) JOIN ({origins}) o(origin_at) ON measured_at <= origin_at
    GROUP BY origin_at, group_id
    UNION ALL
    SELECT origin_at, group_id, step + 1,
           list_prepend({predicted(HOURLY)}, past), list_prepend(eur_per_mwh, past_prices)
    FROM (
        SELECT *, {HOUR_CALENDAR}, past[1] AS lag_1, past[24] AS lag_24, past[168] AS lag_168,
               past_prices[1] AS price_lag_1, past_prices[24] AS price_lag_24,
               CASE WHEN list_count(past[:24]) >= 12 THEN list_avg(past[:24]) END AS rolling_24h_mean,
               CASE WHEN list_count(past[:24]) >= 12 THEN list_stddev_samp(past[:24]) END AS rolling_24h_std
        FROM (SELECT *, origin_at + to_hours(step + 1) AS measured_at FROM {cte_name}_steps WHERE step < 48)
        LEFT JOIN {future_prices} USING (measured_at)
    ) f
), {cte_name} AS (
    SELECT origin_at, group_id, step, origin_at + to_hours(step) AS measured_at, past[1] AS prediction
    FROM {cte_name}_steps WHERE step > 0
)"""


def monthly_forecast(origins: str = "SELECT max(measured_at) FROM totals") -> str:
    """Build recursive monthly forecast CTEs, analogous to ``hourly_forecast``."""
    return f"""
monthly_steps(origin_at, group_id, step, past) AS (
    SELECT origin_at, group_id, 0, list(month_consumption ORDER BY measured_at DESC)
    FROM totals JOIN ({origins}) o(origin_at) ON measured_at <= origin_at
    GROUP BY origin_at, group_id
    UNION ALL
    SELECT origin_at, group_id, step + 1, list_prepend({predicted(MONTHLY)}, past)
    FROM (
        SELECT *, {MONTH_CALENDAR}, past[1] AS lag_1m, coalesce(past[12], past[1]) AS lag_12m
        FROM (SELECT *, origin_at + to_months(step + 1) AS measured_at FROM monthly_steps WHERE step < 12)
    ) f
), monthly_forecast AS (
    SELECT origin_at, group_id, step, origin_at + to_months(step) AS measured_at, past[1] AS prediction
    FROM monthly_steps WHERE step > 0
)"""


def export_lines_cte(forecasts: str) -> str:
    """Build the ``written`` CTE: the exported file's lines for each template and run in ``forecasts``."""
    return f"""
run_times AS (
    SELECT *, row_number() OVER (PARTITION BY grain, origin_at ORDER BY measured_at) AS line_no
    FROM (SELECT DISTINCT grain, origin_at, measured_at FROM {forecasts})
), run_groups AS (
    SELECT DISTINCT grain, origin_at, group_id, true AS is_forecast FROM {forecasts}
), fields AS (
    SELECT template_id, origin_at, 0 AS line_no, position, label AS field
    FROM labels JOIN run_times USING (grain) WHERE run_times.line_no = 1
    UNION ALL
    SELECT template_id, origin_at, line_no, position,
           CASE WHEN label = 'measured_at' THEN {format_iso_timestamp("measured_at")}
                WHEN is_forecast THEN {format_decimal_comma("prediction")} ELSE '0,000000000' END
    FROM labels JOIN run_times USING (grain)
    LEFT JOIN run_groups USING (grain, origin_at, group_id)
    LEFT JOIN {forecasts} USING (grain, origin_at, group_id, measured_at)
), written AS (
    SELECT template_id, origin_at, CAST(line_no AS INT) AS line_no,
           string_agg(field, ';' ORDER BY position) AS line
    FROM fields GROUP BY 1, 2, 3
)"""


def parse_submission_timestamp(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.000Z"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field}[:19] AS TIMESTAMP) END"


SUBMITTED_CELLS = f"""
sent_lines AS (
    SELECT file_id, string_split(lines[1], ';') AS header,
           CAST(generate_subscripts(lines, 1) - 1 AS INT) AS line_no, string_split(unnest(lines), ';') AS fields
    FROM (SELECT file_id, {file_lines("content")} AS lines FROM submission_files)
), sent_fields AS (
    SELECT file_id, line_no, fields[list_position(header, 'measured_at')] AS time_text,
           CAST(generate_subscripts(header, 1) AS INT) AS position,
           unnest(header) AS label, unnest(fields) AS field
    FROM sent_lines WHERE line_no > 0 AND len(fields) = len(header)
), sent_cells AS (
    SELECT file_id, line_no, position, {label_group_id("label")} AS group_id,
           {parse_submission_timestamp("time_text")} AS measured_at,
           CASE WHEN regexp_full_match(field, ' *-?[0-9]+(,[0-9]+)? *')
                THEN CAST(replace(field, ',', '.') AS DOUBLE) END AS prediction
    FROM sent_fields WHERE group_id IS NOT NULL AND measured_at IS NOT NULL
)"""
