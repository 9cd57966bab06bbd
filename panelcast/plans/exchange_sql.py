"""Reference SQL for the jobs in ``exchange``."""

from panelcast.plans.shared_sql import (
    LABELS,
    LOGGED_FORECASTS,
    SUBMITTED_CELLS,
    format_decimal_comma,
    file_lines,
    format_iso_timestamp,
    build_query,
    export_lines_cte,
    parse_submission_timestamp,
)

TEMPLATE_LABELS = build_query(LABELS, "SELECT * FROM labels")

TEMPLATE_COVERAGE = build_query(
    LABELS,
    """
    listed AS (
        SELECT * FROM labels
        LEFT JOIN (SELECT group_id, max(measured_at) AS ends FROM meter_readings GROUP BY 1) USING (group_id)
        WHERE label <> 'measured_at'
    )""",
    """
    SELECT template_id, CAST(count(label) AS INT) AS labels, CAST(count(ends) AS INT) AS matched,
           CAST(count(label) - count(ends) AS INT) AS zero_filled,
           CAST(count(*) FILTER (ends < (SELECT max(measured_at) FROM meter_readings)) AS INT) AS stale,
           coalesce(string_agg(label, ';' ORDER BY position) FILTER (ends IS NULL), '') AS zero_filled_labels
    FROM submission_templates LEFT JOIN listed USING (template_id) GROUP BY 1""",
)

SUBMITTED_FORECASTS = build_query(SUBMITTED_CELLS, "SELECT * FROM sent_cells")

SUBMISSION_STATUS = build_query(
    LABELS,
    SUBMITTED_CELLS,
    f"""
    timed_fields AS (
        SELECT *, {parse_submission_timestamp("time_text")} AS line_time,
               first(line_time) OVER (PARTITION BY file_id ORDER BY line_no) AS first_time
        FROM sent_fields
    ), checks AS (
        SELECT file_id, count(DISTINCT line_no) AS whole_lines,
               bool_and(label <> 'measured_at' OR {parse_submission_timestamp("field")} IS NOT NULL) AS real_times,
               bool_and(line_time = date_trunc('hour', first_time) + to_hours(line_no - 1)) AS by_hour,
               bool_and(line_time = date_trunc('month', first_time) + to_months(line_no - 1)) AS by_month,
               bool_and(label = 'measured_at' OR regexp_full_match(field, '-?[0-9]+,[0-9]{{9}}')) AS numbers
        FROM timed_fields GROUP BY 1
    ), sent AS (
        SELECT file_id, template_id, {file_lines("coalesce(content, '')")} AS lines,
               CAST(greatest(len(lines) - 1, 0) AS INT) AS data_lines
        FROM submission_files
    )""",
    """
    SELECT file_id,
           CASE WHEN header IS NULL THEN 'no_template'
                WHEN len(lines) = 0 THEN 'empty'
                WHEN string_split(lines[1], ';') <> header OR 'measured_at' NOT IN header THEN 'bad_header'
                WHEN coalesce(whole_lines, 0) < data_lines THEN 'ragged'
                WHEN data_lines <> if(grain = 'hourly', 48, 12) THEN 'bad_length'
                WHEN NOT real_times THEN 'bad_time'
                WHEN NOT if(grain = 'hourly', by_hour, by_month) THEN 'bad_sequence'
                WHEN NOT numbers THEN 'bad_number'
                ELSE 'ok' END AS status,
           data_lines
    FROM sent LEFT JOIN headers USING (template_id) LEFT JOIN checks USING (file_id)""",
)

FORECAST_PAGES = build_query(
    LOGGED_FORECASTS,
    """
    paged AS (
        SELECT *, CAST(ceil(dense_rank() OVER run / 112) AS INT) AS page FROM logged
        WINDOW run AS (PARTITION BY grain, origin_at ORDER BY group_id)
    )""",
    """
    SELECT grain, origin_at, page, measured_at, list(group_id ORDER BY group_id) AS group_ids,
           list(prediction ORDER BY group_id) AS predictions
    FROM (SELECT DISTINCT grain, origin_at, page, group_id FROM paged)
    JOIN (SELECT DISTINCT grain, origin_at, page, measured_at FROM paged) USING (grain, origin_at, page)
    LEFT JOIN logged USING (grain, origin_at, group_id, measured_at)
    GROUP BY ALL""",
)

FORECAST_LOG_LINES = f"""
    SELECT DISTINCT forecast_id,
           concat_ws(';', grain, {format_iso_timestamp("origin_at")}, group_id || ',000000000', {format_iso_timestamp("measured_at")},
                     {format_decimal_comma("prediction")}) AS line
    FROM forecast_log"""

EXPORTED_LINES = build_query(
    LOGGED_FORECASTS, LABELS, export_lines_cte("logged"), "SELECT * FROM written"
)
