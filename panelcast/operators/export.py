"""Pivot long-format forecasts into the wide files defined by templates.

No table with a column for every group is ever built. Each template's labels are joined only to their
own groups' forecasts, so a task holds one file at a time and files are built in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.functions.clock import format_iso_timestamp
from panelcast.functions.numbers import MISSING_TEXT, ZERO_TEXT, decimal_comma
from panelcast.functions.text import SEPARATOR, TIME_LABEL
from panelcast.operators.forecast_log import RUN_KEY
from panelcast.operators.joins import salted_join
from panelcast.sources.scratch import materialize
from panelcast.sources.templates import parse_template_labels


def render_submissions(forecasts: DataFrame, templates: DataFrame) -> DataFrame:
    """Render each file's ``lines``: one row per template and run of its grain, skipping headerless templates.

    ``forecasts`` has one ``prediction`` per grain, ``origin_at``, group and timestamp; it is read twice.
    Labels with no matching forecast group are zero-filled, and a matched group's missing timestamps are
    written as ``nan``. ``columns`` describes each label and ``times`` lists the data lines' timestamps.
    """
    runs = materialize(
        forecasts.groupBy(RUN_KEY).agg(
            sort_array(collect_set("measured_at")).alias("times")
        )
    )
    values_by_time = map_from_entries(
        collect_list(struct("measured_at", decimal_comma(col("prediction"))))
    )
    series = forecasts.groupBy(*RUN_KEY, "group_id").agg(
        values_by_time.alias("by_time")
    )

    labels = salted_join(
        parse_template_labels(templates),
        runs.select(RUN_KEY),
        "grain",
        spread_by="template_id",
    )
    # Every template has labels without a group ID. Exclude them from the join to avoid null-key skew.
    has_group_id = col("group_id").isNotNull()
    joined_df = labels.where(has_group_id).join(series, [*RUN_KEY, "group_id"], "left")
    is_zero_filled = (col("label") != TIME_LABEL) & col("by_time").isNull()
    column = struct("position", "label", is_zero_filled.alias("zero_filled"), "by_time")
    sorted_columns = array_sort(
        collect_list(column), lambda left, right: left["position"] - right["position"]
    )
    file_key = ["template_id", "file_name", *RUN_KEY]
    files_df = (
        joined_df.unionByName(labels.where(~has_group_id), allowMissingColumns=True)
        .groupBy(file_key)
        .agg(sorted_columns.alias("columns"))
        .transform(salted_join, runs, RUN_KEY, spread_by="template_id")
    )

    def render_line(time: Column) -> Column:
        def render_cell(entry: Column) -> Column:
            fallback = when(entry["zero_filled"], ZERO_TEXT).when(
                entry["label"] == TIME_LABEL, format_iso_timestamp(time)
            )
            return coalesce(entry["by_time"][time], fallback, lit(MISSING_TEXT))

        return array_join(transform("columns", render_cell), SEPARATOR)

    lines = array_prepend(
        transform("times", render_line), array_join("columns.label", SEPARATOR)
    )
    column_metadata = transform("columns", lambda entry: entry.dropFields("by_time"))
    return files_df.select(
        *file_key, "times", lines.alias("lines"), column_metadata.alias("columns")
    )


def coverage(templates: DataFrame, readings: DataFrame) -> DataFrame:
    """Report, per template, the labels that would be zero-filled or forecast from stale history."""
    last_times = (
        readings.groupBy("group_id")
        .agg(F.max("measured_at").alias("last_time"))
        .dropna()
    )
    origin = last_times.agg(F.max("last_time")).scalar()
    labels = parse_template_labels(templates).where(col("label") != TIME_LABEL)
    flagged_df = labels.join(last_times, "group_id", "left").withColumn(
        "is_stale", col("last_time") < origin
    )
    is_unmatched = col("label").isNotNull() & col("last_time").isNull()
    unmatched_labels = sort_array(
        collect_list(when(is_unmatched, struct("position", "label")))
    )
    return (
        flagged_df.unionByName(
            templates.select("template_id"), allowMissingColumns=True
        )
        .groupBy("template_id")
        .agg(
            count("label").cast("int").alias("labels"),
            count("last_time").cast("int").alias("matched"),
            count_if(is_unmatched).cast("int").alias("zero_filled"),
            count_if("is_stale").cast("int").alias("stale"),
            array_join(unmatched_labels["label"], SEPARATOR).alias(
                "zero_filled_labels"
            ),
        )
    )
