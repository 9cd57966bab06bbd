"""Read and validate forecast files: wide, European-format CSVs whose columns vary by file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    element_at,
    exists,
    get,
    hour,
    lit,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.functions.clock import add_hours, month_start, parse_iso_timestamp
from panelcast.functions.numbers import is_decimal_comma, parse_decimal_comma
from panelcast.functions.text import (
    TIME_LABEL,
    file_lines,
    header_labels,
    label_group_id,
    line_fields,
)
from panelcast.operators.joins import salted_join
from panelcast.sources import files


def unpack_submissions(submissions: DataFrame, folder: str) -> str:
    """Write each submission to ``folder`` as a CSV file whose name is prefixed with its id."""
    file_name = files.build_numbered_file_name(
        col("file_id"), col("file_name"), lit(".csv")
    )
    files.write_files(
        submissions.select(file_name.alias("file_name"), "content"), folder
    )
    return folder


def read_submission_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as ``(file_id, content)``; the id is the name's numeric prefix, or else its hash."""
    file_name = col("file_name")
    file_id = coalesce(files.parse_file_number(file_name), xxhash64(file_name))
    return files.read_files(spark, folder).select(
        file_id.alias("file_id"), col("content").cast("string")
    )


def parse_submission_lines(submissions: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per data line, with its ``fields``, timestamp and any rejection ``reason``."""
    passthrough_cols = submissions.drop("content").columns
    labels = line_fields(get("lines", 0))
    with_header = submissions.select(
        *passthrough_cols, file_lines(col("content")).alias("lines")
    ).select(
        *passthrough_cols,
        transform(labels, label_group_id).alias("group_ids"),
        (array_position(labels, TIME_LABEL) - 1).cast("int").alias("time_place"),
        "lines",
    )
    reason = (
        when(col("time_place") < 0, "no_time_column")
        .when(size("fields") != size("group_ids"), "ragged")
        .when(col("measured_at").isNull(), "bad_time")
    )
    return (
        with_header.select(
            *passthrough_cols,
            "group_ids",
            "time_place",
            posexplode("lines").alias("line_no", "line"),
        )
        .where(col("line_no") > 0)
        .withColumn("fields", line_fields(col("line")))
        .withColumn("measured_at", parse_iso_timestamp(get("fields", "time_place")))
        .withColumn("reason", reason)
    )


def explode_submission_cells(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one row per valid line and group column; the prediction is null unless it is a plain number."""
    valid_lines = lines.where(col("reason").isNull())
    exploded_fields = posexplode(arrays_zip("group_ids", "fields")).alias(
        "place", "cell"
    )
    cells = valid_lines.select(
        "file_id", "line_no", "measured_at", *passthrough_cols, exploded_fields
    ).select(
        "file_id",
        "line_no",
        (col("place") + 1).alias("position"),
        col("cell.group_ids").alias("group_id"),
        "measured_at",
        parse_decimal_comma(col("cell.fields")).alias("prediction"),
        *passthrough_cols,
    )
    return cells.where(col("group_id").isNotNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines that ``explode_submission_cells`` filters out, each with its ``reason``."""
    return lines.where(col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )


def validate_submissions(submissions: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per file, with the first failed format check or ``ok`` as its ``status``."""
    expected_headers = templates.select(
        "template_id", "grain", header_labels(col("content")).alias("labels")
    )
    labels = col("labels")
    lines = col("lines")
    rows = col("rows")
    with_lines = files.repartition_files(submissions).withColumn(
        "lines", file_lines(coalesce("content", lit("")))
    )
    joined = salted_join(
        with_lines, expected_headers, "template_id", spread_by="file_id", how="left"
    )
    parsed = joined.withColumn(
        "rows", transform(F.slice(lines, 2, size(lines)), line_fields)
    )
    is_hourly = col("grain") == HOURLY.grain

    def any_field_matches(predicate) -> Column:
        return exists(
            rows, lambda row: array_contains(zip_with(labels, row, predicate), True)
        )

    def parse_row_timestamp(row: Column) -> Column:
        return parse_iso_timestamp(
            element_at(row, array_position(labels, TIME_LABEL).cast("int"))
        )

    def is_in_sequence(row: Column, offset: Column) -> Column:
        start_time = parse_row_timestamp(rows[0])
        expected_hour = add_hours(
            start_time.cast("date").cast("timestamp_ntz"), hour(start_time) + offset
        )
        return parse_row_timestamp(row) == when(is_hourly, expected_hour).otherwise(
            month_start(start_time, offset)
        )

    status = (
        when(labels.isNull(), "no_template")
        .when(size(lines) == 0, "empty")
        .when(
            (line_fields(lines[0]) != labels) | ~array_contains(labels, TIME_LABEL),
            "bad_header",
        )
        .when(exists(rows, lambda row: size(row) != size(labels)), "ragged")
        .when(
            size(rows) != when(is_hourly, HOURLY.horizon).otherwise(MONTHLY.horizon),
            "bad_length",
        )
        .when(
            any_field_matches(
                lambda label, text: (label == TIME_LABEL)
                & parse_iso_timestamp(text).isNull()
            ),
            "bad_time",
        )
        .when(array_contains(transform(rows, is_in_sequence), False), "bad_sequence")
        .when(
            any_field_matches(
                lambda label, text: (label != TIME_LABEL) & ~is_decimal_comma(text)
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    return parsed.select(
        "file_id", status.alias("status"), size(rows).alias("data_lines")
    )
