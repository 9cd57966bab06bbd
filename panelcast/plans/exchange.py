"""Import and export jobs for externally shared files: templates, forecast files and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, translate

from panelcast.functions.text import CRLF, SEPARATOR
from panelcast.operators.export import coverage, render_submissions
from panelcast.operators.forecast_log import RUN_KEY, deduplicate_forecasts
from panelcast.operators.panel import PANEL_KEY
from panelcast.operators.reshape import pivot_pages
from panelcast.plans.context import Inputs, Outputs, load_valid_templates
from panelcast.session import run_concurrently
from panelcast.sources import eu_csv, submissions
from panelcast.sources.scratch import materialize, create_scratch_folder
from panelcast.sources.table import VersionedFolder
from panelcast.sources.templates import parse_template_labels


def template_scan(
    spark: SparkSession,
    data_dir: str,
    template_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List the header labels of every template file, in order, with their group ids."""
    folder = template_dir or Inputs(spark, data_dir).template_folder()
    return parse_template_labels(
        load_valid_templates(folder, Outputs(spark, output_dir))
    ).drop("file_name")


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per template, the columns that would be zero-filled or forecast from stale history."""
    inputs = Inputs(spark, data_dir)
    return coverage(inputs.templates(), inputs.readings)


def submission_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    submission_dir: str | None = None,
) -> DataFrame:
    """Ingest a folder of forecast files into a long-format table and quarantine invalid lines.

    Returns one row per file, line and group column. Each line must have as many fields as the header
    and a valid timestamp.
    """
    outputs = Outputs(spark, output_dir)
    folder = submission_dir or submissions.unpack_submissions(
        Inputs(spark, data_dir).table("submission_files"),
        f"{create_scratch_folder(spark)}/submissions",
    )
    lines = submissions.parse_submission_lines(
        submissions.read_submission_folder(spark, folder)
    )
    forecasts, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            "submitted_forecasts", submissions.explode_submission_cells(lines)
        ),
        lambda: outputs.write("rejected_lines", submissions.rejected_lines(lines)),
    )
    return forecasts


def submission_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every forecast file against its template and the output format.

    ``status`` is the first match in this order: no_template, empty, bad_header, ragged, bad_length,
    bad_time, bad_sequence, bad_number, ok.
    """
    inputs = Inputs(spark, data_dir)
    return submissions.validate_submissions(
        inputs.table("submission_files"), inputs.templates()
    )


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each logged run to one row per timestamp with a value per group, in pages of 112 groups.

    Paging bounds the row width regardless of the number of groups. ``group_ids`` and ``predictions``
    are parallel arrays, with a null prediction where a group has no value at that timestamp.
    """
    forecasts = deduplicate_forecasts(Inputs(spark, data_dir).table("forecast_log"))
    return pivot_pages(forecasts, RUN_KEY, "prediction").withColumnRenamed(
        "values", "predictions"
    )


def eu_csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_end: str = CRLF,
) -> DataFrame:
    """Publish the forecast log as a folder of European-format CSV files and return each entry's CSV line.

    A rerun replaces the folder atomically; use ``VersionedFolder.current_folder`` to locate the current
    version.
    """
    columns = [*RUN_KEY, *PANEL_KEY, "prediction"]
    forecasts = (
        Inputs(spark, data_dir)
        .table("forecast_log")
        .select("forecast_id", *columns)
        .distinct()
    )
    formatted_df = materialize(
        forecasts.select(
            "forecast_id", *eu_csv.format_eu_columns(forecasts.select(columns))
        )
    )
    folder = VersionedFolder(spark, Outputs(spark, output_dir).path("forecast_log_csv"))
    folder.publish(
        lambda path: eu_csv.write_eu_csv(formatted_df.select(columns), path, line_end)
    )
    return formatted_df.select(
        "forecast_id", concat_ws(SEPARATOR, *columns).alias("line")
    )


def export_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
    line_end: str = CRLF,
) -> DataFrame:
    """Write one forecast file per template and logged run of the same grain, and return the written lines.

    Columns follow the template. Labels with no matching forecast group are zero-filled, and a group with
    no forecast for a timestamp is written as ``nan``. Files are named after their origin and template.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    folder = outputs.path("submissions")
    forecasts, templates = run_concurrently(
        spark,
        lambda: materialize(deduplicate_forecasts(inputs.table("forecast_log"))),
        lambda: load_valid_templates(template_dir or inputs.template_folder(), outputs),
    )
    origin = translate(col("origin_at").cast("string"), " -:", "T")
    rendered_df = render_submissions(forecasts, templates).select(
        "template_id",
        "origin_at",
        concat_ws("_", origin, "file_name").alias("file_name"),
        "lines",
    )
    manifest = eu_csv.write_line_files(rendered_df, folder, line_end)
    return eu_csv.read_line_files(manifest, folder, line_end).drop(
        "file_name", "written"
    )
