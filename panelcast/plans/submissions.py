"""End-to-end pipelines that produce forecast files from readings or workbooks.

Each stage's output is stored with a fingerprint of the run's inputs and settings. A restarted
run skips completed stages and recomputes them if the fingerprint has changed.
Within a stage, training resumes after the last checkpointed boosting round.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    col,
    element_at,
    inline,
    lit,
    size,
    when,
)

from panelcast.feature_sets import HOURLY, MONTHLY, FeatureSet
from panelcast.functions.clock import format_iso_timestamp
from panelcast.functions.text import TIME_LABEL, line_fields
from panelcast.models.boosting import BoostingSettings, TrainedModel
from panelcast.models.ensemble import TreeEnsemble
from panelcast.operators.evaluation import validation_report
from panelcast.operators.export import render_submissions
from panelcast.operators.history import History, MonthlyHistory
from panelcast.operators.panel import sum_by_month
from panelcast.operators.splits import HOURLY_CUTOFF
from panelcast.operators.stored_panel import StoredPanel
from panelcast.plans.context import (
    Inputs,
    Outputs,
    load_valid_templates,
    record_summary,
)
from panelcast.plans.training import train_with_saves
from panelcast.plans.workbooks import load_workbook_folder
from panelcast.session import run_concurrently
from panelcast.sources.eu_csv import read_line_files, write_line_files
from panelcast.sources.filesystem import fingerprint
from panelcast.sources.templates import unpack_templates
from panelcast.sources.workbooks import unpack_workbooks

_VALIDATION_TYPES = {
    "train_rows": "bigint",
    "valid_rows": "bigint",
    "valid_mae": "double",
    "baseline_mae": "double",
}


@dataclass(frozen=True)
class _Run:
    """Resumable pipeline stages. Inputs are passed as callables, so skipped stages never evaluate them."""

    outputs: Outputs
    fingerprint: str

    def forecast(
        self, features: FeatureSet, build_forecast: Callable[[], DataFrame]
    ) -> DataFrame:
        """Store one grain's long-format forecast and return it with the schema required for export."""
        forecast_df = self.outputs.table(f"{features.grain}_forecast").build_once(
            self.fingerprint, build_forecast
        )
        renamed_df = forecast_df.withColumnRenamed(features.target, "prediction")
        return renamed_df.withColumn("grain", lit(features.grain))

    def model(
        self,
        features: FeatureSet,
        get_history: Callable[[], History],
        settings: BoostingSettings,
    ) -> TreeEnsemble:
        """Train, save and validate one grain's model, and return the saved ensemble.

        An empty training set is an error, unless there are also no groups to forecast.
        """
        table = self.outputs.model_table(features)
        if not table.was_built_from(self.fingerprint):
            features_df, model = train_with_saves(get_history(), settings, self.outputs)
            if not model.train_rows and get_history().rows.isEmpty():
                return model.ensemble
            model.save(table)
            record_summary(table, "validation", validation_report(features_df, model))
            table.annotate(built_from=self.fingerprint)
        return TrainedModel.load(table, features).ensemble

    def validation(self, features: FeatureSet) -> dict[str, Any]:
        table = self.outputs.model_table(features)
        return (
            table.properties()["validation"]
            if table.was_built_from(self.fingerprint)
            else {}
        )

    def write_files(
        self, forecasts_df: DataFrame, templates_df: DataFrame
    ) -> DataFrame:
        """Write one file per template, named after the template, and return the file listing."""
        return write_line_files(
            render_submissions(forecasts_df, templates_df),
            self.outputs.path("submissions"),
        )

    def read_lines(self, listing_df: DataFrame) -> DataFrame:
        return read_line_files(listing_df, self.outputs.path("submissions"))

    def read_cells(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files from disk and return one row per data line and group label."""
        lines_df = self.read_lines(listing_df).where(col("line_no") > 0)
        cells_df = lines_df.select(
            "template_id",
            col("line_no").alias("step"),
            format_iso_timestamp(element_at("times", col("line_no"))).alias(
                "measured_at"
            ),
            inline(
                arrays_zip(
                    col("columns").alias("of"), line_fields(col("line")).alias("cell")
                )
            ),
        )
        return cells_df.where(col("of.label") != TIME_LABEL).select(
            "template_id",
            "step",
            "of.position",
            "of.label",
            "measured_at",
            "of.zero_filled",
            "cell",
        )


def hourly_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    cutoff: datetime = HOURLY_CUTOFF,
) -> DataFrame:
    """Train on the readings, forecast 48 hours and write a file per hourly template; return its cells.

    The model, its validation error and the long-format forecast for all groups are stored alongside the files.
    The result is read back from the files: one row per template, step and group label.
    """
    inputs = Inputs(spark, data_dir, cutoff)
    outputs = Outputs(spark, output_dir)
    templates_df = (
        load_valid_templates(template_dir, outputs)
        if template_dir
        else inputs.templates()
    )
    run = _Run(
        outputs,
        f"{inputs.fingerprint('meter_readings', 'spot_prices')} {settings} {cutoff}",
    )
    model = run.model(HOURLY, lambda: inputs.hourly, settings)
    forecast_df = run.forecast(HOURLY, lambda: inputs.hourly.forecast(model))
    return run.read_cells(run.write_files(forecast_df, templates_df))


def monthly_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on the readings, forecast 12 months and write a file per monthly template; return its cells.

    The model, its validation error and the long-format forecast for all groups are stored alongside the files.
    The result is read back from the files: one row per template, step and group label.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    templates_df = (
        load_valid_templates(template_dir, outputs)
        if template_dir
        else inputs.templates()
    )
    run = _Run(outputs, f"{inputs.fingerprint('meter_readings')} {settings}")
    model = run.model(MONTHLY, lambda: inputs.monthly, settings)
    forecast_df = run.forecast(MONTHLY, lambda: inputs.monthly.forecast(model))
    return run.read_cells(run.write_files(forecast_df, templates_df))


def stored_model_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run batch inference for both grains with stored models, write all files and return their lines.

    ``model_path`` is a Parquet table of trees or the output directory of the training jobs. Both long-format
    forecasts are stored alongside the files. Line 0 of each file is its template's header.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    templates_df = (
        load_valid_templates(template_dir, outputs)
        if template_dir
        else inputs.templates()
    )
    trees_path = model_path or inputs.path("model_trees")
    source_paths = [
        inputs.path("meter_readings"),
        inputs.path("spot_prices"),
        trees_path,
    ]
    run = _Run(outputs, fingerprint(spark, source_paths))
    hourly_model, monthly_model = (
        inputs.stored_model(features, trees_path) for features in (HOURLY, MONTHLY)
    )
    hourly_df, monthly_df = run_concurrently(
        spark,
        lambda: run.forecast(HOURLY, lambda: inputs.hourly.forecast(hourly_model)),
        lambda: run.forecast(MONTHLY, lambda: inputs.monthly.forecast(monthly_model)),
    )
    listing_df = run.write_files(hourly_df.unionByName(monthly_df), templates_df)
    return run.read_lines(listing_df).select("template_id", "line_no", "line")


def forecast_workbooks(
    spark: SparkSession,
    workbook_dir: str,
    template_dir: str,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    cutoff: datetime = HOURLY_CUTOFF,
) -> DataFrame:
    """Train and save both models from a directory of workbooks, then write a forecast file per template.

    Returns one row per written file, with its shape, its horizon and its model's validation error.
    """
    outputs = Outputs(spark, output_dir)
    templates_df = load_valid_templates(template_dir, outputs)
    input_hash = fingerprint(spark, [workbook_dir])
    panel = StoredPanel(spark, outputs.path("panel"))
    if not panel.table.was_built_from(input_hash):
        load_workbook_folder(spark, workbook_dir, output_dir)
        panel.table.annotate(built_from=input_hash)

    run = _Run(outputs, f"{input_hash} {settings} {cutoff}")

    def train_and_forecast(history: History) -> DataFrame:
        model = run.model(history.features, lambda: history, settings)
        return run.forecast(history.features, lambda: history.forecast(model))

    hourly_history = panel.history(prices=outputs.table("prices").read(), cutoff=cutoff)
    totals_df = outputs.table("panel_by_month").build_once(
        input_hash, lambda: sum_by_month(hourly_history.rows)
    )
    hourly_df, monthly_df = run_concurrently(
        spark,
        lambda: train_and_forecast(hourly_history),
        lambda: train_and_forecast(MonthlyHistory(rows=totals_df)),
    )
    listing_df = run.write_files(hourly_df.unionByName(monthly_df), templates_df)
    return _describe_files(listing_df, run.validation(HOURLY), run.validation(MONTHLY))


def _describe_files(
    listing_df: DataFrame, hourly: dict[str, Any], monthly: dict[str, Any]
) -> DataFrame:
    validation_cols = [
        when(col("grain") == HOURLY.grain, hourly.get(name))
        .otherwise(monthly.get(name))
        .cast(dtype)
        .alias(name)
        for name, dtype in _VALIDATION_TYPES.items()
    ]
    return listing_df.select(
        "template_id",
        "grain",
        size("times").alias("data_lines"),
        size("columns").alias("labels"),
        size(array_remove("columns.zero_filled", False)).alias("zero_filled"),
        format_iso_timestamp(array_min("times")).alias("first_time"),
        format_iso_timestamp(array_max("times")).alias("last_time"),
        *validation_cols,
    )


def workbooks_to_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    cutoff: datetime = HOURLY_CUTOFF,
) -> DataFrame:
    """Unpack the workbook and template tables into directories and run ``forecast_workbooks`` on them."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    input_hash = inputs.fingerprint("workbooks", "submission_templates")
    input_dirs = run_concurrently(
        spark,
        lambda: unpack_workbooks(
            inputs.table("workbooks"), outputs.path(f"inbox/{input_hash}/workbooks")
        ),
        lambda: unpack_templates(
            inputs.templates(), outputs.path(f"inbox/{input_hash}/templates")
        ),
    )
    return forecast_workbooks(spark, *input_dirs, outputs.output_dir, settings, cutoff)
