"""Input and output locations for jobs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.feature_sets import FeatureSet
from panelcast.models.boosting import load_ensemble
from panelcast.models.ensemble import TreeEnsemble
from panelcast.operators.history import HourlyHistory, MonthlyHistory
from panelcast.operators.panel import build_panel, deduplicate_readings, sum_by_month
from panelcast.operators.prices import deduplicate_prices
from panelcast.operators.splits import HOURLY_CUTOFF
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.filesystem import fingerprint, get_folder_size
from panelcast.sources.schemas import read_input
from panelcast.sources.scratch import create_scratch_folder
from panelcast.sources.table import Table
from panelcast.sources.templates import (
    assign_template_file_names,
    read_template_folder,
    skipped_templates,
    unpack_templates,
)
from panelcast.sources.workbooks import unpack_workbooks

logger = logging.getLogger(__name__)

# Roughly 40 years of hourly prices.
MAX_BROADCAST_PRICE_BYTES = 4 << 20


class Inputs:
    """A folder with one ``<name>.parquet`` per input table, plus the derived views that most jobs use.

    Hours at or after ``cutoff`` are held out from training.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.cutoff = cutoff

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table and validate its schema."""
        return read_input(self.spark, self.path(name), name)

    def fingerprint(self, *names: str) -> str:
        """Return a short fingerprint that changes whenever any of the named tables changes."""
        return fingerprint(self.spark, [self.path(name) for name in names])

    def buckets(self, name: str = "meter_readings") -> BucketSpec:
        """Return a spec for bucketing by group, sized for a table about as large as the named input."""
        return BucketSpec.for_folder(self.spark, self.path(name))

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("meter_readings")

    @cached_property
    def prices(self) -> DataFrame:
        """Spot prices, deduplicated to one per hour."""
        return deduplicate_prices(self.table("spot_prices"))

    @cached_property
    def broadcast_prices(self) -> DataFrame:
        """``prices`` with a broadcast hint if the price files are small, so joins do not shuffle bucketed rows."""
        is_small = (
            get_folder_size(self.spark, self.path("spot_prices"))
            <= MAX_BROADCAST_PRICE_BYTES
        )
        return self.prices.hint("broadcast") if is_small else self.prices

    @cached_property
    def panel(self) -> DataFrame:
        return build_panel(self.readings)

    @cached_property
    def totals(self) -> DataFrame:
        """Monthly totals, aggregated directly from the readings without building the panel."""
        return sum_by_month(deduplicate_readings(self.readings))

    @cached_property
    def hourly(self) -> HourlyHistory:
        return HourlyHistory.from_readings(
            self.readings, prices=self.prices, cutoff=self.cutoff
        )

    @cached_property
    def hourly_for_training(self) -> HourlyHistory:
        """``hourly`` for jobs that join prices to the full history, avoiding a shuffle if the price files are small."""
        return replace(self.hourly, prices=self.broadcast_prices)

    @cached_property
    def monthly(self) -> MonthlyHistory:
        """The monthly history, materialized eagerly because it is small and read several times."""
        return MonthlyHistory(rows=self.totals).stored()

    def stored_model(
        self, features: FeatureSet, path: str | None = None
    ) -> TreeEnsemble:
        """Load one grain's model from ``model_trees``, or from an equivalent table or training output at ``path``."""
        if (
            path
            and (
                model_table := Outputs(self.spark, path).model_table(features)
            ).exists()
        ):
            return load_ensemble(model_table, features)
        trees = read_input(self.spark, path or self.path("model_trees"), "model_trees")
        return TreeEnsemble.from_rows(trees, features)

    def templates(self) -> DataFrame:
        """Read ``submission_templates`` and assign a file name to each template."""
        return assign_template_file_names(self.table("submission_templates"))

    def template_folder(self) -> str:
        """Unpack the ``submission_templates`` table into a scratch folder and return its path."""
        return unpack_templates(
            self.templates(), f"{create_scratch_folder(self.spark)}/templates"
        )

    def workbook_folder(self) -> str:
        """Unpack the ``workbooks`` table into a scratch folder and return its path."""
        return unpack_workbooks(
            self.table("workbooks"), f"{create_scratch_folder(self.spark)}/workbooks"
        )


class Outputs:
    """A folder of output tables. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.output_dir = output_dir or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def table(self, name: str, key: Sequence[str] = (), **layout: Any) -> Table:
        return Table(self.spark, self.path(name), key, **layout)

    def model_table(self, features: FeatureSet) -> Table:
        return self.table(f"{features.grain}_model")

    def progress_table(self, features: FeatureSet) -> Table:
        return self.table(f"{features.grain}_fit_progress")

    def write(self, name: str, df: DataFrame, **properties: Any) -> DataFrame:
        """Overwrite the named table and return the stored rows."""
        return self.table(name).replace(df, **properties)


def load_valid_templates(folder: str, outputs: Outputs) -> DataFrame:
    """Load the valid templates in a folder, recording each skipped file in ``rejected_templates`` with a reason."""
    spark = outputs.spark
    table = outputs.table("rejected_templates")
    if count := table.build_once(
        fingerprint(spark, [folder]), lambda: skipped_templates(spark, folder)
    ).count():
        logger.warning(
            "%d files in %s give no forecast file; %s says why.",
            count,
            folder,
            table.path,
        )
    return read_template_folder(spark, folder)


def record_summary(table: Table, property_name: str, summary: DataFrame) -> None:
    """Log a one-row summary and store it as a table property."""
    metrics = summary.first().asDict()
    formatted_metrics = ", ".join(f"{name}={value}" for name, value in metrics.items())
    logger.info("%s of %s: %s", property_name, table.path, formatted_metrics)
    table.annotate(**{property_name: metrics})
