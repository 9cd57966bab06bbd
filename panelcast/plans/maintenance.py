"""Jobs that update stored tables with incremental merges instead of full rebuilds.

The first run on an ``output_dir`` writes the uncorrected tables. Later runs only merge, provided
the readings and other inputs that those tables were built from are unchanged. The tables are bucketed
by group, so a merge shuffles only the changes, regardless of how many groups they affect.
"""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from panelcast.feature_sets import HOURLY
from panelcast.functions.clock import month_index, time_literal
from panelcast.operators.corrections import (
    correctable,
    merge_corrections,
    refresh_feature_table,
)
from panelcast.operators.forecast_log import (
    SERVING_KEY,
    merge_into_serving,
    read_serving_forecasts,
)
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import (
    MONTH_KEY,
    PANEL_KEY,
    collect_days_in_months,
    filter_by_group_months,
    drop_null_timestamps,
    build_monthly_totals,
    get_null_timestamp_rows,
)
from panelcast.operators.stored_panel import CorrectedPanel
from panelcast.plans.context import Inputs, Outputs
from panelcast.session import run_concurrently

SERVING_BATCHES = 3


class _StoredPanel:
    """The panel table in an output directory and the corrections to merge into it."""

    def __init__(self, inputs: Inputs, outputs: Outputs):
        self.table = outputs.table(
            "corrected_panel", PANEL_KEY, buckets=inputs.buckets(), day_of="measured_at"
        )
        self.fingerprint = inputs.fingerprint("meter_readings")
        self.uncorrected = inputs.panel
        if not self.table.was_built_from(self.fingerprint):
            self.uncorrected = self.table.replace(
                correctable(inputs.panel), built_from=self.fingerprint
            )
        self._outputs = outputs
        self._delivered = inputs.table("panel_corrections")
        self.corrections = drop_null_timestamps(self._delivered)

    def merge(self) -> None:
        """Merge the corrections and quarantine those with a null timestamp."""
        run_concurrently(
            self.table.spark,
            lambda: merge_corrections(self.table, self.corrections),
            lambda: self._outputs.write(
                "rejected_corrections", get_null_timestamp_rows(self._delivered)
            ),
        )


def panel_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel and upsert the corrections; ``outcome`` is ``kept``, ``updated`` or ``inserted``.

    If an hour has several corrections, the most recently issued one is applied. A correction with a
    missing value sets the stored value to null and keeps the row.
    """
    panel = _StoredPanel(Inputs(spark, data_dir), Outputs(spark, output_dir))
    panel.merge()
    return panel.table.read().drop("issued_at")


def corrected_panel_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into a stored panel and return its ``panel_profile`` row without a table scan.

    The row count, missing values, groups and forecast origin are updated from the changed rows at write time,
    so validating a merge does not require scanning the full history.
    """
    inputs = Inputs(spark, data_dir)
    panel = CorrectedPanel(
        spark, Outputs(spark, output_dir).path("profiled_panel"), inputs.buckets()
    )
    if not panel.table.was_built_from(
        fingerprint := inputs.fingerprint("meter_readings")
    ):
        panel.write(inputs.panel, built_from=fingerprint)
    panel.correct(drop_null_timestamps(inputs.table("panel_corrections")))
    return panel.profile()


def hourly_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly features, then rewrite only the rows affected by corrections."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    panel = _StoredPanel(inputs, outputs)
    features = outputs.table(
        "corrected_hourly_features", PANEL_KEY, buckets=inputs.buckets()
    )
    history = HourlyHistory(rows=panel.uncorrected, prices=inputs.broadcast_prices)
    fingerprint = inputs.fingerprint("meter_readings", "spot_prices")
    run_concurrently(
        spark,
        lambda: features.build_once(fingerprint, history.feature_table),
        panel.merge,
    )

    affected_history = replace(
        history, rows=panel.table.read(panel.corrections.select("group_id"))
    )
    refresh_feature_table(features, affected_history, col("correction_id").isNotNull())
    return features.read()


def monthly_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly totals, re-aggregate the corrected months, and return their old and new totals."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    panel = _StoredPanel(inputs, outputs)
    month_buckets = replace(inputs.buckets(), columns=MONTH_KEY)
    uncorrected_table = outputs.table(
        "uncorrected_monthly_totals", MONTH_KEY, buckets=month_buckets
    )
    corrected_table = outputs.table(
        "corrected_monthly_totals", MONTH_KEY, buckets=month_buckets
    )

    def initialize_totals() -> DataFrame:
        initial_totals = uncorrected_table.build_once(
            panel.fingerprint, lambda: build_monthly_totals(panel.uncorrected)
        )
        corrected_table.build_once(panel.fingerprint, lambda: initial_totals)
        return initial_totals

    uncorrected_totals, _ = run_concurrently(spark, initialize_totals, panel.merge)
    ym_index = month_index(col("measured_at")).alias("ym_index")
    timestamp_count = count_distinct("measured_at").alias("corrected_times")
    affected_months = panel.corrections.groupBy("group_id", ym_index).agg(
        timestamp_count
    )
    pruned_panel = panel.table.read(days=collect_days_in_months(panel.corrections))
    corrected_table.upsert(
        build_monthly_totals(
            filter_by_group_months(pruned_panel, panel.table.aligned(affected_months))
        )
    )
    old_totals = uncorrected_totals.select(
        *MONTH_KEY, col("month_consumption").alias("old_total")
    )
    new_totals = corrected_table.read().select(
        *MONTH_KEY, col("month_consumption").alias("new_total")
    )
    return (
        corrected_table.aligned(affected_months)
        .join(old_totals, MONTH_KEY, "left")
        .join(new_totals, MONTH_KEY)
    )


def reforecast_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 48-hour forecast, then recompute it for the groups whose history was corrected.

    The forecast origin is unchanged, so corrections to later hours are ignored.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    model = inputs.stored_model(HOURLY)
    origins = inputs.hourly.origins()
    panel = _StoredPanel(inputs, outputs)
    table = outputs.table(
        "corrected_hourly_forecast", ["group_id", "step"], buckets=inputs.buckets()
    )
    history = HourlyHistory(rows=panel.uncorrected, prices=inputs.broadcast_prices)

    def build_initial_forecast() -> DataFrame:
        revision_defaults = {"previous": col(HOURLY.target), "affected": lit(False)}
        return history.forecast(model, origins).withColumns(revision_defaults)

    fingerprint = inputs.fingerprint("meter_readings", "spot_prices", "model_trees")
    run_concurrently(
        spark,
        lambda: table.build_once(fingerprint, build_initial_forecast),
        panel.merge,
    )
    eligible_corrections = panel.corrections.where(
        col("measured_at") <= time_literal(max(origins, default=None))
    )
    affected_history = replace(
        history, rows=panel.table.read(eligible_corrections.select("group_id"))
    )
    revised_forecast = table.with_stored(affected_history.forecast(model, origins))
    table.upsert(
        revised_forecast.withColumns(
            {"previous": col("stored.previous"), "affected": lit(True)}
        )
    )
    return table.read().drop("origin_at")


def latest_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = SERVING_BATCHES,
) -> DataFrame:
    """Upsert batches of the forecast log, in write order, into a serving table of the latest forecasts.

    For each grain, group and timestamp, keep the latest origin, breaking ties by the last log entry.
    A failed prediction never overwrites an older one.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    log = inputs.table("forecast_log")
    buckets = inputs.buckets("forecast_log")
    serving_table = outputs.table(
        "latest_forecasts", SERVING_KEY, buckets=buckets, day_of="measured_at"
    )
    min_id, max_id = (
        log.agg(F.min("forecast_id"), F.max("forecast_id")).fillna(0).first()
    )
    bounds = [
        min_id + (max_id + 1 - min_id) * batch // batches
        for batch in range(batches + 1)
    ]
    for start, end in pairwise(bounds):
        merge_into_serving(
            serving_table, log.where(col("forecast_id").between(start, end - 1))
        )
    return read_serving_forecasts(serving_table)
