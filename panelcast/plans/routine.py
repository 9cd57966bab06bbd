"""Recurring jobs that reuse stored state from earlier runs instead of reprocessing all raw readings."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.feature_sets import HOURLY
from panelcast.functions.clock import datetime_to_epoch_day, hours_between, time_literal
from panelcast.operators.panel import build_panel, get_max_timestamp, trim_history
from panelcast.operators.recent_hours import CorrectedRecentHours, RecentHours
from panelcast.operators.stored_panel import StoredPanel
from panelcast.plans.context import Inputs, Outputs
from panelcast.plans.loading import load_panel
from panelcast.sources.arrivals import ArrivalLedger

RUN_TIME = time(6)
_RUN_SCHEMA = (
    "run_at timestamp_ntz, group_id bigint, step int, measured_at timestamp_ntz, consumption double, "
    "hours_behind bigint"
)


class _DailyRuns:
    """Daily runs that ingest readings, then publish a forecast. Each step commits its ``run_at`` with its rows."""

    kind, state_type = "uncorrected", RecentHours

    def __init__(
        self, inputs: Inputs, state: Outputs, outputs: Outputs, model_path: str | None
    ):
        self.prices = inputs.broadcast_prices
        self.model = inputs.stored_model(HOURLY, model_path)
        self.arrivals = ArrivalLedger(
            inputs.spark, inputs.path("meter_readings"), state.path("arrivals")
        )
        self.recent = self.state_type(
            inputs.spark, state.path("recent_hours"), HOURLY, inputs.buckets()
        )
        self.published = outputs.table("forecast_runs", day_of="run_at")
        for table in (self.recent.table, self.published):
            if (stored_kind := table.property("kind", self.kind)) != self.kind:
                raise ValueError(
                    f"{table.path} is from {stored_kind} runs; give {self.kind} runs folders of their own."
                )

    def run(self, run_at: datetime) -> None:
        watermark = self.recent.table.property("run_at")
        previous = watermark and datetime.fromisoformat(watermark)
        if previous and not self._is_published(previous):
            self._publish(previous)
        if self._is_published(run_at):
            return
        if previous and run_at < previous:
            raise ValueError(
                f"The run of {run_at} cannot be made up for after that of {previous}"
            )
        self.recent.add(
            self._changes(previous, run_at), run_at=run_at.isoformat(), kind=self.kind
        )
        self._publish(run_at)

    def forecast_of(self, run_at: datetime) -> DataFrame:
        """Return the forecast for ``run_at``, executing the run first if it has not been published."""
        self.run(run_at)
        return self.published.read(days=[datetime_to_epoch_day(run_at)]).where(
            col("run_at") == time_literal(run_at)
        )

    def _changes(self, previous: datetime | None, run_at: datetime) -> DataFrame:
        # A resent reading keeps its original arrival time, so all its duplicates are ingested by the same run.
        new_readings = self.arrivals.received_between(previous, run_at)
        if previous is None:
            new_readings = trim_history(
                new_readings, get_max_timestamp(new_readings), HOURLY.depth
            )
        return build_panel(new_readings)

    def _is_published(self, run_at: datetime) -> bool:
        return run_at.isoformat() in self.published.property("runs", [])

    def _publish(self, run_at: datetime) -> None:
        last_times = self.recent.last_times()
        origin = last_times.agg(F.max("last_time")).first()[0]
        forecast = self.recent.history(self.prices).forecast(
            self.model, [origin] if origin else []
        )
        run_output = forecast.join(last_times, "group_id").select(
            time_literal(run_at).alias("run_at"),
            *forecast.drop("origin_at").columns,
            hours_between(col("last_time"), col("origin_at")).alias("hours_behind"),
        )
        self.published.append(
            run_output,
            runs=[*self.published.property("runs", []), run_at.isoformat()],
            kind=self.kind,
        )


class _CorrectedDailyRuns(_DailyRuns):
    """Daily runs that ingest newly effective corrections in the same step as the readings."""

    kind, state_type = "corrected", CorrectedRecentHours

    def __init__(
        self, inputs: Inputs, state: Outputs, outputs: Outputs, model_path: str | None
    ):
        super().__init__(inputs, state, outputs, model_path)
        table_name = "panel_corrections"
        effective_at = "greatest(issued_at, measured_at)"
        self.corrections = ArrivalLedger(
            inputs.spark,
            inputs.path(table_name),
            state.path("corrections"),
            table_name,
            effective_at,
        )

    def _changes(self, previous: datetime | None, run_at: datetime) -> DataFrame:
        new_corrections = self.corrections.received_between(previous, run_at)
        return self.recent.with_corrections(
            super()._changes(previous, run_at), new_corrections
        )


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    output_dir: str,
    run_at: datetime,
    model_path: str | None = None,
) -> DataFrame:
    """Ingest the readings received since the last run, append a 48-hour forecast to ``forecast_runs`` and return it.

    The forecast matches a full recompute over all readings received up to ``run_at``, which must already be in the
    input. ``state_dir`` retains only 168 hours per group, and each run reads only the files with new readings.
    ``hours_behind`` is the time from a group's last known hour to the forecast origin.

    Reruns with the same ``run_at`` are idempotent, even after a failure: no reading or published row is duplicated.
    """
    runner = _DailyRuns(
        Inputs(spark, data_dir),
        Outputs(spark, state_dir),
        Outputs(spark, output_dir),
        model_path,
    )
    return runner.forecast_of(run_at)


def corrected_daily_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    output_dir: str,
    run_at: datetime,
    model_path: str | None = None,
) -> DataFrame:
    """Execute a ``daily_forecast_run`` that also ingests the ``panel_corrections`` issued since the last run.

    The forecast matches a full recompute over the panel as corrected at ``run_at``, still using 168 hours of state per
    group. The most recently issued correction overrides an hour's readings, including late arrivals, or inserts the
    hour; one with a missing value nulls it. Corrections are deferred until their hour, or ignored if it is null.
    """
    io_contexts = (
        Inputs(spark, data_dir),
        Outputs(spark, state_dir),
        Outputs(spark, output_dir),
    )
    return _CorrectedDailyRuns(*io_contexts, model_path).forecast_of(run_at)


def daily_forecast_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay ``daily_forecast_run`` at 06:00 on the last measured day and on the days before and after it."""
    return _replay_daily_runs(
        _DailyRuns, Inputs(spark, data_dir), Outputs(spark, output_dir), model_path
    )


def corrected_daily_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Replay ``corrected_daily_run`` at 06:00 on the last measured day and on the days before and after it."""
    return _replay_daily_runs(
        _CorrectedDailyRuns,
        Inputs(spark, data_dir),
        Outputs(spark, output_dir),
        model_path,
    )


def _replay_daily_runs(
    runner_cls: type[_DailyRuns],
    inputs: Inputs,
    outputs: Outputs,
    model_path: str | None,
) -> DataFrame:
    if (max_timestamp := get_max_timestamp(inputs.readings)) is None:
        return inputs.spark.createDataFrame([], _RUN_SCHEMA)
    runner = runner_cls(
        inputs, Outputs(inputs.spark, outputs.path("state")), outputs, model_path
    )
    for day_offset in (-1, 0, 1):
        runner.run(datetime.combine(max_timestamp, RUN_TIME) + timedelta(day_offset))
    return runner.published.read()


def _get_or_load_panel(inputs: Inputs, outputs: Outputs) -> StoredPanel:
    """Return the stored panel, rebuilding it first unless it was built from the current readings and prices."""
    panel = StoredPanel(inputs.spark, outputs.path("panel"))
    if not panel.table.was_built_from(
        inputs.fingerprint("meter_readings", "spot_prices")
    ):
        load_panel(inputs.spark, inputs.data_dir, outputs.output_dir)
    return panel


def stored_panel_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ``panel_profile`` row from statistics that ``load_panel`` collected at write time, without a scan."""
    return _get_or_load_panel(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    ).profile()


def stored_panel_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``hourly_features`` from the panel that ``load_panel`` stored in ``output_dir``, without a shuffle."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history = _get_or_load_panel(inputs, outputs).history(prices=inputs.prices)
    return outputs.write(
        "hourly_features", history.feature_table(), features=HOURLY.names
    )


def stored_panel_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write the ``forecast_hourly`` result from the panel in ``output_dir``, without shuffling the panel."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history = _get_or_load_panel(inputs, outputs).history(prices=inputs.prices)
    forecast = history.forecast(inputs.stored_model(HOURLY, model_path))
    return outputs.write("hourly_forecast", forecast).drop("origin_at")
