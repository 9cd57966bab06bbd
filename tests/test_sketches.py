"""Approximate aggregates must be within their stated error bounds of the exact results."""

import numpy as np
import pytest

from panelcast.plans import features, features_sql, loading_sql, profiling
from tests.compare import run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(values, estimates: dict[int, float], rank_error: float):
    sorted_values = np.sort(values)
    ordered_estimates = [estimates[percent] for percent in sorted(estimates)]
    assert ordered_estimates == sorted(ordered_estimates)
    assert (
        sorted_values[0] - 1e-9 <= ordered_estimates[0]
        and ordered_estimates[-1] <= sorted_values[-1] + 1e-9
    )
    for percent, estimate in estimates.items():
        lower_rank, upper_rank = sorted_values.searchsorted(
            [estimate - 1e-9, estimate + 1e-9]
        )
        assert lower_rank <= (percent / 100 + rank_error) * len(sorted_values) + 1
        assert upper_rank >= (percent / 100 - rank_error) * len(sorted_values) - 1


def test_monthly_quantiles(spark, data_dir):
    totals_pdf = run_sql(loading_sql.MONTHLY_TOTALS, data_dir).to_pandas()
    totals_by_period = {str(year): pdf for year, pdf in totals_pdf.groupby("year")} | {
        "all": totals_pdf
    }
    quantiles_pdf = profiling.approx_monthly_quantiles(spark, data_dir).toPandas()
    assert len(quantiles_pdf) == 5 * len(totals_by_period)
    for period, pdf in quantiles_pdf.groupby("period"):
        assert set(pdf.totals) == {len(totals_by_period[period])}
        assert_percentiles(
            totals_by_period[period].month_consumption,
            dict(zip(pdf.percent, pdf.estimate)),
            0.001,
        )


def test_feature_quantiles(spark, data_dir):
    features_pdf = (
        run_sql(features_sql.HOURLY_FEATURES, data_dir)
        .to_pandas()
        .query("measured_at < '2024-09-01'")
    )
    quantiles_pdf = features.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(quantiles_pdf) == 9 * 99
    assert set(quantiles_pdf.row_count) == {len(features_pdf)}
    for name, pdf in quantiles_pdf.groupby("feature"):
        assert_percentiles(
            features_pdf[name], dict(zip(pdf.percent, pdf.estimate)), 0.005
        )


def test_approx_panel_profile(spark, data_dir):
    readings_pdf = run_sql(
        "FROM meter_readings WHERE measured_at IS NOT NULL", data_dir
    ).to_pandas()
    readings_by_period = dict(
        list(readings_pdf.groupby(readings_pdf.measured_at.dt.strftime("%Y-%m")))
    ) | {"all": readings_pdf}
    profile_rows = profiling.approx_panel_profile(spark, data_dir).collect()
    assert len(profile_rows) == len(readings_by_period)
    for period, row_count, first_time, last_time, *estimates in profile_rows:
        pdf = readings_by_period[period]
        assert (row_count, first_time, last_time) == (
            len(pdf),
            pdf.measured_at.min(),
            pdf.measured_at.max(),
        )
        distinct_counts = [
            len(pdf.drop_duplicates(key))
            for key in ("group_id", "meter_id", ["group_id", "measured_at"])
        ]
        assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=2)
