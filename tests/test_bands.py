"""Tests for forecast bands, which use one quantile sketch per prediction bin and add hourly prices without a shuffle."""

from panelcast.models import bands
from tests.builders import create_df, hour

ERRORS_SCHEMA = "point double, error double"


def test_empty_bin_falls_back_to_global_percentiles(spark):
    errors = create_df(
        spark,
        ERRORS_SCHEMA,
        [(0.5 if i <= 10 else 2.5, float(i)) for i in range(1, 21)],
    )
    assert bands._compute_error_percentiles(errors, [1.0]) == [[1, 5, 9], [11, 15, 19]]
    assert bands._compute_error_percentiles(errors, [1.0, 2.0]) == [
        [1, 5, 9],
        [2, 10, 18],
        [11, 15, 19],
    ]
    assert bands._compute_error_percentiles(
        create_df(spark, ERRORS_SCHEMA, []), []
    ) == [[0, 0, 0]]
