"""Aggregate error metrics. Rows with a null prediction or actual value are not scored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when


def mean_absolute_error(
    prediction: Column, actual: Column, condition: Column | None = None
) -> Column:
    """Compute the unweighted MAE, optionally filtered by ``condition``. Return null if no rows are scored."""
    error = F.abs(prediction - actual)
    return avg(error if condition is None else when(condition, error))


def error_summary(prediction: Column, actual: Column) -> list[Column]:
    """Return ``forecast_rows``, ``scored_rows``, ``mae`` and ``bias`` (positive when over-forecasting)."""
    return [
        count("*").alias("forecast_rows"),
        count(prediction - actual).alias("scored_rows"),
        mean_absolute_error(prediction, actual).alias("mae"),
        avg(prediction - actual).alias("bias"),
    ]
