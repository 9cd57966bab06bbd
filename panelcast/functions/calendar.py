"""Calendar features for wall-clock timestamps, returned as mappings for ``withColumns``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, weekday, when, year

from panelcast.functions.clock import month_index
from panelcast.functions.numbers import ZERO_TOLERANCE

SATURDAY = 5


def _cyclical_hour_lookup(trig_function: str) -> Column:
    """Build a lookup array of ``trig_function`` at each hour's angle, which Spark evaluates once instead of per row."""
    values = (f"{trig_function}({2 * math.pi * hour / 24}D)" for hour in range(24))
    return expr(
        f"array({', '.join(f'if(abs({value}) < {ZERO_TOLERANCE}, 0D, {value})' for value in values)})"
    )


def hourly_calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the hour, weekday (Monday is 0), month, year, weekend flag and cyclical encoding of the hour."""
    return {
        "hour": F.hour(timestamp),
        "dayofweek": weekday(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "is_weekend": when(weekday(timestamp) >= SATURDAY, 1).otherwise(0),
        "hour_sin": _cyclical_hour_lookup("sin")[F.hour(timestamp)],
        "hour_cos": _cyclical_hour_lookup("cos")[F.hour(timestamp)],
    }


def monthly_calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the year, month and ``ym_index`` (``year * 100 + month``)."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "ym_index": month_index(timestamp),
    }
