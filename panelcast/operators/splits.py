"""Split feature rows by time into ``train`` and ``valid``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from panelcast.functions.clock import datetime_month_start, time_literal

TRAIN, VALID = "train", "valid"

# Default holdouts: September 2024 onward for hourly data, and about the last six months for monthly data.
HOURLY_CUTOFF = datetime(2024, 9, 1)
HOLDOUT_MONTHS = 6


def split_at(cutoff: datetime | None, time_col: str = "measured_at") -> Column:
    """Label rows before the cutoff as ``train`` and all others as ``valid``."""
    return when(col(time_col) < time_literal(cutoff), TRAIN).otherwise(VALID)


def month_index_cutoff(
    last_time: datetime | None, max_distance: int = HOLDOUT_MONTHS
) -> datetime | None:
    """Return the first month whose ``ym_index`` is at most ``max_distance`` below that of ``last_time``.

    The index is not contiguous across years, so the holdout starts no earlier than January: a history
    ending in September holds out seven months, while one ending in March holds out three.
    """
    if last_time is None:
        return None
    year, month = divmod(last_time.year * 100 + last_time.month - max_distance, 100)
    return datetime(year + 1, 1, 1) if month > 12 else datetime(year, max(month, 1), 1)


def calendar_cutoff(
    last_time: datetime | None, months: int = HOLDOUT_MONTHS
) -> datetime | None:
    """Return the start of a holdout of exactly ``months`` calendar months, ending with the month of ``last_time``."""
    return last_time and datetime_month_start(last_time, 1 - months)


def training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == TRAIN)


def validation_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == VALID)
