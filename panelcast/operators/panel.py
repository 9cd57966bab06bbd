"""From raw readings to the panel (one row per group and hour) and its monthly totals."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    dayofmonth,
    desc,
    explode,
    last_day,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from panelcast.functions.calendar import monthly_calendar_features
from panelcast.functions.clock import epoch_day, month_index, month_start, time_literal
from panelcast.functions.numbers import nan_to_null, single_bit
from panelcast.operators.bloom import BloomFilter

PANEL_KEY = ["group_id", "measured_at"]
MONTH_KEY = ["group_id", "ym_index"]

# The 744 hours of the longest month fit into this many 64-bit words.
_BITMAP_WORDS_PER_MONTH = 12
_ALL_MONTHS = 0


def series_window(series: str = "group_id", time: str = "measured_at") -> WindowSpec:
    """Each series' rows in time order. Series and time together must be unique."""
    return Window.partitionBy(series).orderBy(time)


def drop_null_timestamps(rows: DataFrame) -> DataFrame:
    """The rows that say which time they are about."""
    return rows.where(col("measured_at").isNotNull())


def get_null_timestamp_rows(rows: DataFrame) -> DataFrame:
    """The rows that ``timed`` sets aside, with a ``reason``."""
    return rows.where(col("measured_at").isNull()).withColumn("reason", lit("no_time"))


def deduplicate_readings(readings: DataFrame, *implied: str) -> DataFrame:
    """Timed readings, each once however often it was resent, with NaN turned to null.

    The id alone identifies a reading. Naming group and time as well lets filters on them reach the scan.
    Readings that are partitioned by further columns, which these imply, stay in place if those are named too.
    """
    cleaned = drop_null_timestamps(readings).withColumn(
        "consumption", nan_to_null("consumption")
    )
    return cleaned.dropDuplicates(["reading_id", *PANEL_KEY, *implied])


def build_panel(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum the distinct readings per group and time; the sum is null if none has a value."""
    total = F.sum("consumption").alias("consumption")
    return deduplicate_readings(readings).groupBy(PANEL_KEY).agg(total, *aggregates)


def sum_by_month(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum panel rows or distinct readings per group and month; a month without values gives 0.

    ``measured_at`` becomes the month's start, so the totals are again a panel.
    """
    total = coalesce(F.sum("consumption"), lit(0.0)).alias("month_consumption")
    months = rows.groupBy(
        "group_id", month_start(col("measured_at")).alias("month_start")
    )
    totals = months.agg(total, *aggregates).withColumnRenamed(
        "month_start", "measured_at"
    )
    return totals.withColumns(monthly_calendar_features(col("measured_at")))


def build_monthly_totals(panel: DataFrame) -> DataFrame:
    """Monthly totals in their published form, with the number of times that had a value."""
    return sum_by_month(panel, F.count("consumption").alias("measured_times")).select(
        "group_id",
        "ym_index",
        "year",
        "month",
        col("measured_at").alias("month_start"),
        "month_consumption",
        "measured_times",
    )


def with_position(panel: DataFrame) -> DataFrame:
    """Number each group's rows in time order, from 1. The rows come out in that order."""
    return panel.withColumn(
        "position", row_number().over(series_window()).cast("bigint")
    )


def get_latest_rows(panel: DataFrame, count: int) -> DataFrame:
    """The last ``count`` rows of each group, with their ``age``: 1 for the newest."""
    age = row_number().over(Window.partitionBy("group_id").orderBy(desc("measured_at")))
    return panel.withColumn("age", age).where(col("age") <= count)


def distinct_groups(rows: DataFrame) -> DataFrame:
    """The groups that have a timed row."""
    return drop_null_timestamps(rows).select("group_id").distinct()


def get_max_timestamp(rows: DataFrame) -> datetime | None:
    """The latest time over all groups, which is where forecasts start; ``None`` without rows."""
    return rows.agg(F.max("measured_at")).first()[0]


def with_month_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ym_index", month_index(col("measured_at")))


def filter_by_group_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of the groups and months that ``months`` lists. A busy group is split over its months."""
    return (
        with_month_index(rows)
        .join(months.select(MONTH_KEY), MONTH_KEY, "semi")
        .select(rows.columns)
    )


def collect_days(rows: DataFrame) -> list[int]:
    """The days on which ``rows`` were measured, for ``Table.read``. The calendar bounds their number."""
    return sorted(rows.agg(collect_set(epoch_day(col("measured_at")))).first()[0])


def collect_days_in_months(rows: DataFrame) -> list[int]:
    """All days of the months in which ``rows`` were measured."""
    time = col("measured_at")
    months = rows.select(month_start(time).alias("measured_at")).distinct()
    return collect_days(
        months.select(
            explode(sequence(time.cast("date"), last_day(time))).alias("measured_at")
        )
    )


def trim_history(
    rows: DataFrame, start: datetime | None, depth: int, is_panel: bool = False
) -> DataFrame:
    """Leave out old readings or panel rows that no lag of up to ``depth`` rows reaches from ``start`` on.

    A short stretch before ``start`` is all that most groups need. Lags count rows, however, so sparse and
    ended groups reach further back. A pass over the keys alone finds the older months that they need, and a
    Bloom filter of those drops the other rows as they are scanned, before any shuffle. A month that passes
    by mistake is older than all that its group needs, so it changes no result.

    With ``is_panel`` every row is an hour of its own, so counting rows replaces the search for different hours.
    """
    if start is None:
        return rows
    time, hours = col("measured_at"), col("hours")
    is_recent = time >= time_literal(start - timedelta(hours=2 * depth))
    periods = with_month_index(rows.where(time < time_literal(start))).groupBy(
        *MONTH_KEY, is_recent.alias("is_recent")
    )
    group = Window.partitionBy("group_id").orderBy(desc("ym_index"), desc("is_recent"))
    counted = periods.agg(
        (F.count("*") if is_panel else _count_distinct_hours(time)).alias("hours")
    )
    ranked = counted.withColumn("later", F.sum(hours).over(group) - hours)
    # A group that is read monthly needs its whole history, which takes one key instead of one per month.
    needs_all = (
        F.max("later").over(
            group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        < depth
    )
    months = ranked.withColumn(
        "ym_index", when(needs_all, _ALL_MONTHS).otherwise(col("ym_index"))
    )
    needed = BloomFilter.of(
        months.where(~col("is_recent") & (col("later") < depth)).select(MONTH_KEY)
    )
    wholly, this_month = (
        needed.may_contain("group_id", month)
        for month in (lit(_ALL_MONTHS), "ym_index")
    )
    # A plain column would be inlined into the filter, and worked out again for every bit that is tested.
    dated = drop_null_timestamps(rows).withColumn(
        "ym_index", explode(array(month_index(time)))
    )
    return dated.where(is_recent | wholly | this_month).select(rows.columns)


def _count_distinct_hours(time: Column) -> Column:
    """An aggregate over one month: its different hours, counted in a bitmap so that none is shuffled."""
    hour = (dayofmonth(time) - 1) * 24 + F.hour(time)
    bit = single_bit(hour % 64)
    words = [
        bit_or(bit * (shiftright(hour, 6) == word).cast("int"))
        for word in range(_BITMAP_WORDS_PER_MONTH)
    ]
    return sum(map(bit_count, words))


def get_last_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Each key's last row by ``order``, and any further aggregates over all its rows."""
    others = [name for name in rows.columns if name not in key]
    last = max_by(struct(*others), struct(*order)).alias("_last")
    return (
        rows.groupBy(*key).agg(last, *aggregates).select("*", "_last.*").drop("_last")
    )


def deduplicate_workbook_rows(
    workbook_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Settle what workbooks restate: the last one delivered wins, and within it the last row."""
    return get_last_row_per_key(workbook_rows, key, ["workbook_id", "row_no"]).drop(
        "row_no"
    )
