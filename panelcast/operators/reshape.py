"""Reshape between wide format (one column per group) and long format (one row per group and timestamp)."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
)

from panelcast.functions.numbers import nan_to_null
from panelcast.operators.ranking import with_row_numbers
from panelcast.sources.scratch import materialize

GROUPS_PER_PAGE = 112


def group_columns(wide_df: DataFrame, prefix: str = "g_") -> dict[str, int]:
    """Map each column named ``<prefix><digits>`` to its group id."""
    pattern = re.compile(re.escape(prefix) + "([0-9]+)")
    return {
        name: int(match[1])
        for name in wide_df.columns
        if (match := pattern.fullmatch(name))
    }


def unpivot_groups(
    wide_df: DataFrame, id_cols: Sequence[str], prefix: str = "g_"
) -> DataFrame:
    """Unpivot to one row per input row and group column, keeping missing values and converting NaN to null."""
    cells = [
        struct(lit(group_id).cast("bigint"), nan_to_null(col(name).cast("double")))
        for name, group_id in group_columns(wide_df, prefix).items()
    ]
    return wide_df.select(
        *id_cols,
        inline(array(*cells).cast("array<struct<group_id:bigint,consumption:double>>")),
    )


def pivot_groups(
    long_df: DataFrame, value_col: str, columns: Mapping[str, int]
) -> DataFrame:
    """Pivot to one row per timestamp and one column per listed group, averaging duplicates."""
    valid_df = long_df.dropna(subset=["measured_at", value_col])
    wide_df = (
        valid_df.groupBy("measured_at")
        .pivot("group_id", sorted(set(columns.values())))
        .agg(avg(value_col))
    )
    return wide_df.select(
        "measured_at",
        *(col(str(group_id)).alias(name) for name, group_id in columns.items()),
    )


def align_columns(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Select a template's columns from a wide table in template order, zero-filling missing columns."""
    return df.select(
        *(
            (df[label] if label in df.columns else lit(0.0)).alias(label)
            for label in labels
        )
    )


def pivot_pages(
    long_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    page_size: int = GROUPS_PER_PAGE,
) -> DataFrame:
    """Pivot any number of groups by splitting them, in id order, into pages of at most ``page_size``.

    ``long_df`` must have one non-null value per ``keys``, group and timestamp. The result has one row per
    page and timestamp, with the page's ``group_ids`` and their ``values`` (null where a group has no value).
    """
    by_time = map_from_entries(collect_list(struct("measured_at", value_col))).alias(
        "by_time"
    )
    series = materialize(long_df.groupBy(*keys, "group_id").agg(by_time))
    page = ceil(col("place") / page_size).cast("int").alias("page")
    members = array_sort(
        collect_list(struct("place", "group_id", "by_time")),
        lambda left, right: (left["place"] - right["place"]).cast("int"),
    )
    pages = (
        with_row_numbers(series, "group_id", "place", keys)
        .groupBy(*keys, page)
        .agg(members.alias("members"))
    )
    timestamps = array_distinct(
        flatten(transform("members", lambda member: map_keys(member["by_time"])))
    )
    page_rows = transform(
        timestamps,
        lambda timestamp: struct(
            timestamp.alias("measured_at"),
            col("members.group_id").alias("group_ids"),
            transform("members", lambda member: member["by_time"][timestamp]).alias(
                "values"
            ),
        ),
    )
    return pages.select(*keys, "page", inline(page_rows))
