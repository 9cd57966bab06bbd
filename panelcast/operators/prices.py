"""Hourly spot prices, shared by all groups.

The joins have no broadcast hint. Spark broadcasts the prices while their measured size is under
the broadcast threshold, and otherwise shuffles on the timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, struct

from panelcast.functions.numbers import nan_to_null
from panelcast.operators.panel import drop_null_timestamps, get_null_timestamp_rows


def deduplicate_prices(
    published_prices: DataFrame, order_cols: Sequence[str] = ("price_id",)
) -> DataFrame:
    """Keep the first price per timestamp by ``order_cols``, even if it is null and a later one is not."""
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    first_price = min_by(nan_to_null("eur_per_mwh"), sort_key).alias("eur_per_mwh")
    return (
        drop_null_timestamps(published_prices).groupBy("measured_at").agg(first_price)
    )


def rejected_prices(published_prices: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_prices`` drops, with a rejection ``reason``."""
    first_ids_df = (
        drop_null_timestamps(published_prices)
        .groupBy("measured_at")
        .agg(F.min("price_id").alias("price_id"))
    )
    duplicates_df = drop_null_timestamps(published_prices).join(
        first_ids_df, "price_id", "left_anti"
    )
    return get_null_timestamp_rows(published_prices).unionByName(
        duplicates_df.withColumn("reason", lit("repeated_time"))
    )


def with_prices(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join prices on the exact timestamp; missing prices stay null and are never forward-filled.

    Duplicate timestamps in ``prices`` duplicate rows, so apply ``deduplicate_prices`` first to preserve the grain.
    """
    cleaned_df = prices.withColumn("eur_per_mwh", nan_to_null("eur_per_mwh"))
    return rows.drop("eur_per_mwh").join(cleaned_df, "measured_at", "left")


def merge_price_sources(
    published_prices: DataFrame, workbook_prices: DataFrame
) -> DataFrame:
    """Return the first non-null price per timestamp (published, then workbooks), with total and distinct counts."""
    candidates_df = (
        published_prices.select(
            "measured_at", "eur_per_mwh", col("price_id").alias("row_no")
        )
        .unionByName(workbook_prices, allowMissingColumns=True)
        .dropna(subset=["measured_at", "eur_per_mwh"])
    )
    # Published prices take precedence because their workbook id is null and nulls sort first.
    first_row = F.min(struct("workbook_id", "row_no", "eur_per_mwh"))
    return candidates_df.groupBy("measured_at").agg(
        first_row["eur_per_mwh"].alias("eur_per_mwh"),
        first_row["workbook_id"].alias("workbook_id"),
        count("*").alias("offers"),
        count_distinct("eur_per_mwh").alias("distinct_prices"),
    )
