"""Compute per-document priors from leave-one-out site statistics, shrunk towards a parent group's prior."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit, struct, zip_with

from panelcast.llm.frames import with_group_totals


def with_leave_one_out_stats(
    df: DataFrame, levels: list[str], num_classes: int
) -> DataFrame:
    """For each level, add ``<level>_peers``: the ``count`` and summed ``shares`` of the group's other rows.

    ``df`` must be materialized and have ``row_key``, a group key per level, and ``shares``, an array of
    ``num_classes`` probabilities. Excluding a row from its own group avoids double-counting its
    evidence. A row with a null key has no peers at that level.
    """
    sums = {
        f"sum_{index}": (F.sum, col("shares")[index]) for index in range(num_classes)
    }
    peer_sums = [
        coalesce(greatest(col(name) - prob, lit(0.0)), lit(0.0))
        for name, (_, prob) in sums.items()
    ]
    peers = struct(
        coalesce(col("members") - 1, lit(0)).alias("count"),
        array(peer_sums).alias("shares"),
    )
    result = df
    for level in levels:
        totals = with_group_totals(result, level, df, members=(F.sum, lit(1)), **sums)
        result = totals.withColumn(f"{level}_peers", peers).drop("members", *sums)
    return result


def shrink_to_prior(level: str, parent_prior: Column, strength: float) -> Column:
    """Shrink the peers' mean class probabilities towards ``parent_prior`` using ``strength`` pseudo-counts."""
    peers = col(f"{level}_peers")
    return zip_with(
        peers["shares"],
        parent_prior,
        lambda total, prior: (total + strength * prior) / (peers["count"] + strength),
    )
