"""DataFrame helpers for joins and aggregations on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    broadcast,
    col,
    get,
    lit,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.sources.scratch import materialize

# Assumes a few numeric columns per row, so a broadcast is at most tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
NARROW_ROWS_PER_TASK = 100_000


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that distinguishes rows with null or duplicate ids."""
    return xxhash64("doc_id", "text")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def constant_array(values: Sequence[int], kind: str = "bigint") -> Column:
    """Build an integer array literal from a single string to avoid one Py4J call per element."""
    if len(values) == 0:
        return array().cast(f"array<{kind}>")
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def range_partition_id(
    key: Column, boundaries: Sequence[int], kind: str = "bigint"
) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``key``, using binary search."""
    boundary_array = constant_array(boundaries, kind)
    steps = constant_array(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundary_array, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return bind(key, binary_search)


def materialize_narrow(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Materialize a narrow numeric table, coalescing partitions to suit its row count rather than the corpus size."""
    return materialize(rows.coalesce(1 + expected_rows // NARROW_ROWS_PER_TASK))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow numeric table, adding a broadcast hint only if it is small."""
    materialized = materialize(rows)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join to ``keys`` on ``row_key``, preserving all columns."""
    keyed = docs.select(row_struct(), row_key().alias("row_key"))
    return keyed.join(
        materialize_lookup(keys.select("row_key").distinct()), "row_key", how
    ).select("row.*")


def salt_count(rows: DataFrame) -> int:
    """Return the number of salt buckets for a hot key, equal to the number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table on ``key``: a broadcast join if it is small, otherwise a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(salt_count(rows))))
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup, key), [key, "salt"], how
    ).drop("salt")


def with_group_totals(
    rows: DataFrame,
    key: str,
    source: DataFrame | None = None,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function but without shuffling a group to one task.

    Each entry in ``totals`` pairs a function that supports two-stage aggregation, such as ``sum`` or ``min``,
    with its input column. Groups are salted by ``row_key``, and aggregates are replicated only for the salts
    that occur, so small groups add no overhead. Rows with a null key get null aggregates. Pass ``source`` to
    compute the aggregates from a DataFrame that has the same rows but is cheaper to read.
    """
    salt = pmod("row_key", lit(salt_count(rows))).alias("salt")
    keyed = (rows if source is None else source).where(col(key).isNotNull())
    partials = keyed.groupBy(key, salt).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]
    )
    window = Window.partitionBy(key)
    merged = partials.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return rows.select("*", salt).join(merged, [key, "salt"], "left").drop("salt")


def sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct non-null ``doc_id`` values by hash.

    Hashes well above the expected cutoff are filtered out first, so that each task does not shuffle ``limit`` rows.
    """
    non_null_ids = ids.select("doc_id").dropna()
    fraction = (2 * limit + 100) / max(
        non_null_ids.agg(approx_count_distinct("doc_id")).first()[0], 1
    )
    candidates = non_null_ids.where(xxhash64("doc_id") / 2.0**64 <= fraction - 0.5)
    return candidates.distinct().orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample of at most ``max_examples`` documents, up to half from each class.

    The output has ``doc_id``, ``label`` and the full ``text``. ``labels`` has ``doc_id`` and ``label``; labels
    other than 0 and 1 are ignored. Documents with the same id are deduplicated to the text that sorts first.
    """
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    negative, positive = (
        sample_ids(
            matched_labels.where(col("label") == label), max_examples // 2
        ).withColumn("label", lit(label))
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    return sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
