"""Mix sources according to target weights, with a cap on the number of epochs per source.

Sources stay in a DataFrame and are never collected to the driver, so this scales to one source per
web host. All logic uses Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.frames import MAX_BROADCAST_ROWS, constant_array, row_key, row_struct
from panelcast.llm.words import count_words
from panelcast.operators.joins import salted_join
from panelcast.sources.scratch import materialize

# Each source's word counts are summed into 2 ** 10 buckets by sampling hash (draw), so only one bucket needs sorting.
_DRAW_BITS, _BUCKET_BITS = 62, 10


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``budget`` times the corpus word count, repeating each source at most ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("Neither the budget nor the epochs can be negative.")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize the columns needed to plan a mix: ``doc_id``, ``source``, ``row_key`` and ``size`` in words."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            row_key().alias("row_key"),
            count_words("text").alias("size"),
        )
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    # The low 33 bits of the id are the row index within its partition.
    row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    indexed = materialize(
        sorted_sources.select(
            "source", spark_partition_id().alias("part"), row_index.alias("place")
        )
    )
    sizes = dict(indexed.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
            initial=0,
        )
    )
    weight_index = (constant_array(offsets)[col("part")] + col("place")) % len(weights)
    return indexed.select(
        "source",
        lit(list(map(float, weights)))[weight_index.cast("int")].alias("weight"),
    )


@dataclass(frozen=True)
class Mix:
    """Per-source sampling plan: ``whole`` epochs, plus an extra copy of documents whose ``draw`` is below ``cut``."""

    sources: DataFrame
    seed: int

    def allocate(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each document's ``copies`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        allocated = self._with_copies(doc_sizes)
        sampled_words = (col("copies") * col("size")).alias("taken")
        return allocated.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset: each row of ``docs``, with all its columns, once per allocated copy."""
        allocated = self._with_copies(
            docs.select(row_struct(), "source", row_key().alias("row_key"))
        )
        return allocated.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        joined = _join_sources(_with_draws(rows, self.seed), self.sources)
        return joined.withColumn(
            "copies", col("whole") + (col("draw") < col("cut")).cast("int")
        )


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Allocate the budget by ``weights`` (``source``, ``weight``) and select documents to meet each source's target.

    Every document of a source is included once per full epoch in its target. The remainder is sampled without
    replacement in a seeded random order, and is met to within half the size of the document at the cutoff.

    A null source is treated as a regular source. Sources with no positive weight or no words are not
    sampled, and duplicate weight entries are summed. Null and empty texts have size 0, and long texts are never
    split. Rows with the same id (null or not) and text tie in the order and get the same number of copies. If
    every source reaches its cap, the mix is smaller than the budget. Empty input produces an empty mix. The
    result is independent of other columns, row order and partitioning.
    """
    hashed = _with_draws(doc_sizes, settings.seed).select(
        "source_key", "draw", "size", _bucket().alias("bucket")
    )
    buckets = materialize(
        hashed.groupBy("source_key", "bucket").agg(F.sum("size").alias("size"))
    )
    weight_sum = F.sum(
        greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    )
    sources = materialize(
        buckets.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key().alias("source_key")).agg(
                weight_sum.alias("weight")
            ),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )

    cap = settings.max_epochs * col("source_size").cast("double")
    target = least(
        col("weight") * _solve_words_per_weight(sources, cap, settings.budget), cap
    )
    full_epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0)).cast(
        "int"
    )
    targets = sources.select(
        "source_key", "source_size", target.alias("target"), full_epochs.alias("whole")
    )
    remainders = targets.select(
        "source_key", (col("target") - col("whole") * col("source_size")).alias("rest")
    )
    thresholds = _find_sampling_thresholds(
        hashed, buckets, remainders.where(col("rest") > 0)
    )
    return Mix(
        materialize(targets.join(thresholds, "source_key", "left").fillna({"cut": 0})),
        settings.seed,
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight at which the capped targets exhaust the budget.

    Each iteration clamps the sources that exceed their cap and redistributes the excess among the others.
    """
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return rate
        rate = next_rate


def _find_sampling_thresholds(
    hashed: DataFrame, buckets: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the ``draw`` threshold per source that brings the sampled word count closest to ``rest``."""

    def sum_preceding(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source_key").orderBy(order_col)
        ) - col("size")

    remaining = buckets.join(remainders, "source_key").withColumn(
        "rest", col("rest") - sum_preceding("bucket")
    )
    cutoff_buckets = remaining.where((col("rest") >= 0) & (col("rest") < col("size")))
    cutoff_buckets = materialize(
        cutoff_buckets.select("source_key", col("bucket").alias("last_bucket"), "rest")
    )
    candidates = _join_sources(hashed, cutoff_buckets).where(
        col("bucket") == col("last_bucket")
    )
    by_hash = candidates.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size"), F.max("rest").alias("rest")
    )
    flagged = by_hash.withColumn(
        "fits", sum_preceding("draw") + col("size") / 2 <= col("rest")
    )
    threshold = coalesce(F.max(when(col("fits"), col("draw") + 1)), F.min("draw"))
    return flagged.groupBy("source_key").agg(threshold.alias("cut"))


def _source_key() -> Column:
    """Hash ``source`` to a fixed-width join key that is non-null even for a null source."""
    return xxhash64(col("source").cast("string"))


def _with_draws(rows: DataFrame, seed: int) -> DataFrame:
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "row_key"), 64 - _DRAW_BITS)
    return rows.withColumns({"source_key": _source_key(), "draw": sample_hash})


def _bucket() -> Column:
    return shiftright("draw", _DRAW_BITS - _BUCKET_BITS)


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a narrow, materialized per-source table: broadcast it if small, otherwise salt the hot source keys."""
    if sources.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(sources), "source_key")
    return salted_join(rows, sources, "source_key", "draw")
