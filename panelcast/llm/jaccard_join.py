"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so regions are recursively partitioned around pivot documents, and sets
near a boundary are replicated across it (Jacox and Samet, 2008; Wang et al., 2013); see ``metric_join``.

The initial pivots cannot be random: unrelated texts are all at distance 1 from one another, so nearly
every document would lie on every boundary. Instead, prefix filtering assigns each document to the pivots
containing one of its rarest shingles, since matching documents always share one (Bayardo et al., 2007).

Shingles are identified by 63-bit hashes and shingle sets by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.llm.arrays import (
    HASH_RANGE,
    Ragged,
    hash_words,
    splitmix64_finalize,
    hash_shingles,
    concat_ranges,
)
from panelcast.llm.batches import map_texts, to_struct_array
from panelcast.llm.components import connected_components
from panelcast.llm.frames import (
    filter_by_row_keys,
    row_key,
    materialize_narrow,
    materialize_lookup,
    row_struct,
    with_group_totals,
)
from panelcast.llm.metric_join import MEMBER_COLUMNS, join_regions
from panelcast.sources.scratch import materialize


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents match if their sets of ``width``-word shingles have a similarity of at least ``threshold``.
    Each task holds at most two blocks of about ``block_sets`` sets and ``block_shingles`` shingles each.
    Block sizes do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_sets: int = 256
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return hash_shingles(hash_words(texts), self.width).distinct()


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``n_links`` is the number of other rows that match the row, and ``component_id`` is the smallest id in its
    connected component, including its own. Text is split on ASCII whitespace, with ASCII letters lowercased.
    A text with fewer than ``width`` words is a single shingle; a text with no words (including null or empty)
    has no shingles and matches nothing. The similarity threshold is inclusive.

    Duplicate rows count as separate copies. A row with a null id matches normally but never supplies the
    ``component_id``. Long texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    return _assign_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_classes`` component, preserving all columns.

    Ties, including components whose ids are all null, are broken by a hash of the text. Duplicate rows are
    reduced to one. Texts with no words are singleton components, so all of those with distinct ids are kept.
    """
    components = materialize(
        _assign_components(docs, settings).select(
            "doc_id", "row_key", "root", "component_id"
        )
    )
    candidate_key = when(col("doc_id").eqNullSafe(col("component_id")), col("row_key"))
    with_canonical = with_group_totals(
        components, "root", keeper=(F.min, candidate_key)
    )
    is_canonical = coalesce(col("row_key") == col("keeper"), lit(True)).alias("stays")
    duplicate_keys = materialize(
        with_canonical.groupBy("row_key", is_canonical)
        .count()
        .where(~col("stays") | (col("count") > 1))
    )
    canonical_copies = filter_by_row_keys(
        docs, duplicate_keys.where("stays"), "semi"
    ).select(row_struct(), row_key().alias("row_key"))
    return filter_by_row_keys(docs, duplicate_keys, "anti").union(
        canonical_copies.dropDuplicates(["row_key"]).select("row.*")
    )


def _assign_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    profiles = _build_set_profiles(docs, settings)
    doc_sets = profiles.select("doc_id", "row_key", "set_id", "n_shingles")
    sets = profiles.where(col("set_id").isNotNull()).groupBy("set_id", "prefix_length")
    sets = sets.agg(count("*").alias("copies"), F.min("row_key").alias("row_key"))
    members = _assign_initial_regions(docs, profiles, sets, settings)
    matches = materialize(
        join_regions(
            members,
            settings.exact_threshold,
            settings.block_sets,
            settings.block_shingles,
        )
    )

    roots = connected_components(
        matches.select(col("set_id").alias("node"), col("reaches").alias("other"))
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )

    with_copies = with_group_totals(doc_sets, "set_id", copies=(F.sum, lit(1)))
    with_roots = with_copies.join(
        materialize_narrow(link_counts, matches.count()), "set_id", "left"
    )
    with_roots = materialize_narrow(
        with_roots.withColumn("root", coalesce("root", "set_id")), doc_sets.count()
    )
    with_min_id = with_group_totals(with_roots, "root", first_id=(F.min, col("doc_id")))
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    return with_min_id.withColumns(
        {"component_id": coalesce("first_id", "doc_id"), "n_links": n_links}
    )


def _build_set_profiles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize each row's ``set_id`` (null for the empty set), ``n_shingles``, ``prefix_length`` and ``probes``.

    Under any fixed ordering, two matching sets share a shingle within their respective ``prefix_length``
    prefixes. Shingles with low hashes are ordered first, so only those need corpus-wide frequency counts.
    These are the probes, extended to ``prefix_length`` when a set has too few.
    """
    threshold = settings.exact_threshold
    max_hash = min(int(2 * (1 - threshold) * HASH_RANGE), HASH_RANGE - 1)

    def profile_batch(texts: pa.Array) -> pa.StructArray:
        sets = settings.shingle_sets(texts)
        hash_cumsum = np.append(
            np.uint64(0), np.cumsum(splitmix64_finalize(sets.values.view(np.uint64)))
        )
        prefix_lengths = (
            sets.counts
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )
        probes = sets.where(
            (sets.values <= max_hash)
            | (concat_ranges(0, sets.counts) < prefix_lengths[sets.owners])
        )
        return to_struct_array(
            set_id=pa.array(
                np.diff(hash_cumsum[sets.offsets]).view(np.int64), mask=sets.counts == 0
            ),
            n_shingles=sets.counts,
            prefix_length=prefix_lengths,
            probes=probes.to_arrow(),
        )

    schema = (
        "set_id bigint, n_shingles bigint, prefix_length bigint, probes array<bigint>"
    )
    profiles = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        map_texts("text", profile_batch, schema).alias("profile"),
    )
    return materialize(profiles.select("doc_id", "row_key", "profile.*"))


def _assign_initial_regions(
    docs: DataFrame, profiles: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each set to the pivot regions of its ``prefix_length`` rarest probes.

    A probe's pivot is the smallest ``set_id`` containing it. Probes unique to one set are the rarest and yield
    no candidates, so a set whose prefix has only unique probes gets no region and its text is never shuffled.
    """
    postings = profiles.select("set_id", explode("probes").alias("probe"))
    probe_stats = postings.groupBy("probe").agg(
        F.min("set_id").alias("pivot"),
        F.max("set_id").alias("last"),
        count("*").alias("holders"),
    )
    # One row per shared probe, plus one row per set (with a null probe) counting the probes unique to that set.
    is_shared = col("pivot") != col("last")
    probe_counts = probe_stats.groupBy(
        when(is_shared, col("probe")).alias("probe"), "pivot"
    )
    probe_counts = materialize(
        probe_counts.agg(
            F.sum(when(is_shared, col("holders")).otherwise(1)).alias("count")
        )
    )

    unique_counts = probe_counts.where(col("probe").isNull()).select(
        col("pivot").alias("set_id"), "count"
    )
    probes_needed = (
        (col("prefix_length") - coalesce("count", lit(0))).cast("int").alias("needed")
    )
    candidates = sets.join(unique_counts, "set_id", "left").select(
        "row_key", "set_id", "copies", probes_needed
    )
    candidates = materialize_lookup(candidates.where(col("needed") > 0))

    probes = (
        profiles.select("row_key", "probes")
        .join(candidates, "row_key")
        .dropDuplicates(["set_id"])
    )
    shared_probes = probes.select(
        "set_id", "needed", explode("probes").alias("probe")
    ).join(probe_counts, "probe")
    rarest = F.slice(
        sort_array(collect_list(struct("count", "probe", "pivot"))), 1, col("needed")
    )
    pivots = shared_probes.groupBy("set_id", "needed").agg(
        array_distinct(rarest["pivot"]).alias("pivots")
    )
    pivots = _merge_regions(materialize(pivots))

    shingles = map_texts(
        "text", lambda texts: settings.shingle_sets(texts).to_arrow(), "array<bigint>"
    )
    texts = (
        docs.select(row_key().alias("row_key"), "text")
        .join(candidates, "row_key")
        .dropDuplicates(["set_id"])
    )
    assigned = texts.join(pivots, "set_id").select(
        "set_id", "copies", "pivots", shingles.alias("shingles")
    )
    members = materialize(assigned).select(
        "*", posexplode("pivots").alias("place", "region")
    )
    derived_columns = {
        "size": size("shingles"),
        "tags": F.slice("pivots", 1, col("place")),
    }
    return members.withColumns(derived_columns).select(MEMBER_COLUMNS)


def _merge_regions(pivots: DataFrame) -> DataFrame:
    """Replace each pivot with the minimum of its own ``pivots``; sets that shared a region still do.

    Near-duplicates share many edits by chance, and each would otherwise replicate them into a separate region.
    """
    min_pivots = pivots.select(
        col("set_id").alias("pivot"), array_min("pivots").alias("home")
    )
    remapped = pivots.select("set_id", explode("pivots").alias("pivot")).join(
        min_pivots, "pivot", "left"
    )
    return remapped.groupBy("set_id").agg(
        sort_array(collect_set(coalesce("home", "pivot"))).alias("pivots")
    )
