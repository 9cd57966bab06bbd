"""Exact similarity join for regions of any size, partitioning them by pivots until each part fits in one task.

Members are rows of ``region``, ``set_id``, ``copies``, ``size``, ``shingles`` and ``tags``; see ``regions``.

Pivots cannot split a dense region (``crowds`` in the code), whose sets are all close to one another. However,
sets within half the radius of one pivot form a clique by the triangle inequality, and sets that share a tag
need no comparison in this region. The largest group of either kind is the region's *core*. Only pairs with
a set outside the core are compared, in tiles of two blocks, so millions of near-duplicates take linear work.
"""

from fractions import Fraction
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.frames import join_lookup, materialize_narrow
from panelcast.llm.regions import (
    MAX_REMAINING_WORK_RATIO,
    PIVOTS,
    ChildRegion,
    partition_by_pivots,
    join_region,
    recentre,
)
from panelcast.sources.scratch import materialize

MEMBER_COLUMNS = ["region", "set_id", "copies", "size", "shingles", "tags"]
# Each set in a dense region is replicated to one tile per block. Once there is enough parallelism, blocks grow instead.
_SHARED_BLOCKS, _MAX_BLOCK_GROWTH = 8, 4


def join_regions(
    members: DataFrame, threshold: Fraction, block_sets: int, block_shingles: int
) -> DataFrame:
    """Summarize the similarity graph as rows of ``set_id``, ``links`` and ``reaches``, without listing every pair.

    A set's ``links`` sum to the number of documents it matches in other sets. The edges from
    ``set_id`` to ``reaches`` have the same connected components as the full graph.
    """
    member_count = members.count()

    def split_by_size(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``sets`` and ``blocks`` counts for regions that fit in one task, and for those that do not."""
        size = greatest(
            F.count("*") / block_sets, F.sum(F.size("shingles")) / block_shingles
        )
        sizes = regions.groupBy("region").agg(
            F.count("*").alias("sets"), ceil(size).alias("blocks")
        )
        sizes = materialize_narrow(sizes.where(col("sets") > 1), member_count)
        return sizes.where(col("blocks") == 1), sizes.where(col("blocks") > 1)

    small_regions, large_regions = split_by_size(members)
    parts = [_filter_by_regions(members, small_regions, "region")]
    cliques = []
    if not large_regions.isEmpty():
        members = materialize(
            _drop_isolated_sets(
                _filter_by_regions(members, large_regions, "region"),
                threshold,
                member_count,
            )
        )
        small_regions, large_regions = split_by_size(members)
        parts.append(_filter_by_regions(members, small_regions, "region"))
    while not large_regions.isEmpty():
        children = materialize(
            _divide_blocks(
                join_lookup(members, large_regions, "region", "set_id"), threshold
            )
        )
        plans = materialize_narrow(
            _plan_region_splits(children, large_regions, block_sets, block_shingles),
            member_count,
        )
        crowds = join_lookup(
            children.where("is_home"),
            plans.where(~col("is_divided")),
            "parent",
            "set_id",
        )
        parts.append(_tiles(crowds))
        cliques.append(_core_links(crowds))
        members = _filter_by_regions(
            children, plans.where("is_divided"), "parent"
        ).select(MEMBER_COLUMNS)
        small_regions, large_regions = split_by_size(members)
        parts.append(_filter_by_regions(members, small_regions, "region"))

    def join_group(key: tuple, group: pa.Table) -> pa.Table:
        return join_region(group, key[0].as_py(), threshold)

    by_region = reduce(DataFrame.unionByName, parts).groupBy("region")
    links = by_region.applyInArrow(
        join_group, "set_id bigint, reaches bigint, links bigint"
    )
    return reduce(DataFrame.unionByName, cliques, links)


def _filter_by_regions(members: DataFrame, regions: DataFrame, key: str) -> DataFrame:
    return join_lookup(members, regions.select(key), key, "set_id", "semi")


def _drop_isolated_sets(
    members: DataFrame, threshold: Fraction, member_count: int
) -> DataFrame:
    """Drop sets that share too few shingles with the rest of their region combined to match any set in it.

    This empties regions whose documents have only a frequent passage in common.
    """
    postings = members.select("region", "set_id", explode("shingles").alias("shingle"))
    freqs = postings.groupBy("region", "shingle").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    )
    unshared = materialize_narrow(
        freqs.where(col("holders") == 1).groupBy("region", "set_id").count(),
        member_count,
    )
    size = F.size("shingles").cast("bigint")
    can_match = (
        size - coalesce("count", lit(0))
    ) * threshold.denominator >= size * threshold.numerator
    return (
        members.join(unshared, ["region", "set_id"], "left")
        .where(can_match)
        .select(MEMBER_COLUMNS)
    )


def _divide_blocks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Sample each region's pivots, replicate them to its blocks, and assign each block's members to child regions.

    The original region becomes the ``parent``. In its home region a set also gets a ``bond`` group key:
    sets with the same key need not be compared.
    """
    sample_hash = xxhash64("region", "set_id")
    candidates = members.groupBy(
        "region", "blocks", pmod(sample_hash, lit(PIVOTS)).alias("pivot")
    )
    pivots = candidates.agg(
        *(min_by(name, sample_hash).alias(name) for name in ("size", "shingles"))
    )
    pivots = pivots.withColumn("block", _explode_block_ids(col("blocks")))
    half_radius = max(float(1 - threshold) / 2 - 1e-9, 0)

    def to_table(child: ChildRegion) -> pa.Table:
        is_close = child.distances <= half_radius
        return (
            child.members.append_column(
                "region", pa.repeat(child.region, len(child.members))
            )
            .append_column("is_home", pa.array(child.is_home))
            .append_column(
                "close_pivot",
                pa.array(is_close.argmax(axis=1), mask=~is_close.any(axis=1)),
            )
        )

    def partition_block(key: tuple, block: pa.Table) -> pa.Table:
        is_pivot = pc.is_valid(block["pivot"])
        block = recentre(block, block.filter(is_pivot))
        sets = (
            block.filter(pc.invert(is_pivot))
            .select(MEMBER_COLUMNS)
            .rename_columns({"region": "parent"})
        )
        children = partition_by_pivots(
            sets, block.filter(is_pivot).sort_by("pivot"), key[0].as_py(), threshold
        )
        return pa.concat_tables(map(to_table, children))

    blocks = members.withColumn("block", _hash_block_id(col("blocks"))).unionByName(
        pivots, allowMissingColumns=True
    )
    partitioned = blocks.groupBy("region", "block").applyInArrow(
        partition_block,
        "parent bigint, set_id bigint, copies bigint, size int, shingles array<bigint>, tags array<bigint>, "
        "region bigint, is_home boolean, close_pivot bigint",
    )
    return partitioned.withColumn(
        "bond", when(col("is_home"), coalesce(get("tags", 0), "close_pivot"))
    )


def _plan_region_splits(
    children: DataFrame, large_regions: DataFrame, block_sets: int, block_shingles: int
) -> DataFrame:
    """Return each parent's ``core``, ``blocks`` for tiling, and ``is_divided`` (splitting prunes enough pairs)."""
    sets, core = col("sets"), col("core")
    aggs = (
        F.sum(sets).alias("sets"),
        F.sum("copies").alias("copies"),
        F.min("set_id").alias("set_id"),
    )
    shingle_count = F.sum(when(col("is_home"), F.size("shingles"))).alias("listed")
    group_stats = (
        children.withColumn("sets", lit(1))
        .groupBy("parent", "region", "bond")
        .agg(*aggs, shingle_count)
    )
    core_candidates = (
        group_stats.dropna(subset=["bond"]).groupBy("parent", "bond").agg(*aggs)
    )
    cores = core_candidates.groupBy("parent").agg(
        F.max(struct(sets, "copies", "set_id", "bond")).alias("core")
    )

    pairs = (
        F.sum(sets) ** 2 - F.max(when(col("bond").isNotNull(), sets).otherwise(0)) ** 2
    )
    child_work = group_stats.groupBy("parent", "region").agg(
        pairs.alias("pairs"), F.sum("listed").alias("listed")
    )
    remaining_work = child_work.groupBy("parent").agg(
        F.sum("pairs").alias("left"), F.sum("listed").alias("listed")
    )
    plans = (
        large_regions.withColumnRenamed("region", "parent")
        .join(cores, "parent")
        .join(remaining_work, "parent")
    )
    min_blocks = ceil(
        greatest(
            sets / (_MAX_BLOCK_GROWTH * block_sets), col("listed") / block_shingles
        )
    )
    blocks = greatest(min_blocks, least("blocks", lit(_SHARED_BLOCKS)))
    should_split = col("left") < MAX_REMAINING_WORK_RATIO * (
        sets**2 - core["sets"] ** 2
    )
    return plans.withColumns({"blocks": blocks, "is_divided": should_split})


def _in_core() -> Column:
    return col("bond").eqNullSafe(col("core.bond"))


def _core_links(crowds: DataFrame) -> DataFrame:
    """Return the links within each pivot-based core, which is a clique and needs no comparisons."""
    return crowds.where(_in_core() & (F.size("tags") == 0)).select(
        "set_id",
        col("core.set_id").alias("reaches"),
        (col("core.copies") - col("copies")).alias("links"),
    )


def _tiles(crowds: DataFrame) -> DataFrame:
    """Create a region for each non-core block on its own, and for its pairing with every other block.

    In a two-block region, a per-block tag excludes pairs from the same block.
    """
    core_ratio = col("core.sets") / col("sets")
    n_outer = ceil(col("blocks") * (1 - core_ratio))
    n_core = ceil(col("blocks") * core_ratio)
    assigned = crowds.withColumn(
        "block",
        when(_in_core(), n_outer + _hash_block_id(n_core)).otherwise(
            _hash_block_id(n_outer)
        ),
    )
    n_tiles = when(_in_core(), n_outer).otherwise(n_outer + n_core)
    paired = assigned.where(n_outer > 0).withColumn(
        "other", _explode_block_ids(n_tiles)
    )
    tile_id = xxhash64("parent", least("block", "other"), greatest("block", "other"))
    with_block_tag = array_append("tags", xxhash64("parent", "block"))
    tags = when(col("block") == col("other"), col("tags")).otherwise(with_block_tag)
    return paired.withColumns({"region": tile_id, "tags": tags}).select(MEMBER_COLUMNS)


def _hash_block_id(count: Column) -> Column:
    return pmod(xxhash64("set_id"), count)


def _explode_block_ids(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
