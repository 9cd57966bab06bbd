"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from panelcast.llm.frames import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` has the bigint columns ``node`` and ``other``. Each iteration contracts every node into its
    smallest neighbour and materializes the smaller graph. Node ids should be hashes: with random ordering,
    each iteration removes a constant fraction of the nodes. High-degree nodes are partially aggregated
    before each shuffle, and adaptive query execution splits their skewed joins.
    """
    contractions, edge_count = [], edges.count()
    remaining = materialize_narrow(_canonicalize_edges(edges), edge_count)
    while count := remaining.count():
        parents = materialize_narrow(
            remaining.groupBy("node").agg(F.min("other").alias("root")), count
        )
        contractions.append(parents)
        remaining = materialize_narrow(
            _canonicalize_edges(
                _replace_with_parents(
                    _replace_with_parents(remaining, "node", parents), "other", parents
                )
            ),
            count,
        )

    roots = (
        contractions.pop()
        if contractions
        else remaining.withColumnRenamed("other", "root")
    )
    for parents in reversed(contractions):
        # Later iterations use a contracted node's id only as a label, so resolve its root through its parent.
        roots = _replace_with_parents(parents, "root", roots).unionByName(
            roots.join(parents, "node", "anti")
        )
        roots = materialize_narrow(roots, edge_count)
    return roots.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented.where(col("node") != col("other")).distinct()


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(col("node").alias(column), col("root").alias("parent"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("parent", column))
        .drop("parent")
    )
