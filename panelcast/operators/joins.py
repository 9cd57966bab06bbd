"""A salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

NUM_SALT_BUCKETS = 32


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` by a hash of ``spread_by`` and replicating ``lookup`` per salt.

    Set ``tasks`` to fix the partition count when rows are about to fan out, since Spark sizes tasks by their input.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    join_keys = [key] if isinstance(key, str) else key
    if tasks:
        salted_df = salted_df.repartition(tasks, *join_keys, "_salt")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
