import zlib

import pytest
from pyspark.sql.functions import col, expr, lit, when

from panelcast.llm import jobs, sharding
from panelcast.llm.sharding import (
    RANGES_PER_SHARD,
    assign_shards,
    shard_key,
    text_size,
    write_shards,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import numbered, uses_python_udf


def assert_contiguous_slots(sharded, num_shards):
    rows = sharded.select("shard", "slot").toPandas()
    assert rows.shard.between(0, num_shards - 1).all()
    assert all(
        sorted(slots) == [*range(len(slots))] for _, slots in rows.groupby("shard").slot
    )


def test_shards_are_balanced_key_ranges_under_text_skew(spark):
    text = expr(
        "if(id % 3 = 0, repeat('hot', 40), repeat(string(id), int(1 + 400 / (1 + id % 97))))"
    )
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    sharded = assign_shards(docs, 7, shard_key(), text_size())
    assert_contiguous_slots(sharded, 7)
    rows = sharded.select(
        "shard", "slot", shard_key().alias("key"), text_size().alias("bytes")
    ).toPandas()
    sizes = rows.groupby("shard").bytes.sum()
    assert (
        len(rows) == 60_000
        and (abs(sizes / sizes.mean() - 1) <= 2 / RANGES_PER_SHARD).all()
    )
    assert rows.sort_values(["shard", "slot"]).key.is_monotonic_increasing
    assert to_sorted_tuples(
        assign_shards(docs.repartition(5), 7, shard_key(), text_size())
    ) == to_sorted_tuples(sharded)


@pytest.mark.parametrize("partitions", [8, 64])
def test_assignment_follows_cumulative_sum_with_fixed_sample_size(
    spark, monkeypatch, partitions
):
    df = spark.range(100_000, numPartitions=partitions).selectExpr(
        "id", "xxhash64(id) AS at", "1 + id % 50 AS bytes"
    )
    collected, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    sharded = (
        assign_shards(df, 4, col("at"), col("bytes"), tie_break="id")
        .toArrow()
        .sort_by("at")
        .to_pandas()
    )
    assert max(map(len, collected)) == pytest.approx(
        4 * RANGES_PER_SHARD * sharding.SAMPLES_PER_RANGE, rel=0.1
    )
    ideal_shard = 4 * sharded.bytes.cumsum() / sharded.bytes.sum()
    assert (
        (ideal_shard - sharded.shard)
        .between(-1 / RANGES_PER_SHARD, 1 + 1 / RANGES_PER_SHARD)
        .all()
    )
    assert (sharded.slot == sharded.groupby("shard").cumcount()).all()


def test_rows_with_same_key_share_a_shard_and_shards_stay_balanced(spark):
    df = spark.range(30_000).withColumn("tied", when(col("id") >= 10_000, col("id")))
    sharded = assign_shards(df, 3, col("tied"), lit(None), tie_break="id")
    assert_contiguous_slots(sharded, 3)
    assert to_sorted_tuples(sharded.where("tied IS NULL").groupBy("shard").count()) == [
        (0, 10_000)
    ]
    assert [
        count for _, count in to_sorted_tuples(sharded.groupBy("shard").count())
    ] == pytest.approx([10_000] * 3, rel=0.032)


def test_edge_case_rows_keep_columns_and_are_sharded_without_python_udf(
    odd_docs, no_docs
):
    sharded = assign_shards(odd_docs, 16, shard_key(), text_size())
    assert sharded.columns == odd_docs.columns and not uses_python_udf(sharded)
    assert to_sorted_tuples(sharded.drop("shard", "slot")) == to_sorted_tuples(
        odd_docs.drop("shard", "slot")
    )
    assert_contiguous_slots(sharded, 16)
    assert assign_shards(no_docs, 16, shard_key(), text_size()).isEmpty()


def test_write_shards_writes_each_document_once(spark, tmp_path):
    docs = numbered(spark, [f"text {i}" for i in range(100)])
    write_shards(docs, str(tmp_path / "shards"), 4)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns
    ) == to_sorted_tuples(docs)


def test_manifest_lists_sample_documents_in_balanced_shards(spark, medium_tables):
    manifest = jobs.balanced_shards(spark, medium_tables)
    docs = to_sorted_tuples(
        jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert to_sorted_tuples(manifest, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(manifest, 16)
    sizes = manifest.toPandas().groupby("shard")["size"].sum()
    assert len(sizes) == 16 and abs(sizes - sizes.mean()).max() <= max(
        size for _, size, _ in expected
    )
