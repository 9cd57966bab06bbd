from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from panelcast.llm import jobs, mixing
from panelcast.llm.mixing import (
    MixSettings,
    measure_documents,
    plan_mix,
    assign_round_robin_weights,
)
from tests.builders import NAN, create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    plain_words,
    uses_python_udf,
)

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    """Create ten-word documents from four sources with 100, 300, 600 and 3,000 words."""
    sources = ["a"] * 10 + ["b"] * 30 + [None] * 60 + ["c"] * 300
    return make_documents(
        spark,
        [(doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def allocate_mix(docs, weights, **settings):
    doc_sizes = measure_documents(docs)
    return plan_mix(
        doc_sizes,
        create_df(docs.sparkSession, WEIGHTS_SCHEMA, weights),
        MixSettings(**settings),
    ).allocate(doc_sizes)


def summarize_by_source(allocated):
    return to_sorted_tuples(
        allocated.groupBy("source", "target").agg(
            F.sum("taken"), F.min("copies"), F.max("copies")
        )
    )


def test_sampling_matches_sequential_reference_per_source(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id * 7 % 40), None, "abc"[doc_id % 7 % 3])
        for doc_id in range(3000)
    ]
    docs = make_documents(spark, rows)
    sort_keys = dict(
        docs.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64(5, xxhash64(doc_id, text)), 2)"
        ).collect()
    )
    allocated = allocate_mix(
        docs, [("a", 1), ("b", 2), ("c", 2.5)], budget=1.1, seed=5
    ).collect()
    cumulative_sizes = Counter()
    for row in sorted(allocated, key=lambda row: sort_keys[row.doc_id]):
        full_epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == full_epochs + (
            cumulative_sizes[row.source] + row.size / 2 <= remainder
        )
        cumulative_sizes[row.source] += row.size
    assert len(allocated) == len(rows)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(docs):
    # Of 4,000 words, a gets 2,000 and is capped at 200. Then b gets 760 and is capped at 600,
    # which leaves 3,200 words to split 1:3 between the null source and c.
    allocated = allocate_mix(docs, [("a", 5), ("b", 1), (None, 1), ("c", 3)])
    assert summarize_by_source(allocated) == [
        (None, 800, 800, 1, 2),
        ("a", 200, 200, 2, 2),
        ("b", 600, 600, 2, 2),
        ("c", 2400, 2400, 0, 1),
    ]


def test_handles_edge_case_weights_fractional_caps_and_infeasible_budget(docs):
    weights = [("a", 1), ("a", 1), ("b", NAN), ("b", -4), (None, None), ("absent", 9)]
    assert summarize_by_source(
        allocate_mix(docs, weights, budget=3, max_epochs=2.5)
    ) == [
        (None, 0, 0, 0, 0),
        ("a", 250, 250, 2, 3),
        ("b", 0, 0, 0, 0),
        ("c", 0, 0, 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_on_partitioning_or_broadcasts(
    docs, monkeypatch
):
    baseline = to_sorted_tuples(allocate_mix(docs, [("c", 1)], budget=0.3))
    assert (
        to_sorted_tuples(allocate_mix(docs, [("c", 1)], budget=0.3, seed=1)) != baseline
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    assert (
        to_sorted_tuples(
            allocate_mix(
                docs.orderBy(desc("doc_id")).repartition(5), [("c", 1)], budget=0.3
            )
        )
        == baseline
    )


def test_round_robin_weights_follow_code_point_order_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = ["é", "Z", "", "🙂", "￿", *(f"src{i}" for i in range(200))]
    weights = assign_round_robin_weights(
        create_df(spark, "source string", [(name,) for name in [None, *names] * 2]),
        (5, 2, 1),
    )
    assert dict(weights.collect()) == {
        name: (5, 2, 1)[i % 3] for i, name in enumerate([*sorted(names), None])
    }


def test_edge_case_rows_are_sampled_as_allocated_without_python_udfs(odd_docs, no_docs):
    doc_sizes = measure_documents(odd_docs)
    mix = jobs.standard_mix(doc_sizes)
    allocated = mix.allocate(doc_sizes)
    sampled = mix.sample(odd_docs)
    assert to_sorted_tuples(allocated, "doc_id", "size") == sort_rows(
        (row[0], len(plain_words(row[1]))) for row in make_edge_case_rows()
    )
    assert sampled.columns == odd_docs.columns and not uses_python_udf(sampled)
    expected_copies = Counter(
        row.doc_id for row in allocated.collect() for _ in range(row.copies)
    )
    assert (
        Counter(row.doc_id for row in sampled.collect()) == expected_copies
        and allocated.where("copies > 2").isEmpty()
    )
    assert jobs.standard_mix(measure_documents(no_docs)).sample(no_docs).isEmpty()


def test_sample_sources_meet_targets_within_half_a_document(spark, medium_tables):
    rows = jobs.source_mix(spark, medium_tables).toPandas()
    sources = rows.groupby("source").agg(
        {"size": "max", "taken": "sum", "target": "max", "source_size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (
        abs(sources.taken - sources.target) <= sources["size"] / 2
    ).all() and rows.copies.max() == 2
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    target_per_weight = (sources.target / weights).max()
    assert list(sources.target) == pytest.approx(
        [
            min(target_per_weight * w, 2 * s)
            for w, s in zip(weights, sources.source_size)
        ]
    )
