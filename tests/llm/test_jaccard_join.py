"""Test that the Jaccard join finds the same links as an all-pairs comparison, regardless of region partitioning."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from panelcast.llm import frames, jobs, metric_join
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from panelcast.llm.regions import link_matrices
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    reference_shingles,
    generate_text,
)
from tests.work import measured


def reference_jaccard_join(rows, settings):
    shingle_sets = [reference_shingles(row[1], settings.width) for row in rows]
    threshold = settings.exact_threshold
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for i, row in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited, stack = visited | unvisited, [*stack, *unvisited]
        ids = [rows[member][0] for member in visited if rows[member][0] is not None]
        results.append(
            (row[0], len(shingle_sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return sort_rows(results)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randrange(3))
    return " ".join(words)


def make_near_duplicate_corpus(rng):
    """Generate a near-duplicate cluster, a chain of cumulative edits, texts sharing a prefix, and short texts."""
    original = generate_text(rng, 150)
    prefix = generate_text(rng, 40)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)
    ]
    prefixed_texts = [
        f"{prefix} {generate_text(rng, rng.randrange(60))}" for _ in range(100)
    ]
    texts = [
        *edit_chain,
        *near_duplicates,
        *prefixed_texts,
        *(generate_text(rng, rng.randrange(7)) for _ in range(60)),
    ]
    return rng.sample(texts, len(texts))


def make_dense_clusters(rng, n_clusters, cluster_size):
    """Generate dense clusters of one-word shingles from a vocabulary small enough that no word is rare."""
    vocabulary = [f"w{i}" for i in range(100)]
    centres = [rng.sample(vocabulary, 50) for _ in range(n_clusters)] * cluster_size
    return [
        " ".join(rng.sample(centre, 49) + rng.sample(vocabulary, 2))
        for centre in centres
    ]


@pytest.mark.parametrize(
    "settings",
    [
        pytest.param(JoinSettings(), id="defaults"),
        pytest.param(JoinSettings(4, 0.85, block_sets=16), id="few sets per block"),
        pytest.param(
            JoinSettings(2, 0.4, block_shingles=4000), id="few shingles per block"
        ),
        pytest.param(JoinSettings(3, 1), id="equal sets only"),
    ],
)
def test_near_duplicate_clusters_match_reference(spark, settings):
    rows = list(enumerate(make_near_duplicate_corpus(random.Random(1))))
    assert to_sorted_tuples(
        jaccard_classes(make_documents(spark, rows), settings)
    ) == reference_jaccard_join(rows, settings)


def test_pivots_partition_large_regions_over_multiple_rounds(spark, monkeypatch):
    rounds = []
    divide_blocks = metric_join._divide_blocks
    monkeypatch.setattr(
        metric_join,
        "_divide_blocks",
        lambda *args: rounds.append(1) or divide_blocks(*args),
    )
    rows = list(enumerate(make_dense_clusters(random.Random(2), 10, 40)))
    settings = JoinSettings(1, 0.93, block_sets=16)
    assert to_sorted_tuples(
        jaccard_classes(make_documents(spark, rows), settings)
    ) == reference_jaccard_join(rows, settings)
    assert len(rounds) > 1


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    build_tiles = metric_join._tiles
    monkeypatch.setattr(
        metric_join,
        "_tiles",
        lambda clusters: tile_row_counts.append(build_tiles(clusters).count())
        or build_tiles(clusters),
    )
    words = [f"w{i}" for i in range(300)]
    near_duplicates = [
        " ".join([*words[: i % 300], f"edit{i}", *words[i % 300 + 1 :]])
        for i in range(6000)
    ]
    docs = numbered(
        spark,
        [
            *near_duplicates,
            near_duplicates[0],
            " ".join(words[:280]),
            " ".join(words[:200]),
        ],
    )
    classes = jaccard_classes(docs, JoinSettings(block_sets=32))
    assert to_sorted_tuples(classes.groupBy("component_id", "n_links").count()) == [
        (0, 6001, 6002),
        (6002, 0, 1),
    ]
    assert sum(tile_row_counts) < 10 * len(near_duplicates)


def make_near_threshold_duplicates(count):
    """Generate copies with two words changed each. A pair links only if their edits are close together."""
    rng = random.Random(6)
    edit_positions = [rng.sample(range(200), 2) for _ in range(count)]
    return [
        " ".join(f"e{i}.{n}" if n in edit_positions[i] else f"w{n}" for n in range(200))
        for i in range(count)
    ]


def test_near_threshold_cluster_avoids_skew_and_keeps_tiles_small_without_broadcasts(
    spark, monkeypatch, configure, no_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    tile_dfs, build_tiles = [], metric_join._tiles
    monkeypatch.setattr(
        metric_join,
        "_tiles",
        lambda clusters: tile_dfs.append(build_tiles(clusters)) or tile_dfs[-1],
    )
    rows = list(enumerate(make_near_threshold_duplicates(400)))
    settings = JoinSettings(4, 0.85, block_sets=16)
    with measured(spark) as metrics:
        assert to_sorted_tuples(
            jaccard_classes(make_documents(spark, rows), settings)
        ) == reference_jaccard_join(rows, settings)
    stages = [
        task_bytes
        for task_bytes in metrics.by_task("Shuffle Read Metrics", "Local Bytes Read")
        if sum(task_bytes) > 100_000
    ]
    assert stages and all(
        max(task_bytes) < sum(task_bytes) / 2 for task_bytes in stages
    )
    n_tile_rows, avg_shingles = (
        tile_dfs[0].selectExpr("count(*)", "avg(size(shingles))").first()
    )
    # Each changed word removes four shingles and adds four.
    assert n_tile_rows <= 9 * len(rows) and avg_shingles <= 16


def test_documents_dominated_by_shared_boilerplate_need_no_tiling(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "_tiles", None)
    boilerplate = generate_text(random.Random(4), 70)
    texts = [
        " ".join([boilerplate, *(f"own{doc_id}.{i}" for i in range(30))])
        for doc_id in range(3000)
    ]
    classes = jaccard_classes(
        numbered(spark, [*texts, texts[7] + " more"]), JoinSettings(block_sets=32)
    )
    assert to_sorted_tuples(classes.where("n_links > 0"), "doc_id", "component_id") == [
        (7, 7),
        (3000, 7),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_link_matrices_finds_each_link_once_and_prunes_most_comparisons(seed):
    rng = random.Random(seed)
    shingle_ranges = [
        range(start := rng.randrange(200), start + rng.randint(90, 110))
        for _ in range(600)
    ]
    tags = pa.array([[]] * len(shingle_ranges), pa.list_(pa.int64()))
    columns = {
        "size": list(map(len, shingle_ranges)),
        "shingles": list(map(list, shingle_ranges)),
        "tags": tags,
    }
    members = pa.table({"set_id": range(len(shingle_ranges)), **columns})
    leaves = [
        (leaf["set_id"].to_numpy(), adjacency)
        for leaf, adjacency in link_matrices(members, seed, Fraction(19, 20))
    ]
    links = sorted(
        (ids[a], ids[b])
        for ids, adjacency in leaves
        for a, b in zip(*adjacency.nonzero())
    )
    indexed_sets = list(enumerate(map(set, shingle_ranges)))
    assert links == [
        (i, j)
        for i, a in indexed_sets
        for j, b in indexed_sets
        if i != j and 20 * len(a & b) >= 19 * len(a | b)
    ]
    assert sum(adjacency.size for _, adjacency in leaves) < len(shingle_ranges) ** 2 / 3


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    docs = numbered(spark, [" ".join(words), " ".join(words[:20]), " ".join(words[4:])])
    assert to_sorted_tuples(jaccard_classes(docs, JoinSettings(4, 0.85))) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 16, 2, 0),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert to_sorted_tuples(jaccard_classes(odd_docs)) == reference_jaccard_join(
        make_edge_case_rows(), JoinSettings()
    )
    assert jaccard_classes(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row[:2]
        for row in make_edge_case_rows()
        if row[0] != 5 and (row[0], row[2]) != (None, "de")
    }
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_connected_components_of_long_path_and_star_graphs(spark):
    rng = random.Random(3)
    path, star = ([rng.getrandbits(63) - 2**62 for _ in range(500)] for _ in range(2))
    edges = create_df(
        spark,
        "node bigint, other bigint",
        [*zip(path, path[1:]), *((star[0], leaf) for leaf in star)],
    )
    expected = [
        (node, min(nodes))
        for nodes in (path, star)
        for node in nodes
        if node != min(nodes)
    ]
    assert to_sorted_tuples(connected_components(edges)) == sorted(expected)


def test_job_matches_reference_on_sample_documents(spark, small_tables):
    rows = to_sorted_tuples(
        jobs.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(
        jobs.jaccard_join(spark, small_tables)
    ) == reference_jaccard_join(rows, JoinSettings(4, 0.85))
