"""Test phrase mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest

from panelcast.llm import jobs, phrase_counts
from panelcast.llm.collocations import mine_collocations, score_phrases
from panelcast.llm.collocations_sql import TOP_COLLOCATIONS
from panelcast.llm.phrase_counts import MiningSettings, frequent_phrases, local_supports
from tests.builders import create_df
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    numbered,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows, settings, top=2000):
    counts = reference_ngram_counts(rows, settings.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= settings.min_count
    }
    fragments, scored = set(), []
    for (lang, phrase), count in candidates.items():
        words = phrase.split(" ")
        subphrases = {
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        }
        fragments |= {
            (lang, subphrase)
            for subphrase in subphrases - {phrase}
            if 2 * count >= counts[lang, subphrase]
        }
        splits = []
        for split_index in range(1, len(words)):
            left_count = counts[lang, " ".join(words[:split_index])]
            right_count = counts[lang, " ".join(words[split_index:])]
            splits.append(
                (
                    10**6 * count * count // (left_count * right_count),
                    split_index,
                    left_count,
                    right_count,
                )
            )
        scored.append((lang, -min(splits)[0], -count, phrase.encode(), min(splits)[1:]))
    ranks, ranked = Counter(), []
    for lang, score, count, phrase, weakest_split in sorted(scored):
        if (lang, phrase.decode()) not in fragments and ranks[lang] < top:
            ranks[lang] += 1
            ranked.append(
                (
                    lang,
                    ranks[lang],
                    phrase.decode(),
                    -count,
                    *weakest_split,
                    -score,
                    counts[lang, ""],
                )
            )
    return ranked


def make_collocation_corpus():
    rng = random.Random(8)
    terms = ["the"] * 6 + [
        "New York City",
        "new york",
        "É é",
        "ab c",
        "🙂",
        "￮",
        "x\0",
        "ha ha ha",
        *"pqrstuvw",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\x0b\x0c\r", " . "]
    texts = [
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(doc_id % 60))
        for doc_id in range(600)
    ]
    languages = ["en", "en", "EN", "und", None, ""]
    return [
        (doc_id, text.rstrip(), rng.choice(languages))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        MiningSettings(shards=1),
        MiningSettings(block_bytes=4000),
        MiningSettings(7, 5, 9),
        MiningSettings(2, 1, 4),
    ],
)
def test_counts_are_exact_regardless_of_partitioning(spark, settings):
    counts = reference_ngram_counts(
        make_collocation_corpus(), settings.max_words
    ).items()
    expected = sorted(
        (*key, count)
        for key, count in counts
        if count >= settings.min_count or not key[1]
    )
    assert (
        to_sorted_tuples(
            frequent_phrases(make_documents(spark, make_collocation_corpus()), settings)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "top"),
    [(MiningSettings(), 2000), (MiningSettings(3, 4, 2, 9000), 150)],
)
def test_ranks_match_reference(spark, configure, settings, top):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = reference_collocations(make_collocation_corpus(), settings, top)
    assert (
        len(expected) > 200
        and to_sorted_tuples(
            mine_collocations(
                make_documents(spark, make_collocation_corpus()), settings, top
            )
        )
        == expected
    )


def test_local_support_thresholds_have_no_false_negatives():
    rng = random.Random(9)
    for min_count in range(1, 200):
        supports = local_supports(
            {shard: rng.randint(1, 50) for shard in range(rng.randint(1, 9))}, min_count
        )
        assert sum(support - 1 for support in supports.values()) < min_count
    assert local_supports({0: 500, 1: 300, 2: 200}, 10) == {0: 5, 1: 3, 2: 2}


def test_finds_sparsely_distributed_phrases_at_exactly_min_count(spark):
    texts = [f"a{n} b{n}" for n in range(200) for _ in range(9 + n % 2)]
    collocations = mine_collocations(
        numbered(spark, texts), MiningSettings(block_bytes=2000)
    )
    assert to_sorted_tuples(collocations, "phrase", "count", "score") == sorted(
        (f"a{n} b{n}", 10, 10**6) for n in range(1, 200, 2)
    )


def test_first_pass_prunes_most_phrases_and_texts_are_shuffled_once(spark, monkeypatch):
    rng = random.Random(10)
    candidate_counts = []
    count_candidates = phrase_counts._count_candidates
    rows = [(doc_id, generate_text(rng, 100), "en") for doc_id in range(600)]

    def spy_count_candidates(*args):
        candidate_counts.append(count_candidates(*args))
        return candidate_counts[0]

    monkeypatch.setattr(phrase_counts, "_count_candidates", spy_count_candidates)
    frequent_df = frequent_phrases(
        make_documents(spark, rows), MiningSettings(block_bytes=25_000)
    )
    assert (
        len(frequent_df.collect())
        < candidate_counts[0].select("phrase").distinct().count()
        < len(reference_ngram_counts(rows, 3)) / 20
    )
    plan = get_physical_plan(frequent_df).split("== Initial Plan ==")[0]
    assert (
        plan.count("ReusedExchange") == 2
        and plan.count("- Exchange") == 5
        and "Broadcast" not in plan
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**15 + 1
    counts = {
        "a": large_count + 1,
        "b": large_count,
        "a b": large_count,
        "x": 90,
        "y": 90,
        "z": 90,
        "x y": 21,
        "y z": 21,
        "x y z": 10,
    }
    counts_df = create_df(
        spark,
        "lang string, phrase string, count bigint",
        [("en", *row) for row in counts.items()],
    )
    assert to_sorted_tuples(score_phrases(counts_df), "phrase", "cut", "score") == [
        ("a b", 1, 999_999),
        ("x y", 1, 54_444),
        ("x y z", 1, 52_910),
        ("y z", 1, 54_444),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    assert to_sorted_tuples(mine_collocations(odd_docs)) == reference_collocations(
        make_edge_case_rows(), MiningSettings()
    )
    assert (
        mine_collocations(no_docs).isEmpty()
        and mine_collocations(numbered(spark, [None, "", ". ,"])).isEmpty()
    )


def test_job_matches_duckdb_query(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(TOP_COLLOCATIONS).to_arrow_table()
    assert_same_rows(jobs.phrase_collocations(spark, medium_tables), expected)
