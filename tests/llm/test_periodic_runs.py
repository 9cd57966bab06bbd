"""Test periodic run detection against a brute-force scan of every period. All texts are synthetic."""

import random
import time
from itertools import product

import pyarrow as pa
import pytest

from panelcast.llm.periodic_runs import (
    RunSettings,
    collapse_runs,
    detect_runs,
    find_runs,
    iter_runs_from_matches,
    most_repeated_run,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    numbered,
    make_edge_case_rows,
    get_physical_plan,
    plain_words,
)


def reference_periodic_runs(words, settings=RunSettings()):
    runs = []
    for period in range(1, len(words) // settings.min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(
                    settings.min_words, settings.min_repeats * period
                ):
                    span = words[start:end]
                    if not any(span[lag:] == span[:-lag] for lag in range(1, period)):
                        runs.append((start, end - start, period))
                start = end - period + 1
    return sorted(runs)


def remove_repeats(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def make_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(["a", "b", "A", "é", "long" * 5], k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1)
    return (
        make_nested_repeats(rng, 0)
        + (unit * 7)[: rng.randint(2 * len(unit), 6 * len(unit))]
    )


def assert_runs_match_reference(texts, settings=RunSettings()):
    results = find_runs(pa.array(texts), settings, single_spaces=True).to_pylist()
    for words, result in zip(map(plain_words, texts), results, strict=True):
        runs = reference_periodic_runs(words, settings)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert (result["n_words"], result["collapsed"]) == (
            len(words),
            " ".join(remove_repeats(words, runs)),
        )


@pytest.mark.parametrize(
    "settings", [RunSettings(), RunSettings(1, 3), RunSettings(11, 5)]
)
def test_all_short_texts_over_two_word_vocabulary_match_reference(settings):
    assert_runs_match_reference(
        [" ".join(text) for size in range(14) for text in product("ab", repeat=size)],
        settings,
    )


@pytest.mark.parametrize("settings", [RunSettings(), RunSettings(1, 3)])
def test_nested_and_overlapping_runs_match_reference(settings):
    rng = random.Random(1)
    texts = [
        make_nested_repeats(rng, rng.randint(1, 3)) + make_nested_repeats(rng, 1)
        for _ in range(300)
    ]
    assert_runs_match_reference(
        [rng.choice([" ", "\n", " \t\r"]).join(["", *words]) for words in texts],
        settings,
    )


def test_periods_near_powers_of_two_at_min_length_boundary():
    units = [
        [f"w{i}" for i in range(period)]
        for period in (2, 3, 4, 5, 31, 32, 33, 64, 65, 129)
    ]
    assert_runs_match_reference(
        [" ".join((unit * 4)[offset:]) for unit in units for offset in (0, 1)]
    )


def test_runs_from_exhaustive_matches_equal_reference():
    rng = random.Random(2)
    for words in (make_nested_repeats(rng, 2) for _ in range(100)):
        matches = [
            (i, lag, 1)
            for i, word in enumerate(words)
            for lag in range(1, i + 1)
            if words[i - lag] == word
        ]
        assert sorted(
            iter_runs_from_matches(matches, RunSettings())
        ) == reference_periodic_runs(words)


def test_runs_are_yielded_lazily():
    matches = iter(
        [
            *((pos, 1, 1) for pos in range(1, 7)),
            *((pos, 1, 1) for pos in range(9, 99, 2)),
        ]
    )
    assert next(iter_runs_from_matches(matches, RunSettings())) == (0, 7, 1)
    assert next(matches)[0] < 15


def test_long_texts_with_small_vocabulary_avoid_quadratic_time():
    rng, size = random.Random(3), 300_000
    texts = [
        "a " * size,
        ("a " * (size // 5 - 1) + "b ") * 5,
        " ".join(rng.choices("01", k=size)),
    ]
    start_time = time.process_time()
    constant, blocks, bits = find_runs(pa.array(texts), RunSettings()).to_pylist()
    assert time.process_time() - start_time < 20
    assert (constant["runs"], constant["collapsed"]) == (
        [{"start": 0, "length": size, "period": 1}],
        "a ",
    )
    assert len(blocks["runs"]) == 6 and blocks["collapsed"] == "a b "
    assert len(bits["runs"]) > 1000


def test_collapse_runs_preserves_whitespace_and_texts_without_runs(spark):
    texts = [
        " Title\n\nbuy now buy  now\tbuy now buy now\nEnd. ",
        "no no no no no\r\n",
        "",
        None,
        "ü ü ü ü ü ü",
    ]
    expected = [" Title\n\nbuy now\nEnd. ", *texts[1:4], "ü"]
    assert to_sorted_tuples(
        collapse_runs(numbered(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


def test_most_repeated_run_maximizes_repeats_and_breaks_ties_by_position(spark):
    texts = [
        "a b " * 6 + "c " * 6,
        "a b " * 6 + "c " * 7,
        "a b c " * 4 + "a x " + "d e " * 4 + "d",
        "a",
    ]
    top_runs = detect_runs(numbered(spark, texts)).select(
        "doc_id", most_repeated_run("runs").alias("run")
    )
    assert to_sorted_tuples(top_runs, "doc_id", "run.*") == [
        (0, 0, 12, 2),
        (1, 12, 7, 1),
        (2, 14, 9, 2),
        (3, None, None, None),
    ]


def test_handles_edge_case_rows_without_shuffle(odd_docs, no_docs):
    detected = detect_runs(odd_docs, single_spaces=True)
    rows = detected.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(detected)
    assert [(row.doc_id, *run) for row in rows for run in row.runs] == [
        (9, 0, 40_000, 1)
    ]
    expected = [
        "again" if doc_id == 9 else " ".join(plain_words(text))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sorted(row.collapsed for row in rows) == sorted(expected)

    collapsed = collapse_runs(odd_docs)
    assert collapsed.columns == odd_docs.columns
    assert to_sorted_tuples(collapsed.exceptAll(odd_docs), "doc_id", "text") == [
        (9, "again ")
    ]
    assert detect_runs(no_docs).isEmpty() and collapse_runs(no_docs).isEmpty()


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunSettings(min_repeats=2)
