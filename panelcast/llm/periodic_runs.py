"""Detect and collapse periodic runs: spans of text in which the same word sequence repeats consecutively.

When a text is compared with itself, a run of period ``q`` is a contiguous diagonal of matches at lag ``q``.
``iter_runs_from_matches`` makes a single pass. Each word's earlier occurrences increment the match length at
their lags. A diagonal that the word does not extend has ended, and is emitted immediately if long enough.

Enumerating all earlier occurrences would be quadratic on exactly the texts of interest, since every word in a
run occurs many times. ``find_earlier_occurrences`` prunes those that cannot be one period back.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from panelcast.llm.arrays import NON_SPACE, Ragged
from panelcast.llm.batches import map_texts, to_struct_array
from panelcast.llm.frames import row_struct
from panelcast.llm.word_ids import Words, from_utf8_list, to_utf8_list

_RUN_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_MATCH_BATCH_SIZE = 1 << 16

# A word's position, the lag to an earlier occurrence, and the known match length in words ending at that position.
Match = tuple[int, int, int]


@dataclass(frozen=True)
class RunSettings:
    """A run must span at least ``min_words`` words and repeat its period at least ``min_repeats`` times."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must repeat at least three times.")


def detect_runs(
    docs: DataFrame, settings: RunSettings = RunSettings(), single_spaces: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for every row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a zero-based word
    offset ``start``, a ``length`` and its smallest ``period``. Runs may nest or overlap, and are sorted by start,
    then period. ``collapsed`` omits every word after a run's first period, along with the whitespace before
    that word. With ``single_spaces``, the remaining words are joined by single spaces.

    Null and empty texts have no runs and collapse to an empty string. Long texts are not truncated, and the
    period is unbounded. Rows with duplicate or null ids each get their own result, other columns are ignored,
    and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _run_detection_column(settings, single_spaces).alias("found")
    ).select("doc_id", "found.*")


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Collapse runs in ``text``, preserving all rows and columns. Null texts and texts without runs are unchanged."""
    with_runs = docs.select(
        row_struct(),
        _run_detection_column(settings, single_spaces=False).alias("found"),
    )
    text = when(col("row.text").isNotNull(), col("found.collapsed"))
    return with_runs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def iter_runs_from_matches(
    matches: Iterable[Match], settings: RunSettings
) -> Iterator[tuple[int, int, int]]:
    """Yield each run's start, length and period as soon as it ends. Matches must be sorted by position and lag."""
    active: dict[int, int] = {}
    end = 0
    for position, occurrences in chain(groupby(matches, itemgetter(0)), [(-1, ())]):
        extendable = active if position == end else {}
        extended = {
            lag: extendable.pop(lag, match_length - 1) + 1
            for _, lag, match_length in occurrences
        }
        if active:
            yield from _filter_qualifying_runs(active, end, settings)
        active, end = extended, position + 1


def _filter_qualifying_runs(
    diagonals: dict[int, int], end: int, settings: RunSettings
) -> Iterator[tuple[int, int, int]]:
    """Yield runs that meet the thresholds, skipping multiples of a period, which come later and span the same words."""
    seen_lengths = set()
    for lag, match_length in diagonals.items():
        length = lag + match_length
        if (
            length >= max(settings.min_words, settings.min_repeats * lag)
            and length not in seen_lengths
        ):
            seen_lengths.add(length)
            yield end - length, length, lag


def find_earlier_occurrences(words: Ragged) -> Iterator[Match]:
    """Yield each word's earlier occurrences in the same text that could be one period back in a run.

    Let ``width`` be the period rounded up to a power of two. The diagonal reaches that length before the third
    repeat ends. From then on, the occurrence one period back is the nearest that ends the same ``width``-gram,
    as a nearer one would imply a smaller period. Each word therefore needs at most one occurrence per width.
    """
    positions = np.arange(len(words.values))
    ngram_keys = words.owners * len(positions) + words.values
    match_chunks = [np.zeros((0, 3), np.int64)]
    width = 1
    while len(positions):
        order = np.argsort(ngram_keys, kind="stable")
        is_repeat = np.diff(ngram_keys[order]) == 0
        sorted_positions = positions[order]
        later_positions = sorted_positions[1:]
        lags = np.diff(sorted_positions)
        is_match = is_repeat & (lags > width // 2) & (lags <= width)
        match_chunks.append(
            np.column_stack(
                [
                    later_positions[is_match],
                    lags[is_match],
                    np.full(is_match.sum(), width),
                ]
            )
        )

        # An n-gram of twice the width can only repeat if both of its halves do.
        has_duplicate = np.append(is_repeat, False) | np.append(False, is_repeat)
        ngram_ids = np.zeros(len(words.values) + width, np.int64)
        ngram_ids[sorted_positions + width] = (
            np.cumsum(np.append(True, ~is_repeat)) * has_duplicate
        )
        positions = positions[
            (ngram_ids[positions] > 0) & (ngram_ids[positions + width] > 0)
        ]
        ngram_keys = (
            ngram_ids[positions] * len(ngram_ids) + ngram_ids[positions + width]
        )
        width *= 2

    matches = np.concatenate(match_chunks)
    matches = matches[np.argsort(matches[:, 0], kind="stable")]
    for batch_start in range(0, len(matches), _MATCH_BATCH_SIZE):
        yield from zip(
            *matches[batch_start : batch_start + _MATCH_BATCH_SIZE].T.tolist()
        )


def _run_detection_column(settings: RunSettings, single_spaces: bool) -> Column:
    return map_texts(
        "text",
        lambda texts: find_runs(texts, settings, single_spaces),
        _RUN_RESULT_SCHEMA,
    )


def find_runs(
    texts: pa.Array, settings: RunSettings, single_spaces: bool = False
) -> pa.StructArray:
    """Compute the ``detect_runs`` result columns for one batch of texts."""
    words = Words.split(to_utf8_list(texts), NON_SPACE)
    word_ids, _ = words.numbered()
    sorted_runs = sorted(
        iter_runs_from_matches(find_earlier_occurrences(word_ids), settings),
        key=itemgetter(0, 2),
    )
    starts, lengths, periods = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    starts_by_text = Ragged(starts, starts.searchsorted(word_ids.offsets))
    runs = to_struct_array(
        start=starts - word_ids.offsets[starts_by_text.owners],
        length=lengths,
        period=periods,
    )
    drop_mask = _range_coverage_mask(
        starts + periods, starts + lengths, len(word_ids.values)
    )
    return to_struct_array(
        n_words=word_ids.counts,
        runs=pa.ListArray.from_arrays(
            pa.array(starts_by_text.offsets, pa.int32()), runs
        ),
        collapsed=_remove_words(words, drop_mask, single_spaces),
    )


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_words(
    words: Words, drop_mask: np.ndarray, single_spaces: bool
) -> pa.StringArray:
    """Return the texts without the words marked in ``drop_mask``, which must not mark the first word of a text."""
    data = words.data
    keep_mask = np.ones(len(words.data), bool)
    if single_spaces:
        data = data.copy()
        keep_mask = words.in_word.copy()
        space_positions = (
            np.delete(words.starts, words.offsets[words.offsets < len(words.starts)])
            - 1
        )
        data[space_positions], keep_mask[space_positions] = ord(" "), True
    keep_mask[words.text_starts - 1] = False
    for start, end in (
        words.ends[np.flatnonzero(np.diff(drop_mask, append=False))]
        .reshape(-1, 2)
        .tolist()
    ):
        keep_mask[start:end] = False
    return from_utf8_list(Ragged(data, words.text_starts).where(keep_mask))
