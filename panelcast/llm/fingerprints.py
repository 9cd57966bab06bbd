"""FracMinHash sketches (Broder, 1997; Irber et al., 2022), which keep every shingle hash below a fixed threshold.

Sketch size scales with text length, and a given shingle is either always or never sampled. Set operations
on sketches therefore estimate the same operations on the texts, even between a paragraph and a book,
where a fixed-size signature of the book would contain none of the paragraph's shingles.

Sketches are sorted arrays of longs, comparable if built with the same width and fraction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    concat_ws,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from panelcast.llm.arrays import (
    HASH_RANGE,
    hash_words,
    splitmix64_finalize,
    hash_shingles,
    concat_ranges,
)
from panelcast.llm.batches import map_texts, to_struct_array

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text's ``width``-word shingles, normalizing whitespace and ASCII case.

    A text with fewer than ``width`` words is a single shingle. Null and empty texts have an empty sketch,
    and texts with up to roughly ``1 / fraction`` shingles may also have one.
    """
    return fingerprint(text, fraction, width)["sketch"]


def fingerprint(
    text: Column | str, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_WORDS
) -> Column:
    """Return a struct of ``sketch`` and ``words_hash``; the hash distinguishes texts too short to have a sketch."""
    max_hash = _max_sampled_hash(fraction)

    def fingerprint_batch(texts: pa.Array) -> pa.StructArray:
        words = hash_words(texts)
        hashes = hash_shingles(words, width)
        positional_hashes = splitmix64_finalize(
            words.values + concat_ranges(1, words.counts).view(np.uint64)
        )
        words_hash = np.diff(
            np.append(np.uint64(0), np.cumsum(positional_hashes))[words.offsets]
        ).view(np.int64)
        return to_struct_array(
            sketch=hashes.where(hashes.values <= max_hash).distinct().to_arrow(),
            words_hash=words_hash,
        )

    return map_texts(text, fingerprint_batch, "sketch array<bigint>, words_hash bigint")


def fingerprint_documents(
    docs: DataFrame, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``words_hash`` for every row, without a shuffle.

    Identical texts get identical sketches. Null and empty texts get an empty sketch, and sketch size is not
    capped for long texts. Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    Empty input produces empty output.
    """
    return docs.select(
        "doc_id", fingerprint("text", fraction, width).alias("found")
    ).select("doc_id", "found.*")


def merge(left: Column | str, right: Column | str) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return sort_array(array_union(left, right))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller ``fraction`` without rereading the text."""
    return F.filter(hashes, lambda value: value <= _max_sampled_hash(fraction))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compare two fingerprints using ``estimate_jaccard``.

    If both sketches are empty, return 1 when ``words_hash`` matches and 0 otherwise.
    """
    has_same_words = (left["words_hash"] == right["words_hash"]).cast("double")
    return coalesce(estimate_jaccard(left["sketch"], right["sketch"]), has_same_words)


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        concat_ws("", transform(hashes, lambda value: lpad(F.hex(value), 16, "0")))
    )


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    return int(fraction * HASH_RANGE) - 1
