"""Split a batch of texts into hashed words, shingles or subwords with vectorized operations."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Lookup tables marking which of the 256 byte values are word characters. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# Shingle hashes are uniformly distributed over [0, HASH_RANGE), so they fit in a signed long.
HASH_RANGE = 1 << 63

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Unicode letters and combining marks. The last entry covers all code points beyond the Basic Multilingual Plane.
_IS_LETTER = np.array(
    [unicodedata.category(chr(code))[0] in "LM" for code in range(0x10001)]
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one variable-length list per row, stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(cls, values: np.ndarray, counts: Sequence[int]) -> "Ragged":
        return cls(values, counts_to_offsets(counts))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        combined = (
            lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        )
        return cls.from_counts(
            combined.flatten().to_numpy(), combined.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        counts = self.counts[row_indices]
        return Ragged.from_counts(
            self.values[concat_ranges(self.offsets[row_indices], counts)], counts
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one per value) within each row. Empty rows sum to 0."""
        non_empty = self.counts > 0
        totals = np.zeros(len(self))
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def distinct(self, max_occurrences: int = 1) -> "Ragged":
        """Sort each row in ascending order and keep at most ``max_occurrences`` of each value."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        keep_mask = np.ones(len(values) + max_occurrences, bool)
        keep_mask[max_occurrences:-max_occurrences] = (
            values[max_occurrences:] != values[:-max_occurrences]
        )
        keep_mask[self.offsets[:, None] + np.arange(max_occurrences)] = True
        return Ragged(values, self.offsets).where(keep_mask[:-max_occurrences])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each string or binary value. The input must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return Ragged(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Ragged:
    """Compute a 64-bit hash for each word of each text, in order, after lowercasing ASCII letters."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    in_word = np.frombuffer(joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Hash words in 8-byte blocks, mixing in each block's distance from the end of the word to encode its position.
    block_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(ends, block_counts) - positions
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    blocks = uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]
    hashes = np.add.reduceat(
        splitmix64_finalize(blocks + remaining.view(np.uint64) * _GOLDEN_RATIO),
        counts_to_offsets(block_counts)[:-1],
    )
    return Ragged(
        hashes,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in encoded])),
    )


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each shingle of ``shingle_size`` words. A shorter text yields one shingle, or none if it has no words."""
    num_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(num_words)
    padded = np.concatenate([words.values, np.zeros(shingle_size, np.uint64)])
    hashes = np.zeros(num_words, np.uint64)
    for position in range(shingle_size):
        hashes = hashes * _GOLDEN_RATIO + np.where(
            remaining > position, padded[position : position + num_words], 0
        )
    is_complete = remaining >= np.repeat(
        np.minimum(words.counts, shingle_size), words.counts
    )
    return Ragged(
        (splitmix64_finalize(hashes) >> 1).view(np.int64), words.offsets
    ).where(is_complete)


def hash_subwords(
    texts: pa.Array, ngram_sizes: Sequence[int], bits: int
) -> Iterator[Ragged]:
    """Yield ``bits``-bit hashes of the words' character n-grams, one array per n-gram size (3 or more).

    A word is a lowercased sequence of letters. Both word boundaries count as characters, so prefixes and
    suffixes hash differently from the same letters inside a word.
    """
    lowercased = [text.lower() for text in texts.to_pylist()]
    offsets = counts_to_offsets([len(text) + 1 for text in lowercased])
    codes = code_points(" ".join(["", *lowercased, " " * max(ngram_sizes)]))
    is_letter = _IS_LETTER.take(codes, mode="clip")
    letters = codes * is_letter
    num_chars = offsets[-1]
    hashes = np.ones(num_chars, np.uint32)
    within_word = np.ones(num_chars, bool)
    for position in range(max(ngram_sizes)):
        hashes = (
            (hashes ^ (hashes >> 15)) + letters[position : position + num_chars]
        ) * np.uint32(0x9E3779B1)
        if position + 1 in ngram_sizes:
            yield Ragged(hashes >> (32 - bits), offsets).where(within_word)
        if position:
            within_word &= is_letter[position : position + num_chars]
