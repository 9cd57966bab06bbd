"""Split a batch of texts into dictionary-encoded words, for operators that need exact matches rather than hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import Ragged, counts_to_offsets


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte ranges of ``data``, which has a newline before and after each text.

    Text ``t`` begins at byte ``text_starts[t]`` and has the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], word_byte_mask: bytes) -> "Words":
        """Split texts using ``word_byte_mask``, a 256-entry lookup table of word bytes that must exclude newline."""
        joined = b"\n".join([b"", *texts, b""])
        in_word = np.frombuffer(joined.translate(word_byte_mask), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        data = np.frombuffer(joined, np.uint8)
        return cls(
            data, in_word, starts, ends, text_starts, starts.searchsorted(text_starts)
        )

    def numbered(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the vocabulary."""
        encoded = from_utf8_list(
            Ragged.from_counts(self.data[self.in_word], self.ends - self.starts)
        ).dictionary_encode()
        return Ragged(encoded.indices.to_numpy(), self.offsets), encoded.dictionary


def to_utf8_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def from_utf8_list(encoded: Ragged) -> pa.StringArray:
    """Convert rows of UTF-8 bytes to an Arrow string array."""
    offsets = pa.array(encoded.offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(encoded), offsets, pa.py_buffer(encoded.values)
    )
