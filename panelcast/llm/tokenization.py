"""Encode texts to SentencePiece ids and decode them again, for unigram and byte-pair models.

Each task joins the different words of a batch into one text and segments it in ``lattice``. The
sentencepiece package only reads the model file and applies its normalisation rules.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelcast.llm.arrays import Ragged, code_points, counts_to_offsets, utf8_bytes
from panelcast.llm.batches import map_texts, map_values, iter_slices
from panelcast.llm.lattice import BestScore, Lattice, MergeOrder, Pieces

SPACE_MARK = "▁"
# Large batches deduplicate more words, while the lattice is faster on slices that fit in the CPU cache.
BATCH_BYTES, LATTICE_BYTES = 3 << 20, 1 << 17
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_Kind = ModelProto.SentencePiece


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model for batch encoding and decoding, built by ``parse_model``."""

    serialized: bytes
    pieces: Pieces
    rule: BestScore | MergeOrder
    byte_ids: np.ndarray
    surfaces: pa.BinaryArray
    words_are_separate: bool
    adds_space: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = utf8_bytes(
            pa.array(self._normalizer.normalize(texts.to_pylist()), pa.large_string())
        )
        word_offsets = self._word_bounds(normalized)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(normalized.values)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        chunks = [
            self._segment(words.dictionary[rows])
            for rows in iter_slices(words.dictionary, LATTICE_BYTES)
        ]
        tokens = Ragged.from_arrow(
            pa.chunked_array(chunks, pa.list_(pa.int32())).take(words.indices)
        )
        return Ragged(
            tokens.values,
            tokens.offsets[np.searchsorted(word_offsets, normalized.offsets)],
        ).to_arrow()

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.pieces.unknown
        )
        surfaces = utf8_bytes(self.surfaces.take(ids))
        offsets = surfaces.offsets[
            counts_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(surfaces.values, offsets[1:])[:-1]
        )
        return pa.array(
            [text.removeprefix(" " * self.adds_space) for text in texts], pa.string()
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized, num_threads=1)

    def _word_bounds(self, texts: Ragged) -> np.ndarray:
        """Return the byte offset of each text and, if no piece spans words, of each run of space marks."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self.words_are_separate:
            first, second, third = SPACE_MARK.encode()
            marks = np.flatnonzero(texts.values == first)
            marks = marks[
                (texts.values[marks + 1] == second) & (texts.values[marks + 2] == third)
            ]
            is_boundary[marks] = True
            is_boundary[marks + 3] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        word_offsets = counts_to_offsets(lengths + 1)
        text = np.insert(
            code_points(utf8_bytes(words).values.tobytes().decode()) + 1,
            np.cumsum(lengths),
            0,
        )
        lattice = Lattice(text, self.pieces)
        last_piece = self.rule.relax(lattice)
        ends = lattice.trace_back(last_piece)
        ends = ends[text[ends - 1] > 0]
        pieces = Ragged(
            last_piece[ends].astype(np.int32),
            np.searchsorted(ends, word_offsets, side="right"),
        )
        return self._spell_unknown(pieces, text[ends - 1] - 1).to_arrow()

    def _spell_unknown(self, pieces: Ragged, last_characters: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters or, without byte pieces, collapse each run into one id."""
        is_unknown = pieces.values == self.pieces.unknown
        if not len(self.byte_ids):
            return pieces.where(
                ~(
                    is_unknown
                    & np.append(False, is_unknown[:-1] & (np.diff(pieces.owners) == 0))
                )
            )
        unknown_chars = last_characters[is_unknown]
        counts = np.ones(len(is_unknown), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(pieces.values, counts)
        utf8 = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return Ragged(ids, counts_to_offsets(counts)[pieces.offsets])


def parse_model(serialized: bytes) -> Tokenizer:
    """Build a tokenizer from the contents of a ``.model`` file."""
    model = ModelProto.FromString(serialized)
    spec = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "Only unigram and byte-pair models that mark the start of a word are supported."
        )
    if any(entry.type in (_Kind.USER_DEFINED, _Kind.UNUSED) for entry in model.pieces):
        raise ValueError("Models with user-defined or unused pieces are not supported.")

    piece_ids, byte_ids = (
        {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_type
        }
        for piece_type in (_Kind.NORMAL, _Kind.BYTE)
    )
    scores = np.array([entry.score for entry in model.pieces], np.float32)
    if spec.model_type == TrainerSpec.BPE:
        rule = MergeOrder(piece_ids, scores)
        piece_ids = rule.reachable
    else:
        scores[spec.unk_id] = scores[list(piece_ids.values())].min() - _UNKNOWN_PENALTY
        rule = BestScore(scores)
    return Tokenizer(
        serialized=serialized,
        pieces=Pieces.from_vocabulary(piece_ids, len(scores), spec.unk_id),
        rule=rule,
        byte_ids=np.array([byte_ids[piece] for piece in sorted(byte_ids)], np.int32),
        surfaces=pa.array(
            [_surface(entry, spec.unk_surface) for entry in model.pieces]
        ),
        words_are_separate=not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_ids
        ),
        adds_space=normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces,
    )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``.model`` file from any storage Spark can read. The tokenizer is serialised with each task."""
    return parse_model(
        bytes(spark.read.format("binaryFile").load(path).first().content)
    )


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text to token ids, without BOS or EOS tokens. Null or empty text yields an empty array."""
    return map_texts(text, tokenizer.encode, "array<int>", BATCH_BYTES)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to normalised text. A null array yields an empty string.

    Control ids are dropped, null and out-of-range ids decode to the model's unknown token, and invalid
    UTF-8 decodes to U+FFFD. SentencePiece represents a space as U+2581, so that character decodes to a space.
    """
    return map_values(ids, tokenizer.decode, "string")


def tokenize_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, without a shuffle.

    Null or empty text yields no ids, and long text is never truncated. Ties are broken by the leftmost merge
    (BPE) or the longer last piece (unigram). Duplicate rows and rows with a null id are encoded as usual,
    other columns are ignored, and empty input yields empty output.
    """
    return docs.select("doc_id", encode("text", tokenizer).alias("ids")).withColumn(
        "n_tokens", size("ids")
    )


def _surface(entry: _Kind, unk_text: str) -> bytes:
    if entry.type == _Kind.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    return (
        {_Kind.CONTROL: "", _Kind.UNKNOWN: unk_text}
        .get(entry.type, entry.piece.replace(SPACE_MARK, " "))
        .encode()
    )
