"""Test that token IDs match the sentencepiece package and that decoding restores the original text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelcast.llm import jobs
from panelcast.llm.lattice import suffix_array
from panelcast.llm.tokenization import decode, parse_model, tokenize_documents
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import sort_rows, make_edge_case_rows

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "--",
    ");",
    "0",
    "é",
    "漢",
    "🙂",
]


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def tokenizer(serialized):
    return parse_model(serialized)


@pytest.fixture(scope="module")
def package(serialized):
    return SentencePieceProcessor(model_proto=serialized)


def make_random_tokenizer_model(seed: int, model_type: int) -> ModelProto:
    """Build a random model over a tiny alphabet, with cross-word pieces, tied scores and no byte fallback."""
    rng = random.Random(seed)
    model = ModelProto(
        trainer_spec={"model_type": model_type}, normalizer_spec={"name": "identity"}
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in sorted(
        {
            *"abc▁",
            *("".join(rng.choices("aabc▁", k=rng.randint(2, 5))) for _ in range(90)),
        }
    ):
        model.pieces.add(piece=piece, score=-rng.randint(1, 30))
    return model


@given(
    st.lists(st.integers(1, 400), min_size=1, max_size=300)
    | st.lists(st.integers(1, 2), min_size=1)
)
@settings(max_examples=100)
def test_suffix_array_is_sorted_to_given_depth(symbols):
    prefixes = [
        symbols[start : start + 16] for start in suffix_array(np.array(symbols), 16)
    ]
    assert prefixes == sorted(
        symbols[start : start + 16] for start in range(len(symbols))
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(max_examples=150)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(
    tokenizer, package, texts
):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == package.encode(texts)
    assert tokenizer.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_all_pieces_and_random_piece_sequences_match_sentencepiece(tokenizer, package):
    rng = random.Random(1)
    pieces = package.id_to_piece(list(range(package.vocab_size())))
    texts = [*pieces, *("".join(rng.choices(pieces, k=8)) for _ in range(5000))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == package.encode(texts)


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_random_models_match_sentencepiece(model_type):
    for seed in range(20):
        rng, model = (
            random.Random(seed),
            make_random_tokenizer_model(seed, model_type).SerializeToString(),
        )
        texts = ["".join(rng.choices("aaabbcc  z", k=length)) for length in range(120)]
        expected = SentencePieceProcessor(model_proto=model).encode(texts)
        assert parse_model(model).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="Only unigram and byte-pair"):
        parse_model(
            make_random_tokenizer_model(0, TrainerSpec.WORD).SerializeToString()
        )


def test_edge_case_rows_round_trip(odd_docs, no_docs, tokenizer, package):
    encoded = tokenize_documents(odd_docs, tokenizer).withColumn(
        "text", decode("ids", tokenizer)
    )
    expected = [
        (doc_id, ids := package.encode(text or ""), len(ids), text or "")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(encoded) == sort_rows(expected)
    assert tokenize_documents(no_docs, tokenizer).isEmpty()


def test_decode_handles_edge_case_ids(spark, tokenizer, package):
    word_id, lead_byte_id = package.piece_to_id(["▁word", "<0xC3>"])
    edge_case_ids = [
        None,
        [],
        [1, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None, 10**9],
    ]
    ids_df = create_df(spark, "n int, ids array<bigint>", enumerate(edge_case_ids))
    decoded = [
        text
        for _, text in to_sorted_tuples(ids_df.select("n", decode("ids", tokenizer)))
    ]
    assert decoded == ["", "", "word", "word�", "word ⁇  ⁇ "]


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, small_tables, package
):
    docs = jobs.read_table(spark, small_tables, "documents")
    rows = (
        jobs.sentencepiece_round_trip(spark, small_tables)
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) == docs.count() and all(
        row.round_trip and row.ids == package.encode(row.text) for row in rows
    )
