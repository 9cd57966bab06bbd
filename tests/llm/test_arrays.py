"""Test the array helpers against pure-Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.arrays import hash_words, hash_shingles, hash_subwords
from panelcast.llm.batches import iter_slices
from tests.llm.corpus import reference_shingles, plain_words

TEXTS_STRATEGY = st.lists(
    st.text("aAbé漢\x00 \n\t", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(max_examples=300)
def test_word_hashes_match_iff_words_match(texts):
    hashes = hash_words(pa.array(texts)).to_arrow().to_pylist()
    words = [plain_words(text.replace("A", "a")) for text in texts]
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = {pair for row in zip(words, hashes) for pair in zip(*row)}
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(max_examples=300)
def test_shingle_intersection_sizes_match_reference(texts, shingle_size):
    hashed_sets = list(
        map(
            set,
            hash_shingles(hash_words(pa.array(texts)), shingle_size)
            .distinct()
            .to_arrow()
            .to_pylist(),
        )
    )
    reference_sets = [reference_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_subwords_do_not_cross_word_or_text_boundaries():
    trigrams, fourgrams = hash_subwords(
        pa.array(["ab", "", "AB, ab!c", "12 ."]), [3, 4], bits=30
    )
    assert trigrams.counts.tolist() == [2, 0, 5, 0] and fourgrams.counts.tolist() == [
        1,
        0,
        2,
        0,
    ]
    assert len(set(trigrams.values)) == 3 and len(set(fourgrams.values)) == 1


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["aaa", "bbb", "c" * 100, "", "d"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 10)] == [
        ["aaa", "bbb", "c" * 100],
        [""],
        ["d"],
    ]
    assert not list(iter_slices(texts[:0]))
