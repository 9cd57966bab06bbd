"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, label int"
SYLLABLES = {
    "en": ["th", "er", "ing", "ly", "wh", "ea", "sh", "ou", "ble", "nd"],
    "de": ["sch", "ung", "keit", "ei", "pf", "tz", "ü", "ch", "ver", "ge"],
    "fr": ["eau", "é", "ment", "oi", "que", "ç", "aux", "è", "tre", "ai"],
}
# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CLASHING_COLUMNS = [
    *"row row_key key size range place shard slot salt count copies score kept label words".split(),
    *"host folder evidence set_id root region draw whole cut target weight ids n_words sketch".split(),
    "a.b",
    "two words",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optionally language and source."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ],
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicates, and repeated or extreme ids."""
    rng = random.Random(5)
    english_text = generate_text(rng, 80)
    german_text = generate_text(rng, 70, "de")
    return [
        (1, english_text, "en", "a"),
        (1, english_text, "en", "a"),
        (1, german_text, "de", "b"),
        (2, None, None, None),
        (3, "", "", ""),
        (4, " \t\r\n\x0b\x0c ", "en", "a"),
        (5, english_text.upper(), "en", None),
        (6, "Ünïcode joined 漢字 🙂 \x00 \x1c é   İ", None, "é"),
        (7, generate_text(rng, 150_000), "en", "b"),
        (8, "x" * 30_000, "en", "b"),
        (9, "again " * 40_000, "en", "B"),
        (None, german_text, "de", "b"),
        (None, generate_text(rng, 60, "fr"), "fr", "a"),
        (None, None, None, None),
        (-(2**63), generate_text(rng, 55), "en", "a"),
        (2**63 - 1, "one", "en", "a"),
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = plain_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_subword_hashes(
    text: str, ngram_sizes: Sequence[int], bits: int
) -> list[int]:
    """Hash every character n-gram of every word, using zero as the boundary marker at both ends of a word."""
    hashes = []
    for word, ngram_size in product(
        re.findall(r"[^\W\d_]+", text.lower()), ngram_sizes
    ):
        code_points = [0, *map(ord, word), 0]
        for start in range(len(code_points) - ngram_size + 1):
            hash_value = 1
            for code_point in code_points[start : start + ngram_size]:
                hash_value = (
                    ((hash_value ^ (hash_value >> 15)) + code_point)
                    * 0x9E3779B1
                    % 2**32
                )
            hashes.append(hash_value >> (32 - bits))
    return hashes


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``tests.compare.to_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
