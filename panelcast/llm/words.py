"""Column expressions for splitting and counting words delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    size,
    split,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words; null yields an empty array. Splitting on a space is faster than matching ``WORD``."""
    normalized = regexp_replace(text_or_empty(text), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def count_words(text: Column | str) -> Column:
    return size(split_words(text)).cast("bigint")
