"""Normalise extracted documents and raw HTML pages to a common schema of text and source metadata."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from panelcast.llm.batches import map_values

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_FIRST_FOLDER = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?+[^/?#]*/([^/?#]*)/"
_DECLARED_LANGUAGE = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    # Scripts and styles extend to their closing tag or, as in a browser, to the end of the page.
    r"|(script|style)(?:\s[^<>]*+)?+(?<!/)>.*?(?:</\1\s*>|\z)"
    # Remove nav and footer elements only if closed. Otherwise strip just the tag and keep the text after it.
    r"|(nav|footer)(?=[\s>])(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>"
    r"|[a-z/!?][^<>]*+>)"
)
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,};?")
# A domain label and its public suffix, which may be a country-code second-level domain such as co.uk.
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]+))\.?$"


def from_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``source`` as ``host``, with null ``folder`` and ``declared_lang``."""
    null_str = lit(None).cast("string")
    return docs.select(
        "doc_id",
        "text",
        col("source").alias("host"),
        null_str.alias("folder"),
        null_str.alias("declared_lang"),
    )


def from_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``text`` and ``declared_lang`` from ``html``, and ``host`` and top ``folder`` from ``url``.

    Comments, scripts, styles, navigation and tags are stripped from the text, and HTML entities are decoded.
    Fields missing from the page or its URL are null. Long pages are never truncated, duplicate rows are
    kept, other columns are ignored, and empty input yields empty output.
    """
    return pages.select(
        "page_id",
        map_values(
            regexp_replace("html", _MARKUP, " "), _decode_html_entities, "string"
        ).alias("text"),
        _extract_or_null(lower("url"), _HOST).alias("host"),
        _extract_or_null(col("url"), _FIRST_FOLDER).alias("folder"),
        lower(_extract_or_null(col("html"), _DECLARED_LANGUAGE)).alias("declared_lang"),
    )


def top_level_domain(host: Column | str) -> Column:
    """Extract the top-level domain, or null if the host has no dot."""
    return _extract_or_null(host, r"\.([a-z]+)\.?$")


def registered_domain(host: Column | str) -> Column:
    """The name that a host's owner registered, such as example.co.uk; null for a name without a dot."""
    return _extract_or_null(host, _DOMAIN)


def _decode_html_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML entities and replace non-breaking spaces with plain ones so that they delimit words."""
    decoded = (
        text and html.unescape(_OVERLONG_NUMERIC_ENTITY.sub("\ufffd", text))
        for text in texts.to_pylist()
    )
    return pa.array(
        [text and text.replace("\xa0", " ") for text in decoded], pa.string()
    )


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
