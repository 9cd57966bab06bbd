import random
import re

import pytest

from panelcast.llm import jobs
from panelcast.llm.license_templates import NOTICES, Template
from panelcast.llm.licenses import build_license_index, scan_licenses
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def reference_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (offset, tuple(words[offset : offset + length]))
        for length in (2, 3)
        for offset in range(len(words) - length + 1)
    )
    mentions = [
        (offset, LICENSE_PHRASES[ngram])
        for offset, ngram in ngrams
        if ngram in LICENSE_PHRASES
    ]
    offsets = [offset for offset, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(offsets, default=None),
        max(offsets, default=None),
        ",".join(labels),
    )


def matches(spark, texts, templates=NOTICES, **options):
    docs = numbered(spark, texts)
    index = build_license_index(docs, templates, **options)
    return [row.matches for row in sorted(scan_licenses(docs, index).collect())]


def test_finds_all_mentions_of_common_licenses(spark, tmp_path):
    rng = random.Random(1)
    words = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "general",
        "Public",
        "licenseé",
        "x",
        "2",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "\n", "-", "_", ", ", " "])
            for _ in range(length)
        )
        for length in range(150)
    ]
    rows = [
        *enumerate(
            [*texts, "ends with MIT", "license begins", "mit license " * 60_000], 100
        ),
        *make_edge_case_rows(),
    ]
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned = jobs.license_scan(spark, str(tmp_path))
    assert to_sorted_tuples(scanned, *scanned.columns[:6]) == sort_rows(
        (row[0], *reference_license_mentions(row[1])) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in scanned.collect()
    )


def test_finds_notices_in_block_comments_at_end_of_long_files(spark):
    prefix = generate_text(random.Random(2), 20_000)
    doc_matches = matches(
        spark,
        [
            f"{prefix} /* {notice.text.upper().replace(' ', '\n * ')}"
            for notice in NOTICES
        ],
    )
    assert [[(match.label, match.score) for match in row] for row in doc_matches] == [
        [(n.label, 1)] for n in NOTICES
    ]
    assert doc_matches[0][0].word == 20_001


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    edited, negated, quoted, scattered = matches(
        spark,
        [
            notice.replace("this software", "the Example Widget").replace(
                "merge, ", ""
            ),
            notice.replace("is hereby granted", "is not hereby granted"),
            "It is hereby granted, free of charge"
            + " la" * 20
            + " without restriction",
            notice.replace("(the", "la " * 30),
        ],
    )
    assert [match.label for match in edited] == ["mit"] and 0.8 < edited[0].score < 1
    assert negated == quoted == scattered == []


def test_rare_word_prefilter_has_no_false_negatives(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(
            word if i < 2 or rng.random() < 1 - i / 50 else "gap"
            for i, word in enumerate(words)
        )
        for _ in range(200)
    ]
    templates = [Template("own", " ".join(words), ("w0 w1",))]
    scores = [row[0].score for row in matches(spark, texts, templates, min_score=1e-9)]
    assert [bool(row) for row in matches(spark, texts, templates)] == [
        score >= 0.8 for score in scores
    ]
    assert 40 < sum(score >= 0.8 for score in scores) < 160


def test_additional_licenses_extend_base_labels(spark, tmp_path):
    texts = [
        "GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    ]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_sorted_tuples(
        jobs.license_scan(spark, str(tmp_path)), "doc_id", "base_labels", "labels"
    ) == [
        (0, "gpl", "gpl,lgpl"),
        (1, "", "all-rights-reserved,cc-by-nc"),
    ]


def test_handles_empty_input_and_rejects_invalid_templates(no_docs):
    assert scan_licenses(no_docs, build_license_index(no_docs)).isEmpty()
    with pytest.raises(ValueError, match="not part of its template"):
        build_license_index(no_docs, [Template("own", "some words", ("other words",))])
