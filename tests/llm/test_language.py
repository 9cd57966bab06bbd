import random
from itertools import product

import numpy as np
import pytest

from panelcast.llm import jobs, web
from panelcast.llm.language import (
    BUCKET_BITS,
    SUFFIXES_BY_LANGUAGE,
    fit_language_model,
    identify_languages,
)
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    reference_subword_hashes,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
# A word with the same frequency in the training data of every language.
SHARED_WORD = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, f"{generate_text(rng, 100, lang)} {SHARED_WORD}", lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    return fit_language_model(make_documents(spark, rows))


def languages(spark, model, pages):
    texts = web.from_pages(
        with_clashing_columns(
            create_df(
                spark,
                PAGES_SCHEMA,
                [(page_id, *page) for page_id, page in enumerate(pages)],
            )
        )
    )
    return [
        language
        for _, language in to_sorted_tuples(
            identify_languages(texts, model, ["page_id"]), "page_id", "language"
        )
    ]


def test_parses_html_and_url_components(spark):
    pages = [
        (
            1,
            "HTTPS://me@Shop.Example.co.uk:80/News/1?x=/y/",
            "<HTML Lang='de-AT'>a<script>b</p></script>&amp;c<!--d",
        ),
        (2, "example.fr/page", "<p lang=fr>1 < 2"),
        (3, "http://localhost", ""),
        (4, None, None),
    ]
    texts = web.from_pages(create_df(spark, PAGES_SCHEMA, pages))
    parsed = texts.select(
        "*", web.registered_domain("host"), web.top_level_domain("host")
    )
    assert [
        (text and text.split(), *rest) for _, text, *rest in to_sorted_tuples(parsed)
    ] == [
        (["a", "&c"], "shop.example.co.uk", "News", "de", "example.co.uk", "uk"),
        (["1", "<", "2"], "example.fr", None, None, "example.fr", "fr"),
        ("", "localhost", None, None, None, None),
        (None, None, None, None, None, None),
    ]


def test_preserves_text_in_irregular_html_and_decodes_entities(spark):
    expected = {
        "<nav-bar>menu</nav-bar><p>Der ganze Text.</p>": "menu Der ganze Text.",
        "<NAV id=a><a>menu</a></nav >prose<footer>legal</footer>": "prose",
        "<nav>open<p>prose<nav>menu</nav>more<footer>end": "open prose more end",
        '<script src="a"/>prose<style-guide>more</style-guide><script>cut off': "prose more",
        "Gr&uuml;&szlig;e&nbsp;caf&#233; &#x1F642; &lt;b&gt; &amp;amp; &nosuch;": "Grüße café 🙂 <b> &amp; &nosuch;",
        f"&#0; &#xD800; &#{'9' * 5000};": "\ufffd \ufffd \ufffd",
        "<nav>" * 100_000
        + "<footer>"
        + "<b>legal</b>" * 200_000
        + "</footer>"
        + "< " * 3
        + "end": "< < < end",
    }
    texts = web.from_pages(
        create_df(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, html) for page_id, html in enumerate(expected)],
        )
    )
    assert [
        " ".join(filter(None, text.split(" ")))
        for _, text, *_ in to_sorted_tuples(texts)
    ] == list(expected.values())


def test_dirty_language_tags_are_normalised_without_errors(spark):
    rng = random.Random(7)
    tags = ["en", " EN-gb", "en_US", "de", "de-AT", *(f"junk {i}" for i in range(300))]
    docs = make_documents(
        spark,
        [
            (0, generate_text(rng, 50, "de" if "de" in tag else "en"), tag)
            for tag in tags
        ],
    )
    model = fit_language_model(docs)
    assert model.classes == ["de", "en", "und"]
    assert (
        identify_languages(web.from_documents(docs), model)
        .where("language = 'en' AND kept")
        .count()
        == 303
    )

    well_formed_tag_docs = make_documents(
        spark,
        [(0, "text", "".join(letters)) for letters in product("qrstuvw", repeat=3)],
    )
    assert fit_language_model(
        docs.union(well_formed_tag_docs), max_languages=3
    ).classes == ["de", "en", "qqq", "und"]
    assert (
        len(
            fit_language_model(
                docs.union(well_formed_tag_docs), max_languages=None
            ).classes
        )
        == 343 + 3
    )


def test_posteriors_match_reference(spark, model):
    rng = random.Random(4)
    hosts = ["a.one.de", "b.one.de", "two.fr", "three.com", None]
    rows = []
    for doc_id in range(60):
        text = (
            generate_text(rng, doc_id % 2, rng.choice(list(SYLLABLES))) or SHARED_WORD
        )
        rows.append((doc_id, text, rng.choice(hosts), rng.choice([None, "fr"])))
    doc_probs = []
    for _, text, host, declared_lang in rows:
        log_likelihoods = model.log_probabilities[
            :, reference_subword_hashes(text, [3], BUCKET_BITS)
        ].sum(axis=1, dtype=float)
        tld_matches = [
            (host or "").split(".")[-1] in SUFFIXES_BY_LANGUAGE.get(lang, ())
            for lang in model.classes
        ]
        odds = (
            np.exp(log_likelihoods / 3)
            * 20.0 ** (np.array(model.classes) == declared_lang)
            * 5.0 ** np.array(tld_matches)
        )
        doc_probs.append(odds / odds.sum())
    texts = create_df(
        spark, "doc_id bigint, text string, host string, declared_lang string", rows
    )
    for (doc_id, _, host, _), (_, language, confidence, _) in zip(
        rows, to_sorted_tuples(identify_languages(texts, model))
    ):
        prior = (1 + sum(doc_probs)) / (len(model.classes) + len(rows))
        for site in [".".join(host.split(".")[-2:]), host] if host else []:
            peer_probs = [
                doc_probs[peer_id]
                for peer_id, _, peer_host, _ in rows
                if peer_id != doc_id and (peer_host or "").endswith(site)
            ]
            prior = (sum(peer_probs) + 10 * prior) / (len(peer_probs) + 10)
        posterior = doc_probs[doc_id] * prior / (doc_probs[doc_id] @ prior)
        assert (language, confidence) == (
            model.classes[posterior.argmax()],
            pytest.approx(posterior.max()),
        )


def test_lang_attribute_and_tld_decide_only_ambiguous_texts(spark, model):
    pages = [
        *((None, f'<html lang="{lang}">{SHARED_WORD}') for lang in ("de", "en", "fr")),
        *((f"http://example.{suffix}/", SHARED_WORD) for suffix in ("at", "uk", "fr")),
        (
            "http://example.de/",
            f'<html lang="de">{generate_text(random.Random(2), 30, "fr")}',
        ),
    ]
    assert languages(spark, model, pages) == ["de", "en", "fr", "de", "en", "fr", "fr"]


def test_uses_host_prior_and_falls_back_to_domain_prior_for_unseen_hosts(spark, model):
    rng = random.Random(3)
    sites = [
        ("www.first.example", "de", 60),
        ("paris.first.example", "fr", 20),
        ("www.second.example", "en", 150),
    ]
    unambiguous_pages = [
        (f"http://{host}/", generate_text(rng, 30, lang))
        for host, lang, count in sites
        for _ in range(count)
    ]
    query_hosts = [
        "www.first.example",
        "paris.first.example",
        "new.first.example",
        "third.example",
    ]
    assert languages(
        spark, model, [(host, SHARED_WORD) for host in query_hosts] + unambiguous_pages
    )[:4] == ["de", "fr", "de", "en"]


def test_unseen_scripts_and_texts_without_letters_are_undetermined(spark, model):
    pages = [
        ("http://example.de/", f"<html lang=de>{text}")
        for text in ("совсем другой язык " * 5, "12 + 3", "")
    ]
    assert languages(spark, model, pages) == ["und"] * 3


def test_every_edge_case_row_gets_a_prediction(odd_docs, no_docs, model):
    predictions = identify_languages(
        with_clashing_columns(web.from_documents(odd_docs)), model
    )
    assert predictions.where("confidence BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert to_sorted_tuples(
        predictions.where("doc_id IN (1, 2, 3, 4, 5, 7)"), "doc_id", "language", "kept"
    ) == [
        (1, "de", True),
        (1, "en", True),
        (1, "en", True),
        *((doc_id, "und", False) for doc_id in (2, 3, 4)),
        (5, "en", True),
        (7, "en", True),
    ]
    assert identify_languages(web.from_documents(no_docs), model).isEmpty()
    assert fit_language_model(odd_docs).classes == ["de", "en", "fr", "und"]


def test_empty_model_keeps_all_documents_with_letters(odd_docs, no_docs):
    predictions = identify_languages(
        web.from_documents(odd_docs), fit_language_model(no_docs)
    )
    assert to_sorted_tuples(predictions.where("NOT kept"), "doc_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_documents(spark, [(1, SHARED_WORD, "nn"), (2, SHARED_WORD, "nb")])
    assert (
        to_sorted_tuples(
            identify_languages(web.from_documents(docs), fit_language_model(docs)),
            "language",
        )
        == [("nb",)] * 2
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    docs = jobs.read_table(spark, medium_tables, "documents")
    predictions = identify_languages(
        web.from_documents(docs), fit_language_model(docs.where("doc_id % 2 = 0"))
    )
    holdout = predictions.join(docs, "doc_id").where("doc_id % 2 = 1").toPandas()
    assert ((holdout.language == holdout.lang) & holdout.kept).mean() > 0.99


def test_job_covers_documents_and_pages(spark, small_tables):
    counts = (
        jobs.language_id(spark, small_tables)
        .selectExpr("count(doc_id)", "count(page_id)")
        .first()
    )
    assert list(counts) == [
        jobs.read_table(spark, small_tables, name).count()
        for name in ("documents", "pages")
    ]


@pytest.mark.parametrize("job", [jobs.language_id, jobs.quality_classifier])
def test_job_returns_documents_when_pages_table_is_empty(
    spark, small_tables, tmp_path, job
):
    for name in ("documents.parquet", "labels.parquet"):
        (tmp_path / name).symlink_to(f"{small_tables}/{name}")
    create_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert (
        job(spark, str(tmp_path)).count()
        == jobs.read_table(spark, small_tables, "documents").count()
    )
