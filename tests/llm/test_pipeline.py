from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from panelcast.llm import jobs
from panelcast.llm.jaccard_join import JoinSettings
from panelcast.llm.tokenization import decode
from panelcast.sources import scratch
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_documents, make_edge_case_rows, plain_words
from tests.llm.test_jaccard_join import reference_jaccard_join

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, small_tables, tmp_path):
    encoded = corpus_pipeline.run(spark, small_tables, str(tmp_path))
    docs = to_sorted_tuples(
        jobs.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    known_language, high_quality, deduplicated, mixed = (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / name)), "doc_id", "text")
        for name in list(STAGES)[:-1]
    )
    assert known_language == docs
    labels = dict(jobs.read_labels(spark, small_tables, "quality").collect())
    assert {doc_id: int(doc_id in dict(high_quality)) for doc_id in labels} == labels
    assert (
        set(dict(deduplicated))
        == {
            component
            for _, _, component, _ in reference_jaccard_join(
                high_quality, JoinSettings()
            )
        }
        < set(dict(high_quality))
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(plain_words(text)) for _, text in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert (
        to_sorted_tuples(
            encoded.select("doc_id", decode("ids", jobs.default_tokenizer(spark)))
        )
        == mixed
    )


def test_language_stage_drops_unidentified_documents(spark, small_tables):
    docs = jobs.read_table(spark, small_tables, "documents")
    unknown_docs = make_documents(
        spark,
        [
            (-1, "это совсем другой язык " * 9, "en"),
            (-2, "1 2 3", "en"),
            (-3, None, "en"),
        ],
    )
    assert to_sorted_tuples(
        corpus_pipeline.keep_known_languages(
            spark, docs.union(unknown_docs), small_tables
        )
    ) == to_sorted_tuples(docs)


def test_run_filters_to_requested_languages(spark, small_tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    expected = jobs.read_table(spark, small_tables, "documents").where(
        "lang IN ('de', 'fr')"
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, small_tables, languages=["de", "fr"])
    ) == to_sorted_tuples(expected)


def test_missing_tokenizer_fails_before_first_stage(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, small_tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, small_tables, odd_docs, no_docs, name
):
    result = STAGES[name](spark, odd_docs, small_tables)
    if name == "sentencepiece":
        assert result.count() == len(make_edge_case_rows())
    else:
        assert result.dtypes == odd_docs.dtypes and set() < set(
            to_sorted_tuples(result)
        ) <= set(to_sorted_tuples(odd_docs))
    assert STAGES[name](spark, no_docs, small_tables).isEmpty()


def test_empty_tables_produce_empty_result(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, small_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_scratch_tables_are_deleted_after_each_stage(spark, small_tables, monkeypatch):
    scratch_dirs, live_dir_counts = [], []

    def passthrough_stage(spark, docs, sf_dir):
        scratch_dirs.append(
            Path(scratch.create_scratch_folder(spark).removeprefix("file:"))
        )
        live_dir_counts.append(sum(path.exists() for path in scratch_dirs))
        return scratch.materialize(docs)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, small_tables)
    ) == to_sorted_tuples(jobs.read_table(spark, small_tables, "documents"))
    assert live_dir_counts == [1, 1] and not any(path.exists() for path in scratch_dirs)
