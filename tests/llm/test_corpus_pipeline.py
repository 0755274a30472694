"""The corpus pipeline from documents to token files."""

from __future__ import annotations

import corpus_pipeline
from cohortlens.llm.tables import read


def test_stages_keep_columns_and_rows_that_are_clean(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_dir)
        assert found.columns == docs.columns and 0 < found.count()


def test_an_empty_corpus_passes_through(spark, small_dir):
    docs = read(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark, small_dir):
    # Texts are made up for this test.
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(1, long), (1, long), (2, long + " end"), (3, "an own short text"), (3, "another text of that id"),
            (None, "a text without an id"), (None, long), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, size string")
    found = corpus_pipeline.drop_near_copies(spark, docs, small_dir)
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == sorted(
        (i or 0, t or "") for i, t in rows[:1] + rows[3:6] + rows[7:])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(stage(spark, docs, small_dir).collect()) <= set(docs.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, small_dir)
    assert mixed.filter("doc_id = 1").count() <= 2 * 2


def test_a_corpus_without_languages_keeps_texts_with_letters(spark, small_dir):
    # Texts are made up for this test.
    rows = [(1, "some words"), (2, "12 ..."), (3, None), (4, "é")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, small_dir)
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == {1, 4}


def test_rejected_rows_go_whatever_their_ids(spark, small_dir, monkeypatch):
    # Texts are made up for this test.
    rows = [(1, "the words of this text are english", "en"), (1, "...", "en"), (None, "12 !", None),
            (None, "the other text is english too", "en"), (2, "les mots de ce texte ne le sont pas", "fr")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, small_dir)
    assert sorted(found.collect(), key=repr) == sorted((r for r in docs.collect() if r.text not in ("...", "12 !")), key=repr)
    # Another model, another result.
    monkeypatch.setattr(corpus_pipeline, "LEAST_SCORE", 1.1)
    assert corpus_pipeline.identify_language(spark, docs, small_dir).count() == 0
