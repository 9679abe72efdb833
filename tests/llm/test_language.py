"""Tests for language identification on synthetic languages and held-out sample documents."""

import numpy as np
import pytest

from stationflow.llm import language, queries
from stationflow.llm.sampling import sample_per_class
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    sort_rows,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def _make_labelled_rows(n_rows: int) -> list[tuple]:
    return [
        (n, generate_text(n, 20 + 7 * (n % 30), lang), lang, "s")
        for n, lang in enumerate(["aa", "bb"] * (n_rows // 2))
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.fit_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, _make_labelled_rows(200)),
        sample_per_language=60,
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"aa", "bb"} and len(model.languages) > 4
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-5)


def test_identifies_known_languages_and_rejects_unknown_ones(spark, model):
    texts = [
        generate_text("a", 100),
        generate_text("b", 100, "bb").upper(),
        "kamori",
        generate_text("c", 100, "cc"),
        "quick brown fox " * 40,
    ]
    predictions = language.identify_languages(make_documents(spark, texts), model)
    assert [
        row[1:]
        for row in collect_sorted(
            predictions, "doc_id", "lang", "rejected", "nearest = 'und'"
        )
    ] == [
        ("aa", False, False),
        ("bb", False, False),
        ("aa", False, False),
        ("und", True, False),
        ("und", True, False),
    ]


def test_language_with_two_scripts_gets_centroids_for_both(spark):
    scripts = enumerate(["aa", "bb", "cc"] * 20)
    rows = [
        (n, generate_text(n, 80, script), "bb" if script == "bb" else "two")
        for n, script in scripts
    ]
    fitted_model = language.fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows))
    predictions = language.identify_languages(
        make_documents(spark, [generate_text("x", 80), generate_text("y", 80, "cc")]),
        fitted_model,
    )
    assert (
        collect_sorted(predictions, "lang", "similarity > 0.8") == [("two", True)] * 2
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions.join(queries.read_documents(spark, sample_dir), "doc_id")
    [(n_rows, accuracy, rejection_rate)] = collect_sorted(
        labelled_df, "count(*)", "avg(int(lang = lang_pred))", "avg(int(rejected))"
    )
    assert n_rows > 200 and accuracy >= 0.99 and rejection_rate <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if is_held_out(n, 4) else lang, source)
        for n, text, lang, source in _make_labelled_rows(40)
    ]
    predictions = queries.document_languages(spark, write_corpus(tmp_path, rows))
    assert collect_sorted(predictions, "doc_id", "lang_pred") == [
        (n, lang) for n, _, lang, _ in _make_labelled_rows(40)
    ]


def test_only_texts_without_letters_are_undetermined(spark, odd_dir):
    predictions = queries.document_languages(spark, odd_dir)
    expected = [
        (n, is_held_out(n, 4), not any(map(str.isalpha, text or "")), True)
        for n, text, *_ in make_edge_case_rows()
    ]
    assert collect_sorted(
        predictions, "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
    ) == sort_rows(expected)


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs = make_documents(spark, ["some text"])
    predictions = language.identify_languages(docs, language.fit_language_model(docs))
    assert collect_sorted(predictions) == [(0, "und", "und", 0.0, True)]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(
            make_df(spark, DOCUMENTS_SCHEMA, _make_labelled_rows(20)), max_languages=1
        )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [
        *(("many", n) for n in range(3000)),
        *[("few", 1)] * 3000,
        ("few", 2),
        (None, 3),
    ]
    df = make_df(spark, "label STRING, value BIGINT", rows)
    first, second = (
        collect_sorted(sample_per_class(df.repartition(n), "label", "value", 200))
        for n in (1, 5)
    )
    assert (
        first == second
        and first[:2] == [("few", 1), ("few", 2)]
        and 180 <= len(first) - 2 <= 200
    )
