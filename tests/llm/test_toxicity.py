"""Tests for the toxicity model. All texts are synthetic and use nonsense words as "insults"."""

import random

import numpy as np
import pytest

from stationflow.llm import queries, toxicity
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def _generate_text_with_phrases(
    seed: object, phrases: list[str], n_words: int = 150
) -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed, n_words).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def _make_example_text(n: int) -> str:
    """Build example ``n``. Every fifth is toxic, containing an insult or a bigram of individually harmless words."""
    if n % 5:
        return _generate_text_with_phrases(n, ["wet", "sock"] * 3)
    return _generate_text_with_phrases(
        n, ["wet sock"] * 3 if n % 2 else ["wet", "sock", "zorgle", "Zorgs!", "zorgish"]
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)]
    )
    return toxicity.fit_toxicity_model(
        make_documents(spark, map(_make_example_text, range(400))),
        labels_df,
        sample_per_label=150,
    )


def _predict_toxic(spark, model, texts: list[str | None]) -> list[bool]:
    scores_df = toxicity.score_toxicity(make_documents(spark, texts), model)
    return [
        is_toxic for _, is_toxic in collect_sorted(scores_df, "doc_id", "score >= 0.3")
    ]


def test_detects_insults_in_unseen_inflections_in_phrases_and_late_in_long_texts(
    choppy_spark, model
):
    toxic_texts = [
        _generate_text_with_phrases("a", ["ZORGING"] * 3),
        _generate_text_with_phrases("b", ["wet sock"] * 3),
        generate_text("c", 3000)
        + " "
        + _generate_text_with_phrases("c", ["zorgle"] * 70, 300),
    ]
    clean_texts = [
        _generate_text_with_phrases("d", ["wet", "sock"] * 3),
        generate_text("e", 5000),
        generate_text("f", 100, "cc"),
        "",
        None,
    ]
    assert _predict_toxic(choppy_spark, model, toxic_texts + clean_texts) == [
        True
    ] * len(toxic_texts) + [False] * len(clean_texts)


def test_next_token_probabilities_sum_to_one_for_both_classes(model):
    vocabulary = model.tokens.to_numpy()
    contexts = vocabulary[np.argsort(model.backoffs[:-1].min(axis=1))[[0, 1, 2, -1]]]
    for context in contexts:
        next_token_probs = model.probabilities(
            np.column_stack(
                [np.full(len(vocabulary) + 1, context), [*vocabulary, 0]]
            ).ravel()
        )[1::2]
        assert next_token_probs[:-1].sum(
            axis=0
        ) + toxicity.N_UNKNOWN_TOKENS * next_token_probs[-1] == pytest.approx([1, 1])


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    template = generate_text("template", 150, "bb")
    texts = [
        *map(_make_example_text, range(200)),
        *(f"{template} zorgle zorgs {n}" for n in range(100)),
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0 or n >= 200)) for n in range(300)]
    )
    fitted_model = toxicity.fit_toxicity_model(make_documents(spark, texts), labels_df)
    assert _predict_toxic(
        spark, fitted_model, [template, _make_example_text(1000)]
    ) == [False, True]


def test_held_out_sample_meets_precision_and_recall_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(predicted * toxic) / sum(toxic)",
        "sum(predicted * toxic) / sum(predicted)",
    )
    [(recall, precision)] = collect_sorted(
        labeled_scores_df.filter("held_out"), *metric_exprs
    )
    assert recall >= 0.9 and precision >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            _generate_text_with_phrases(n, ["zorgle"] * 3 * is_held_out(n, 4)),
            None,
            None,
        )
        for n in range(100)
    ]
    data_dir = write_corpus(
        tmp_path, rows, [(n, int(is_held_out(n, 4))) for n in range(100)]
    )
    assert collect_sorted(queries.toxicity_scores(spark, data_dir), "max(score)") == [
        (0,)
    ]


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, odd_dir, model):
    docs_df = queries.read_documents(spark, odd_dir)
    scores_df = toxicity.score_toxicity(docs_df, model)
    assert collect_sorted(scores_df, "doc_id", "score BETWEEN 0 AND 0.3") == sort_rows(
        (row[0], True) for row in make_edge_case_rows()
    )
    assert collect_sorted(toxicity.drop_toxic(docs_df, model, 0.3)) == collect_sorted(
        docs_df
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0),
        ([(0, 0), (1, None), (None, 1), (9, 1)], 0),
        ([(0, 0), (0, 1), (1, 1)], 1),
    ],
)
def test_predicts_constant_score_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents(spark, ["one text", None])
    fitted_model = toxicity.fit_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert (
        collect_sorted(toxicity.score_toxicity(docs_df, fitted_model), "score")
        == [(score,)] * 2
    )
