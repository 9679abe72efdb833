"""Tests for saving and loading classifiers. The languages and the toxic term are synthetic."""

from random import Random

import pytest
from pyspark.errors import AnalysisException

from stationflow.errors import MissingDataError
from stationflow.llm import saved_models
from stationflow.llm.language import fit_language_model, identify_languages
from stationflow.llm.toxicity import fit_toxicity_model, score_toxicity

WORDS = {
    "aa": "mala lomi nami sola ilo".split(),
    "bb": "krug zort brek tukk grez".split(),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    rows = [
        (-1, None, None, None),
        (-2, "", "aa", 0),
        (-3, "qqq xxx jjj " * 12, None, None),
    ]
    for doc_id in range(90):
        lang = rng.choice(list(WORDS))
        toxic = int(doc_id % 3 == 0)
        rows.append(
            (
                doc_id,
                " ".join(rng.choices(WORDS[lang], k=30) + ["blorp"] * 3 * toxic),
                lang,
                toxic,
            )
        )
    return spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, toxic INT"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("training", "languages"), [("true", {"aa", "bb", "und"}), ("false", {"und"})]
)
def test_language_model_round_trip_preserves_predictions(
    spark, docs, tmp_path, training, languages
):
    model = fit_language_model(docs.filter(training))
    model_path = str(tmp_path / "model")
    saved_models.save_language_model(spark, model, model_path)

    result = identify_languages(
        docs, saved_models.load_language_model(spark, model_path)
    ).collect()

    assert result == identify_languages(docs, model).collect()
    assert {row.lang for row in result} == languages
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_language_model(spark, model, model_path)
    with pytest.raises(MissingDataError, match="ToxicityModel"):
        saved_models.load_toxicity_model(spark, model_path)


@pytest.mark.parametrize(("training", "n_toxic"), [("true", 30), ("toxic = 0", 0)])
def test_toxicity_model_round_trip_preserves_scores(
    spark, docs, tmp_path, training, n_toxic
):
    model = fit_toxicity_model(docs, docs.filter(training))
    model_path = str(tmp_path / "model")
    saved_models.save_toxicity_model(spark, model, model_path)

    result = score_toxicity(
        docs, saved_models.load_toxicity_model(spark, model_path)
    ).collect()

    assert result == score_toxicity(docs, model).collect()
    assert sum(row.score > 0.5 for row in result if row.doc_id >= 0) == n_toxic
