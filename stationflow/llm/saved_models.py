"""Save and load fitted classifiers as Parquet, so that later batches of a corpus can be scored with the same model.

A table has one row per model array, and the fitting functions bound the array sizes. I/O goes through Spark, so any
supported file system works. Nothing is pickled, and saving fails if the folder already exists.
"""

from dataclasses import fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from stationflow.errors import MissingDataError
from stationflow.llm.language import LanguageModel
from stationflow.llm.toxicity import ToxicityModel
from stationflow.sources.parquet import parquet_writer, read_parquet


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def _write(spark: SparkSession, folder: str, arrays: dict[str, ArrayLike]) -> None:
    table = pa.table(
        {
            "name": list(arrays),
            "content": [_serialize_array(values) for values in arrays.values()],
        }
    )
    parquet_writer(spark.createDataFrame(table).coalesce(1)).save(folder)


def _read_model_arrays(
    spark: SparkSession, folder: str, model_type: type
) -> dict[str, np.ndarray]:
    contents = dict(
        read_parquet(spark, "name STRING, content BINARY", [folder]).dropna().collect()
    )
    if contents.keys() != {field.name for field in fields(model_type)}:
        raise MissingDataError(f"{folder} does not hold a {model_type.__name__}.")
    return {name: np.load(BytesIO(content)) for name, content in contents.items()}


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model to a new folder."""
    _write(
        spark,
        folder,
        vars(model)
        | {"radii": [model.radii[language] for language in model.languages]},
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. The round trip is lossless."""
    arrays = _read_model_arrays(spark, folder, LanguageModel)
    languages = arrays["languages"].tolist()
    return LanguageModel(
        arrays["idf"],
        languages,
        arrays["centroids"],
        dict(zip(languages, arrays["radii"])),
    )


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Write the model to a new folder."""
    _write(spark, folder, vars(model))


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model written by :func:`save_toxicity_model`. The round trip is lossless."""
    arrays = _read_model_arrays(spark, folder, ToxicityModel)
    feature_keys = {name: pa.array(arrays[name]) for name in ("tokens", "pairs")}
    calibration = {name: float(arrays[name]) for name in ("slope", "intercept")}
    return ToxicityModel(**arrays | feature_keys | calibration)
