"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different text lengths and scripts. The centroid with the highest cosine similarity
gives the prediction, which is rejected if the distance is an outlier for texts of that language and similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import code_points
from stationflow.llm.columns import doc_id, document_udf, readable
from stationflow.llm.sampling import sample_per_class
from stationflow.sources.scratch import scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 15
_N_FEATURES = 1 << _FEATURE_BITS
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", np.uint16), ("weight", np.float32)])
_MAX_NGRAM_LENGTH = 3
_MAX_KMEANS_ITERATIONS = 25
# Texts are bucketed by the bit length of their letter count.
_N_LENGTH_BUCKETS = 33
# Rejection radius: minimum sample size, standard deviations below the mean similarity, and minimum relative margin.
_MIN_BAND_TEXTS = 10
_DEVIATIONS = 4.0
_MIN_MARGIN = 0.2


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hashed n-gram features, their counts and the letter count. Non-letter runs collapse to one space."""
    codepoints = code_points(f" {text.casefold()} ")
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    n_letters = int(np.count_nonzero(is_letter))
    keep_mask = is_letter | np.append(n_letters > 0, is_letter[:-1])
    symbols = np.where(is_letter, codepoints, np.uint32(ord(" ")))[keep_mask]
    hashes = [symbols * np.uint32(2654435761)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + symbols[length:])
            * np.uint32(2654435761)
        )
    return (
        *np.unique(np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True),
        n_letters,
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    features, counts, n_letters = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1), n_letters


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Column ``i`` of ``centroids`` belongs to ``languages[i]``. ``radii`` holds each language's rejection thresholds as
    cosine distances, indexed by length bucket.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, np.ndarray]

    def _classify(self, text: str) -> tuple[str, str, float, bool, int]:
        features, weights, n_letters = _tfidf_vector(text, self.idf)
        bucket = n_letters.bit_length()
        if not n_letters or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True, bucket
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = self.languages[similarities.argmax()]
        similarity = min(float(similarities.max()), 1.0)
        rejected = bool(1 - similarity >= self.radii[nearest][bucket])
        return (
            UNDETERMINED if rejected else nearest,
            nearest,
            similarity,
            rejected,
            bucket,
        )

    def classify(self, text: Column | str = "text") -> Column:
        """Return a struct column with the prediction fields described in :func:`identify_languages`."""
        schema = "lang STRING, nearest STRING, similarity DOUBLE, rejected BOOLEAN, length_band INT"
        return document_udf(self._classify, schema)(readable(text))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": nonzero, "n": doc_freqs[nonzero]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _N_FEATURES + 1
    )
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit up to ``k`` unit centroids to sparse unit vectors, initialized from equal-size groups by feature count."""
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    labels = np.arange(len(vectors)) * k // max(len(vectors), 1)
    for _ in range(_MAX_KMEANS_ITERATIONS):
        unique_labels, labels = np.unique(labels, return_inverse=True)
        centroids = np.zeros((len(unique_labels), _N_FEATURES), np.float32)
        for label, (features, weights) in zip(labels, vectors):
            centroids[label, features] += weights
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        new_labels = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centroids


def _fit_centroids(sample: DataFrame, idf: np.ndarray, k: int) -> DataFrame:
    """Fit centroids per language. Texts are vectorized before the shuffle to bound task load at any text length."""

    def vectorize(text: str) -> bytes:
        return np.rec.fromarrays(
            _tfidf_vector(text, idf)[:2], _SPARSE_ENTRY_DTYPE
        ).tobytes()

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = (
            np.frombuffer(vector, _SPARSE_ENTRY_DTYPE)
            for vector in sorted(group["vector"].to_pylist())
            if vector
        )
        centroids = _spherical_kmeans(
            [(vector["feature"], vector["weight"]) for vector in vectors], k
        )
        serialized = pa.array(
            [centroid.tobytes() for centroid in centroids], pa.binary()
        )
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": serialized}
        )

    vectors = sample.select(
        "lang", document_udf(vectorize, "BINARY")("text").alias("vector")
    )
    return vectors.groupBy("lang").applyInArrow(
        cluster_language, "lang STRING, centroid BINARY"
    )


def _fit_rejection_radii(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Fit radii on all correctly classified texts. A bucket with too few inherits the next shorter bucket's radius."""
    predictions = labelled.select(
        F.col("lang").alias("label"), model.classify().alias("found")
    )
    similarity = F.when(
        F.col("label") == F.col("found.nearest"), F.col("found.similarity")
    )
    grouped = predictions.groupBy("found.nearest", "found.length_band")
    bucket_stats = grouped.agg(
        F.count(similarity), F.avg(similarity), F.stddev(similarity)
    ).collect()
    radii = {language: radius.copy() for language, radius in model.radii.items()}
    for language, bucket, n_texts, mean, stddev in sorted(bucket_stats):
        if bucket and n_texts >= _MIN_BAND_TEXTS:
            radii[language][bucket:] = min(
                1 - mean + max(_DEVIATIONS * stddev, _MIN_MARGIN * mean), 1
            )
    return radii


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows with a null ``lang`` or no letters are excluded from clustering.

    Document frequencies and rejection radii use all labelled rows. Each language is clustered in one task, on at most
    ``sample_per_language`` distinct texts. Exceeding ``max_languages`` raises ``ValueError``; this limits the size of
    the model sent to every executor, which takes 128 KB per centroid.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), readable().alias("text")
    ).filter("lang IS NOT NULL")
    idf = _compute_idf(labelled)
    with scratch_scope(docs.sparkSession):
        sample = sample_per_class(
            labelled.filter(F.col("text").rlike(r"\p{L}")),
            "lang",
            "text",
            sample_per_language,
        )
        centroids_df = _fit_centroids(sample, idf, centroids_per_language).orderBy(
            "lang", "centroid"
        )
        centroid_rows = centroids_df.limit(
            max_languages * centroids_per_language + 1
        ).collect()
    languages = [row.lang for row in centroid_rows]
    if len(set(languages)) > max_languages:
        raise ValueError(
            f"The column lang has more than max_languages={max_languages} values."
        )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _N_FEATURES)
    model = LanguageModel(
        idf,
        languages,
        centroids.T.copy(),
        dict.fromkeys(languages, np.ones(_N_LENGTH_BUCKETS)),
    )
    return replace(model, radii=_fit_rejection_radii(labelled, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document, without a shuffle.

    Returns ``doc_id``, the ``nearest`` language, its cosine ``similarity``, ``rejected``, and ``lang``, which is
    ``und`` for rejected predictions. If the text has no letters or the model is empty, ``nearest`` is ``und`` with
    similarity 0. Ties are broken by language name in ascending order.
    """
    return (
        docs.select(doc_id(), model.classify().alias("found"))
        .select("doc_id", "found.*")
        .drop("length_band")
    )
