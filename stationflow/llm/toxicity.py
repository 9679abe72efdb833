"""Toxicity scoring with two Kneser-Ney bigram models, one trained on ordinary texts and one on toxic texts.

Words are split into a stem and a suffix so that the model generalizes to unseen inflections. Each class has bigram
counts and lower-order unigram continuation counts. The mass discounted from each class goes to backoff counts shared by
both. An n-gram that is too rare or too evenly distributed to discriminate between the classes is fully discounted. It
is then equally likely under both models, so noise from rare words cannot outweigh the few informative ones.

The score is a logistic function of the difference between the two per-token log-likelihoods.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import (
    code_points,
    lookup_indices,
    slice_by_bytes,
    hash_ranges,
    mix64,
    segment_sums,
)
from stationflow.llm.columns import doc_id, readable
from stationflow.llm.sampling import sample_per_class
from stationflow.sources.scratch import materialize, scratch_scope

# Number of out-of-vocabulary tokens that share the leftover probability mass.
N_UNKNOWN_TOKENS = 2**20

_DISCOUNT = 0.75
_STEM_LENGTH = 4
# Cap on the mentions of an n-gram counted per text, so that a single long text cannot dominate.
_MAX_MENTIONS = 3
# Thresholds for a discriminative n-gram: the ratio between the classes' mentions per text, and the log-likelihood
# ratio against chance as a multiple of the log of the number of texts.
_MIN_CONTRAST, _MIN_SURPRISE = 4, 1.5
# MinHash signature length and tokens per shingle, used to find near duplicates in the sample.
_MIN_HASHES, _SHINGLE_TOKENS = 3, 8
_CHUNK_BYTES = 2**20
_CLASS_PREDICATES = {"ordinary": "NOT toxic", "toxic": "toxic"}
_OCCURRENCES_SCHEMA = "toxic BOOLEAN, previous BIGINT, token BIGINT, pair_mention BOOLEAN, token_mention BOOLEAN"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens of all texts and each text's offset. Every text ends with the same end token."""
    lowered = pc.utf8_lower(texts).to_pylist()
    chars = code_points("".join(f"{text}\n" for text in lowered))
    ends = np.cumsum([len(text) + 1 for text in lowered], dtype=np.int64)
    in_word = np.strings.isalnum(chars.view("<U1"))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    stem_ends = starts[stops - starts > _STEM_LENGTH] + _STEM_LENGTH
    starts = np.sort(np.concatenate([starts, stem_ends, ends - 1]))
    stops = np.sort(np.concatenate([stem_ends, stops, ends]))
    is_suffix = in_word[starts] & in_word[starts - 1]
    return (hash_ranges(chars, starts, stops) + is_suffix).view(
        np.int64
    ), np.searchsorted(starts, np.append(0, ends))


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(mix64(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """``P(token | previous) = pair_shares[previous, token] + backoffs[previous] * token_probabilities[token]``.

    Each table has one column per class (ordinary first) and a final fallback row for unknown entries.
    """

    tokens: pa.Array
    token_probabilities: np.ndarray
    backoffs: np.ndarray
    pairs: pa.Array
    pair_shares: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return ``P(token | previous)`` for each token and class. The first token is conditioned on the last."""
        indices = lookup_indices(self.tokens, tokens)
        backoff_probs = self.backoffs.take(
            np.roll(indices, 1), axis=0
        ) * self.token_probabilities.take(indices, axis=0)
        return backoff_probs + self.pair_shares.take(
            lookup_indices(self.pairs, _hash_bigrams(np.roll(tokens, 1), tokens)),
            axis=0,
        )

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct column with the score and log-likelihoods described in :func:`score_toxicity`."""

        def assess_batch(texts: pa.Array) -> pa.Array:
            mean_log_probs = []
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
                tokens, offsets = _tokenize(texts[chunk])
                mean_log_probs.append(
                    segment_sums(np.log(self.probabilities(tokens)), offsets)
                    / np.diff(offsets)[:, None]
                )
            ordinary, toxic = np.concatenate(mean_log_probs).T
            score = _sigmoid(self.slope * (toxic - ordinary) + self.intercept)
            return pa.StructArray.from_arrays(
                [score, ordinary, toxic], ["score", "ordinary_fit", "toxic_fit"]
            )

        return F.arrow_udf(
            assess_batch, "score DOUBLE, ordinary_fit DOUBLE, toxic_fit DOUBLE"
        )(readable(text))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    signatures = []
    for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
        tokens, offsets = _tokenize(texts[chunk])
        text_start, text_end = (
            np.repeat(bounds, np.diff(offsets))
            for bounds in (offsets[:-1], offsets[1:])
        )
        starts = np.maximum(
            np.minimum(np.arange(len(tokens)), text_end - _SHINGLE_TOKENS), text_start
        )
        shingles = hash_ranges(
            tokens.view(np.uint64),
            starts,
            np.minimum(starts + _SHINGLE_TOKENS, text_end),
        )
        hashes = mix64(
            shingles[:, None] + np.arange(_MIN_HASHES, dtype=np.uint64)
        ).view(np.int64)
        signatures.extend(np.minimum.reduceat(hashes, offsets[:-1]))
    return pa.array(signatures, pa.list_(pa.int64()))


def _drop_near_duplicate_samples(sample: DataFrame) -> DataFrame:
    """Keep texts that rank first in all their MinHash buckets, as near duplicates are not independent evidence."""
    keyed = sample.withColumn("lot", F.xxhash64("text"))
    hashes = keyed.select(
        "toxic",
        "lot",
        F.explode(F.arrow_udf(_minhash_signatures, "ARRAY<BIGINT>")("text")).alias(
            "least"
        ),
    )
    first_counts = (
        hashes.groupBy("toxic", "least")
        .agg(F.min("lot").alias("lot"))
        .groupBy("toxic", "lot")
        .count()
    )
    canonical_keys = F.broadcast(first_counts.filter(F.col("count") == _MIN_HASHES))
    return keyed.join(canonical_keys, ["toxic", "lot"], "left_semi").drop("lot")


def _is_mention(text_indices: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    keys = _hash_bigrams(text_indices, ngrams)
    order = np.argsort(keys)
    is_mention = np.ones(len(keys), bool)
    is_mention[order[_MAX_MENTIONS:]] = (
        keys[order[_MAX_MENTIONS:]] != keys[order[:-_MAX_MENTIONS]]
    )
    return is_mention


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per token, flagging whether the token and the bigram it ends are within the mention cap."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES)
    ):
        tokens, offsets = _tokenize(rows["text"])
        text_indices = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
        previous = np.roll(tokens, 1)
        yield pa.record_batch(
            {
                "toxic": rows["toxic"].take(text_indices),
                "previous": previous,
                "token": tokens,
                "pair_mention": _is_mention(
                    text_indices, _hash_bigrams(previous, tokens)
                ),
                "token_mention": _is_mention(text_indices, tokens),
            }
        )


def _per_class_exprs(template: str) -> list[Column]:
    return [
        F.expr(template.format(name=name, member=predicate))
        for name, predicate in _CLASS_PREDICATES.items()
    ]


def _is_discriminative(kind: str, n_texts: list[int]) -> Column:
    """Check that an n-gram's mention rates differ between classes both substantially and significantly (G-test)."""
    mentions = _per_class_exprs(f"{kind}_mentions_{{name}}")
    class_sizes = [max(n, 1) for n in n_texts]
    total = mentions[0] + mentions[1]
    rates = [n / size for n, size in zip(mentions, class_sizes)]
    llr = sum(
        F.coalesce(n * F.log(rate * sum(class_sizes) / total), F.lit(0))
        for n, rate in zip(mentions, rates)
    )
    has_contrast = F.greatest(*rates) >= _MIN_CONTRAST * F.least(*rates)
    return ((llr >= _MIN_SURPRISE * log(sum(class_sizes))) & has_contrast).alias(
        "telling"
    )


def _count_ngrams(
    sample: DataFrame, n_texts: list[int], max_entries: int
) -> tuple[pa.Table, pa.Table]:
    """Return per-class counts for the model's vocabulary and its discriminative bigrams."""
    occurrences = sample.mapInArrow(_extract_occurrences, _OCCURRENCES_SCHEMA)
    bigrams = materialize(
        occurrences.groupBy("previous", "token").agg(
            *_per_class_exprs("count_if({member}) AS n_{name}"),
            *_per_class_exprs(
                "count_if({member} AND pair_mention) AS pair_mentions_{name}"
            ),
            *_per_class_exprs(
                "count_if({member} AND token_mention) AS token_mentions_{name}"
            ),
        )
    )
    unigrams = bigrams.groupBy("token").agg(
        *_per_class_exprs("sum(n_{name}) AS n_{name}"),
        *_per_class_exprs("count_if(n_{name} > 0) AS continued_{name}"),
        *_per_class_exprs("sum(token_mentions_{name}) AS token_mentions_{name}"),
    )
    frequency = F.expr("n_ordinary + n_toxic")
    unigrams = unigrams.filter(frequency > 1).select(
        "*", _is_discriminative("token", n_texts)
    )
    unigrams = unigrams.orderBy(F.desc("telling"), frequency.desc(), "token")
    bigrams = bigrams.filter(_is_discriminative("pair", n_texts)).orderBy(
        frequency.desc(), "previous", "token"
    )
    return unigrams.limit(max_entries).toArrow(), bigrams.limit(max_entries).toArrow()


def _smooth_counts(
    counts: np.ndarray,
    is_discriminative: np.ndarray,
    contexts: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Smooth one n-gram order of both models, returning direct probabilities and per-context backoff weights.

    ``totals`` includes pruned entries. Their counts, plus a pseudocount of one, make up the backoff weight.
    """
    discounted = np.maximum(counts - _DISCOUNT, 0) * is_discriminative[:, None]
    shared = (counts - discounted).sum(axis=1)
    leftover = totals - np.column_stack(
        [np.bincount(contexts, column, len(totals)) for column in discounted.T]
    )
    pooled = leftover.sum(axis=1) + 1
    shared_weight = (
        np.divide(leftover, totals, out=np.ones(totals.shape), where=totals > 0)
        / pooled[:, None]
    )
    direct_probs = (
        discounted / np.maximum(totals[contexts], 1)
        + shared_weight[contexts] * shared[:, None]
    )
    return (
        direct_probs,
        shared_weight * (pooled - np.bincount(contexts, shared, len(totals)))[:, None],
    )


def _estimate_model(unigrams: pa.Table, bigrams: pa.Table) -> ToxicityModel:
    def get_counts(table: pa.Table, prefix: str) -> np.ndarray:
        return np.column_stack(
            [table[f"{prefix}_{name}"].to_numpy() for name in _CLASS_PREDICATES]
        )

    vocab = unigrams["token"].combine_chunks()
    continuations = get_counts(unigrams, "continued")
    is_discriminative = unigrams["telling"].to_numpy()
    no_context = np.zeros(len(vocab), int)
    unigram_probs, unknown_mass = _smooth_counts(
        continuations,
        is_discriminative,
        no_context,
        continuations.sum(axis=0, keepdims=True),
    )

    bigrams = bigrams.filter(pc.is_in(bigrams["previous"], vocab))
    previous = bigrams["previous"].to_numpy()
    token = bigrams["token"].to_numpy()
    contexts = lookup_indices(vocab, previous)
    bigram_probs, backoffs = _smooth_counts(
        get_counts(bigrams, "n"),
        np.ones(len(contexts)),
        contexts,
        get_counts(unigrams, "n"),
    )
    return ToxicityModel(
        tokens=vocab,
        token_probabilities=np.vstack([unigram_probs, unknown_mass / N_UNKNOWN_TOKENS]),
        backoffs=np.vstack([backoffs, np.ones(2)]),
        pairs=pa.array(_hash_bigrams(previous, token)),
        pair_shares=np.vstack([bigram_probs, np.zeros(2)]),
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, population_sizes: list[int]
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept, reweighting the classes to their sizes before sampling."""
    sample_sizes = np.bincount(labels, minlength=2)
    if not sample_sizes.all():
        return 0.0, np.inf if sample_sizes[1] else -np.inf
    low = np.median(log_ratios[labels == 0])
    high = np.quantile(log_ratios[labels == 1], 0.75)
    # A few words determine the ratio of a very short text, so clip outliers to keep them from flattening the curve.
    scale = high - low if high > low + 1e-9 else np.inf
    design = np.column_stack(
        [np.clip((log_ratios - low) / scale, 0, 1), np.ones(len(log_ratios))]
    )
    targets = np.array([1 / (sample_sizes[0] + 2), 1 - 1 / (sample_sizes[1] + 2)])[
        labels
    ]
    weights = (population_sizes / sample_sizes)[labels]
    coefs = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design @ coefs)
        hessian = design.T * (weights * predicted * (1 - predicted)) @ design
        coefs += np.linalg.lstsq(hessian, design.T @ (weights * (targets - predicted)))[
            0
        ]
    return coefs[0] / scale, coefs[1] - coefs[0] / scale * low


def _count_by_class(df: DataFrame) -> list[int]:
    return list(df.agg(*_per_class_exprs("count_if({member})")).first())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 5_000,
    max_entries: int = 200_000,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Up to ``sample_per_label`` documents are sampled per class, and near duplicates count once. The model keeps at most
    ``max_entries`` unigrams and as many bigrams. Null ids and labels are ignored, and conflicting labels resolve to 1.
    Every text scores 0 if there are no toxic examples, and 1 if there are only toxic examples.
    """
    spark = docs.sparkSession
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with scratch_scope(spark):
        doc_labels = materialize(
            doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        )
        sampled_labels = F.broadcast(
            sample_per_class(doc_labels, "toxic", "doc_id", sample_per_label)
        )
        texts = (
            docs.select(doc_id(), readable().alias("text"))
            .join(sampled_labels, "doc_id")
            .select("toxic", "text")
        )
        # An id can map to many texts, so apply the sample limit to the texts as well.
        sample = materialize(
            sample_per_class(materialize(texts), "toxic", "text", sample_per_label)
        )
        sample = materialize(_drop_near_duplicate_samples(sample))
        model = _estimate_model(
            *_count_ngrams(sample, _count_by_class(sample), max_entries)
        )
        scored = sample.select("toxic", model.assess().alias("fits"))
        log_ratios = scored.selectExpr(
            "fits.toxic_fit - fits.ordinary_fit", "int(toxic)"
        ).toArrow()
        slope, intercept = _fit_platt_scaling(
            *(column.to_numpy() for column in log_ratios.columns),
            _count_by_class(doc_labels),
        )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, ``ordinary_fit`` and ``toxic_fit``.

    The fit columns are mean log-likelihoods per token (natural log). A text with no words is scored on its end token.
    Scoring requires no shuffle.
    """
    return docs.select(doc_id(), model.assess().alias("assessed")).select(
        "doc_id", "assessed.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.assess()["score"] < threshold)
