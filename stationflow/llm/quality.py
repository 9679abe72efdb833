"""Quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose falls steadily with its length. A text far below the expected band is repetitive, and one
far above it is noise, such as encoded data. Fixed-size chunks are checked too, since a text that is half of each would
average out as prose. The default bands are wide enough for any prose, and are narrowed per length and script using
corpus statistics.
"""

import json
from collections.abc import Sequence
from functools import partial
from itertools import count, groupby, islice
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.columns import doc_id, document_udf, readable
from stationflow.sources.scratch import materialize


class CompressionBand(NamedTuple):
    """Allowed compression ratios (compressed size / original size) for texts of at least ``from_bytes``."""

    from_bytes: int
    lowest: float
    highest: float


# Latin-script prose compresses to about 0.75 at 128 bytes, 0.55 at 1 KB and 0.4 at 64 KB. The bands leave room for
# multi-byte scripts below that, and for logographic ones above. No fixed band applies to shorter texts.
PROSE_BANDS = (
    CompressionBand(128, 0.36, 1.10),
    CompressionBand(256, 0.31, 0.98),
    CompressionBand(512, 0.27, 0.86),
    CompressionBand(1_024, 0.23, 0.76),
    CompressionBand(4_096, 0.18, 0.68),
    CompressionBand(16_384, 0.15, 0.64),
    CompressionBand(65_536, 0.13, 0.60),
)

_COMPRESSION_LEVEL = 3
# Texts are bucketed by length (four buckets per doubling) and by bytes per character, a proxy for the script.
_KINDS_PER_DOUBLING, _KINDS_PER_SCRIPT = 4, 256
# Maximum bucket weight in texts, and target pool weight in full buckets. The cap stops duplicates filling a quartile.
_FULL_KIND_TEXTS, _POOL_KINDS = 20, 5
# Minimum band margin as a fraction of the median ratio, and extra margin as a fraction of the length correction.
_MIN_REACH, _TREND_DOUBT = 0.06, 0.25
# The log ratio is roughly linear in :func:`_inverse_cbrt_length`. This is the slope of the prose ratios quoted above.
_PROSE_SLOPE_PRIOR = 3.6
_WHITE_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    n_bytes BIGINT, char_bytes INT, ratio DOUBLE, chunk_ratios ARRAY<DOUBLE>"""


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) < 3:
        return 0
    trigrams = zip(words, islice(words, 1, None), islice(words, 2, None))
    first_indices = np.fromiter(
        map({}.setdefault, trigrams, count()), np.int64, len(words) - 2
    )
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _compute_text_metrics(chunk_bytes: int, text: str) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITE_SPACE, _SYMBOLS)
    )
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress
    # The last chunk overlaps the previous one so that all chunks have the same length.
    last_start = len(data) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
    chunk_ratios = [
        len(compress(data[start : start + chunk_bytes])) / chunk_bytes
        for start in starts
    ]
    ratio = len(compress(data)) / len(data) if data else None
    counts = (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )
    return *counts, len(data), round(len(data) / (len(text) or 1)), ratio, chunk_ratios


def measure_quality(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id`` and the metrics used by :func:`check_quality` for each row, without a shuffle.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total length in code points.
    - ``n_symbols``: occurrences of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once, including its first occurrence.
    - ``n_bytes``, ``char_bytes``: UTF-8 size, and the rounded number of bytes per character.
    - ``ratio``, ``chunk_ratios``: Zstandard compression ratio of the text (null if empty) and of each fixed-size chunk.
    """
    metrics = document_udf(
        partial(_compute_text_metrics, chunk_bytes), _METRICS_SCHEMA
    )(readable())
    return docs.select(doc_id(), metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )


def _script_length_bucket(n_bytes: Column) -> Column:
    return F.col("char_bytes") * _KINDS_PER_SCRIPT + F.floor(
        _KINDS_PER_DOUBLING * F.log2(n_bytes + 0.5)
    )


def _inverse_cbrt_length(buckets: np.ndarray | int) -> np.ndarray | float:
    """Return the inverse cube root of each bucket's text length in bytes."""
    return 2 ** (-(buckets % _KINDS_PER_SCRIPT + 0.5) / _KINDS_PER_DOUBLING / 3)


def _weighted_quantile(
    values: np.ndarray, quantiles: float | list[float], weights: np.ndarray
) -> np.ndarray:
    return np.quantile(values, quantiles, weights=weights, method="inverted_cdf")


def _estimate_slope(
    buckets: np.ndarray, log_ratios: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weighted median of the pairwise slopes between a script's buckets (a Theil-Sen estimate).

    The prose slope is included as a prior, and dominates when there are few distinct lengths.
    """
    unique_buckets, inverse = np.unique(buckets, return_inverse=True)
    medians = np.array(
        [
            _weighted_quantile(
                log_ratios[buckets == bucket], 0.5, weights[buckets == bucket]
            )
            for bucket in unique_buckets
        ]
    )
    inv_cbrt_lengths = _inverse_cbrt_length(unique_buckets)
    bucket_weights = np.bincount(inverse, weights)
    i, j = np.triu_indices(len(unique_buckets), 1)
    slopes = (medians[i] - medians[j]) / (inv_cbrt_lengths[i] - inv_cbrt_lengths[j])
    return _weighted_quantile(
        np.append(slopes, _PROSE_SLOPE_PRIOR),
        0.5,
        np.append(bucket_weights[i] * bucket_weights[j], 2 * bucket_weights.sum()),
    )


def _estimate_ratio_range(
    bucket: int,
    buckets: np.ndarray,
    log_ratios: np.ndarray,
    weights: np.ndarray,
    slope: float,
    spreads: float,
) -> list[float]:
    """Estimate a bucket's ratio range by pooling the nearest buckets and correcting their ratios for length."""
    distances = abs(buckets - bucket)
    in_pool = distances <= _weighted_quantile(
        distances,
        min(1, (_POOL_KINDS * _FULL_KIND_TEXTS - 0.5) / weights.sum()),
        weights,
    )
    buckets = buckets[in_pool]
    weights = weights[in_pool]
    corrections = slope * (_inverse_cbrt_length(bucket) - _inverse_cbrt_length(buckets))
    q1, median, q3 = np.exp(
        _weighted_quantile(
            log_ratios[in_pool] + corrections, [0.25, 0.5, 0.75], weights
        )
    )
    # The spread of ratios scales with 1 / sqrt(length), so a pool of longer texts underestimates it.
    spread_factor = np.sqrt(
        2
        ** (
            max(0, _weighted_quantile(buckets, 0.5, weights) - bucket)
            / _KINDS_PER_DOUBLING
        )
    )
    # Widen the band for small samples, whose estimates are less certain.
    small_sample_factor = max(1, np.sqrt(_FULL_KIND_TEXTS / weights.sum()))
    margin = small_sample_factor * max(
        spreads * spread_factor * (q3 - q1), _MIN_REACH * median
    )
    margin += _TREND_DOUBT * abs(_weighted_quantile(corrections, 0.5, weights)) * median
    return [median - margin, median + 2 * margin]


def _fit_ratio_ranges(
    metrics: DataFrame, spreads: float, chunk_bytes: int
) -> dict[int, list[float]]:
    """Fit a ratio range per text or chunk bucket: ``spreads`` interquartile ranges below the median, twice that above.

    Ratios are rounded to three decimals, so the collected histogram has a bounded size.
    """
    rounded_ratio = F.greatest(F.round("ratio", 3), F.lit(0.001))
    histogram = (
        metrics.filter("n_bytes > 0")
        .groupBy(_script_length_bucket(F.col("n_bytes")), rounded_ratio)
        .count()
        .collect()
    )
    chunk_length_bucket = int(_KINDS_PER_DOUBLING * np.log2(chunk_bytes + 0.5))
    ranges = {}
    for script, rows in groupby(
        sorted(histogram), lambda row: row[0] // _KINDS_PER_SCRIPT
    ):
        buckets, ratios, n_texts = map(np.array, zip(*rows))
        weights = n_texts * np.minimum(
            1, _FULL_KIND_TEXTS / np.bincount(buckets, n_texts)[buckets]
        )
        samples = buckets, np.log(ratios), weights
        slope = _estimate_slope(*samples)
        for bucket in {
            *buckets.tolist(),
            script * _KINDS_PER_SCRIPT + chunk_length_bucket,
        }:
            ranges[bucket] = _estimate_ratio_range(bucket, *samples, slope, spreads)
    return ranges


def _get_ratio_bounds(
    n_bytes: Column,
    bands: Sequence[CompressionBand],
    fitted_ranges: dict[int, list[float]],
) -> tuple[Column, Column]:
    min_ratio = max_ratio = F.lit(None).cast("double")
    for band in sorted(bands):
        min_ratio = F.when(n_bytes >= band.from_bytes, band.lowest).otherwise(min_ratio)
        max_ratio = F.when(n_bytes >= band.from_bytes, band.highest).otherwise(
            max_ratio
        )
    bucket_range = F.from_json(
        F.lit(json.dumps(fitted_ranges)), "MAP<STRING, ARRAY<DOUBLE>>"
    )[_script_length_bucket(n_bytes).cast("string")]
    return F.greatest(min_ratio, bucket_range[0]), F.least(max_ratio, bucket_range[1])


def check_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    spreads: float | None = 3.0,
    chunk_bytes: int = 1024,
    max_outlier_chunk_fraction: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the :func:`measure_quality` metrics with ``base_failed``, ``kept`` and the first rejection ``reason``.

    The base rules reject a text for ``few_words`` (which covers null and empty texts) or ``repeated_words``. Otherwise
    a text is ``repetitive`` or ``incompressible`` if its ratio is outside the band for its length, and has
    ``odd_chunks`` if more than ``max_outlier_chunk_fraction`` of its chunks are outside theirs. A value exactly at a
    threshold passes.

    ``spreads`` sets how far the ``bands`` are narrowed, in interquartile ranges of the texts that pass the base rules.
    Each length bucket is pooled with the nearest ones of the same script, however distant those are. With
    ``spreads=None`` the bands are used as given, and each result depends only on its own text.
    """
    too_few_words = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    metrics = measure_quality(docs, chunk_bytes)
    fitted_ranges = {}
    if spreads is not None:
        metrics = materialize(metrics)
        fitted_ranges = _fit_ratio_ranges(
            metrics.filter(~too_few_words & ~too_many_repeats), spreads, chunk_bytes
        )
    min_ratio, max_ratio = _get_ratio_bounds(F.col("n_bytes"), bands, fitted_ranges)
    chunk_bounds = _get_ratio_bounds(F.lit(chunk_bytes), bands, fitted_ranges)
    n_outlier_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_bounds))
    )
    reason = (
        F.when(too_few_words, "few_words")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < min_ratio, "repetitive")
        .when(F.col("ratio") > max_ratio, "incompressible")
        .when(
            n_outlier_chunks > max_outlier_chunk_fraction * F.size("chunk_ratios"),
            "odd_chunks",
        )
    )
    result_columns = {
        "base_failed": too_few_words | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics.withColumns(result_columns)
