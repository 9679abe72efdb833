"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling schemes that meet each source's token target, an exponential tilt minimises the KL divergence from
taking every document once. With at most ``m`` copies allowed, a document's expected number of copies is

    rate = m * sigmoid(base + tilt[source] * tokens)

The tilts minimise a convex dual whose gradient is each source's expected tokens minus its target. The Hessian is
diagonal, so a Newton step is one aggregation by source. Tilts and targets stay in DataFrames to scale to any number
of sources.
"""

from collections.abc import Callable
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.errors import ConvergenceError
from stationflow.llm.arrays import slice_by_bytes, split_into_words
from stationflow.llm.columns import document_udf, readable, row_key, wrap_documents
from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import with_join_hint, skew_safe_join

_MAX_NEWTON_STEPS = 100
# A source has converged once its expected token count is within this relative tolerance of its target.
_TOLERANCE = 1e-6
# Round-up priorities are binned: the number of bins per unit of log odds, and the maximum absolute bin index.
_BINS_PER_UNIT, _LAST_BIN = 256, 4096
# Number of bins nearest a source's cutoff that are searched exhaustively.
_N_BORDERLINE_BINS = 10


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(split_into_words(texts[chunk])[1])
            for chunk in slice_by_bytes(texts, 2**22)
        ]
        return pa.array(np.concatenate(counts), pa.int64())

    return F.arrow_udf(count_words, "BIGINT")(readable(text))


def source_sort_key() -> Column:
    """Return a non-null string key for ``source`` that sorts by code point, with the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")
    ).alias("key")


def _with_token_targets(
    sources: DataFrame, total_ratio: float, max_copies: int
) -> DataFrame:
    """Assign targets by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "key",
                "source_size",
                F.least(weight * tokens_per_weight, cap).alias("target"),
            )
        tokens_per_weight = (
            total_tokens * total_ratio - (capped_tokens or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _solve_tilts(
    targets: DataFrame,
    join_sizes: Callable[[DataFrame], DataFrame],
    rate: Column,
    feature: Column,
    max_copies: int,
) -> DataFrame:
    """Solve the dual with Newton's method, falling back to bisection when a step leaves the bracketing interval."""
    tilt = F.col("tilt")
    target = F.col("target")
    residual = F.col("expected") - F.col("target")
    initial_tilt = (
        F.when(target <= 0, -inf)
        .when(target >= F.col("source_size") * max_copies, inf)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": F.lit(-inf), "high": F.lit(inf)}
    )
    state_cols = state.columns

    tokens = F.col("count") * F.col("size") * rate
    aggs = F.sum(tokens).alias("expected"), F.sum(
        tokens * feature * (1 - rate / max_copies)
    ).alias("curvature")
    converged = F.abs(residual) <= _TOLERANCE * target
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(residual, "curvature")
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            join_sizes(state.select(*state_cols)).groupBy(*state_cols).agg(*aggs)
        )
        state = materialize(
            derivatives.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "balanced": converged}
            )
        )
        if state.filter("NOT balanced").isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ConvergenceError(
        f"The sources were not balanced after {_MAX_NEWTON_STEPS} Newton steps."
    )


def _round_up_priority_bin(rate: Column) -> Column:
    """Return a document's round-up priority bin (Pareto sampling; Rosén, 1997), or null for an integer rate.

    Lower bins are rounded up first.
    """
    fraction = rate - F.floor(rate)
    uniform = F.col("lot")
    log_odds = F.log(uniform) - F.log1p(-uniform) - F.log(fraction) + F.log1p(-fraction)
    priority_bin = F.greatest(
        F.least(F.floor(log_odds * _BINS_PER_UNIT), F.lit(_LAST_BIN)), F.lit(-_LAST_BIN)
    )
    return F.when(fraction > 0, priority_bin)


def _first_fit(tokens: np.ndarray, budget: float) -> np.ndarray:
    selected = np.zeros(len(tokens), bool)
    for i, size in enumerate(tokens.tolist()):
        if size <= budget:
            selected[i], budget = True, budget - size
    return selected


def select_round_up_bins(tokens: np.ndarray, deficit: float) -> tuple[int, np.ndarray]:
    """Return how many bins fit in ``deficit`` in priority order, and a mask of bins whose total approximates it.

    Builds two greedy solutions: one from below by adding bins that fit, and one from above by dropping surplus bins.
    Each is refined by an exhaustive search over the bins around the cutoff, and the closer one is returned.
    """
    cutoff = int(np.searchsorted(np.cumsum(tokens), deficit, side="right"))
    borderline = np.argsort(np.abs(np.arange(len(tokens)) - cutoff), kind="stable")[
        :_N_BORDERLINE_BINS
    ]
    flip_masks = (
        np.arange(2 ** len(borderline))[:, None] >> np.arange(len(borderline)) & 1
    ).astype(bool)
    candidates = [
        _first_fit(tokens, deficit),
        ~_first_fit(tokens[::-1], tokens.sum() - deficit)[::-1],
    ]
    for selected in candidates:
        totals = (
            tokens[selected].sum()
            + flip_masks @ np.where(selected, -tokens, tokens)[borderline]
        )
        selected[borderline] ^= flip_masks[np.abs(totals - deficit).argmin()]
    return cutoff, min(
        candidates, key=lambda selected: abs(tokens[selected].sum() - deficit)
    )


def _allocate_round_ups(
    docs: DataFrame, source_cols: list[str], rate: Column
) -> DataFrame:
    """Return a ``granted`` struct per source: bins below ``cutoff`` round up, with ``exceptions`` inverted."""

    def allocate(bins: list[dict[str, int]], deficit: float) -> tuple[int, list[int]]:
        bin_ids, tokens = (
            np.array([row[name] for row in bins], np.int64)
            for name in ("claim", "tokens")
        )
        cutoff, selected = select_round_up_bins(tokens, deficit)
        return [*bin_ids.tolist(), _LAST_BIN + 1][cutoff], bin_ids[
            selected != (np.arange(len(bins)) < cutoff)
        ].tolist()

    bins = docs.groupBy(*source_cols, _round_up_priority_bin(rate).alias("claim")).agg(
        F.sum("size").alias("tokens"),
        F.sum(F.floor(rate) * F.col("size")).alias("certain"),
    )
    sources = bins.groupBy(*source_cols).agg(
        F.expr(
            "array_sort(collect_list(struct(claim, tokens)) FILTER (WHERE claim IS NOT NULL)) AS bins"
        ),
        F.expr("target - sum(certain) AS lack"),
    )
    allocation = document_udf(allocate, "cutoff BIGINT, exceptions ARRAY<BIGINT>")(
        "bins", "lack"
    )
    return sources.select(*source_cols, allocation.alias("granted"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each ``document`` with its ``size``, ``rate``, ``copies``, ``source_size`` and source ``target``.

    The budget, ``total_ratio`` times the total token count, is split by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. Tokens are
    counted as words unless ``size`` is given. The tilt moves long documents furthest from one copy; a lower
    ``length_power`` reduces that effect, and 0 gives all documents in a source the same rate.

    ``copies`` is the rate rounded up or down using a hash of seed, id and text, so reruns are deterministic and
    duplicate rows get the same result. A source misses its target by at most half the tokens in its cutoff bin, and
    usually by only a few tokens. Null is treated as a regular source. Sources without a positive weight and documents
    without tokens get no copies, and empty input returns no rows. Texts are shuffled only if there are too many
    sources to broadcast.
    """
    if total_ratio < 0 or max_copies < 1:
        raise ValueError("total_ratio must be at least 0, and max_copies at least 1.")
    tokens = F.greatest(
        (word_count() if size is None else size).cast("bigint"), F.lit(0)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_key()), 12) + 0.5
    ) / 2**52
    sized_docs = wrap_documents(
        docs, source_sort_key(), tokens.alias("size"), uniform.alias("lot")
    )
    doc_stats = materialize(sized_docs.drop("document"))
    size_counts = materialize(doc_stats.groupBy("key", "size").count())

    weight = F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    totals = size_counts.groupBy("key").agg(F.expr("sum(size * count) AS source_size"))
    sources = materialize(
        totals.join(
            weights.groupBy(source_sort_key()).agg(weight), "key", "left"
        ).fillna({"weight": 0})
    )
    n_sources = sources.count()

    def join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return skew_safe_join(df, with_join_hint(lookup_df, n_sources), ["key"])

    feature = F.pow("size", F.lit(length_power))
    log_odds = F.col("tilt") * feature - log(max(max_copies - 1, 1))
    rate = F.when(F.col("size") > 0, max_copies / (1 + F.exp(-log_odds))).otherwise(0.0)
    targets = _with_token_targets(sources, total_ratio, max_copies)
    tilts = _solve_tilts(
        targets,
        lambda state: join_on_source(size_counts, state),
        rate,
        feature,
        max_copies,
    )
    allocations = materialize(
        _allocate_round_ups(join_on_source(doc_stats, tilts), tilts.columns, rate)
    )

    priority_bin = _round_up_priority_bin(F.col("rate"))
    rate_col = F.col("rate")
    rounds_up = (priority_bin < F.col("granted.cutoff")) != F.array_contains(
        "granted.exceptions", priority_bin
    )
    copies = (F.floor(rate_col) + F.when(rounds_up, 1).otherwise(0)).cast("int")
    docs_with_rate = join_on_source(sized_docs, allocations).withColumn("rate", rate)
    return docs_with_rate.select(
        "document", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each document from :func:`plan_mix` ``copies`` times, preserving its columns and id."""
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")
