"""Tests for entropy-balanced source mixing against an exact rational reference. All text is synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import mixing, queries
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    make_edge_case_rows,
    split_words,
)

WEIGHTS = {"hot": 2, "lifted": 3, "full": 9, None: 1, "unwanted": 0}


def _reference_targets(
    sizes: dict, weights: dict, ratio: Fraction, max_copies: int
) -> dict:
    targets, budget = {}, ratio * sum(sizes.values())
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in targets
        }
        budget_per_weight = (budget - sum(targets.values())) / sum(uncapped.values())
        shares = {
            source: budget_per_weight * weight for source, weight in uncapped.items()
        }
        capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if shares[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def _plan_mix(spark, n_partitions: int = 2, **kwargs):
    rng = random.Random(2)
    sources = rng.choices([*WEIGHTS, "unlisted"], [8, 2, 1, 1, 1, 1], k=6000)
    rows = [
        (n, "same text", None, source, int(rng.lognormvariate(5, 1)))
        for n, source in enumerate(sources)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights = make_df(spark, "source STRING, weight INT", WEIGHTS.items())
    return mixing.plan_mix(
        docs.repartition(n_partitions), weights, 0.75, 3, F.col("n_chars"), **kwargs
    )


@pytest.fixture(scope="module")
def plan(spark):
    return _plan_mix(spark)


def test_expected_and_sampled_sizes_match_targets_within_tolerance(plan):
    per_source = plan.groupBy("document.source", "source_size", "target").agg(
        F.expr("sum(size) AS size"),
        F.expr("sum(size * rate) AS expected"),
        F.expr("sum(size * copies) AS taken"),
    )
    result = per_source.collect()
    targets = _reference_targets(
        {row.source: row.size for row in result}, WEIGHTS, Fraction(3, 4), 3
    )
    assert len(result) == 6
    for row in result:
        assert (row.source_size, row.target) == (
            row.size,
            pytest.approx(float(targets[row.source])),
        )
        assert row.expected == pytest.approx(row.target, rel=2e-6)
        assert row.taken == pytest.approx(row.target, rel=0.005)


def test_rates_are_exponentially_tilted_by_size_and_rounded_to_copies(plan):
    plan_pdf = plan.selectExpr("document.source", "size", "rate", "copies").toPandas()
    assert ((plan_pdf["copies"] - plan_pdf["rate"]).abs() < 1).all()
    for source, sign in [("hot", -1), ("lifted", 1)]:
        source_pdf = plan_pdf[
            (plan_pdf["source"] == source) & plan_pdf["size"].between(1, 1000)
        ]
        tilts = (
            np.log(2 * source_pdf["rate"] / (3 - source_pdf["rate"]))
            / source_pdf["size"]
        )
        assert (
            tilts.to_numpy() == pytest.approx(tilts.iloc[0])
            and np.sign(tilts.iloc[0]) == sign
        )


def test_round_up_selection_is_optimal_for_few_bins():
    rng = random.Random(3)
    for n_bins in list(range(11)) * 5:
        tokens = np.array(
            [int(rng.lognormvariate(5, 2)) + 1 for _ in range(n_bins)], np.int64
        )
        deficit = rng.uniform(0, tokens.sum())
        min_error = min(
            abs(tokens @ mask - deficit) for mask in product([0, 1], repeat=n_bins)
        )
        assert (
            abs(tokens[mixing.select_round_up_bins(tokens, deficit)[1]].sum() - deficit)
            == min_error
        )


def test_round_up_skips_small_bins_when_target_requires_a_large_bin():
    tokens = np.array([10] * 100 + [5_000])
    cutoff, selected = mixing.select_round_up_bins(tokens, 5_300)
    assert cutoff == 100 and selected.tolist() == [True] * 30 + [False] * 70 + [True]


def test_round_up_selects_bins_in_order_when_a_prefix_meets_the_target():
    assert (
        mixing.select_round_up_bins(np.full(50, 7), 140)[1].tolist()
        == [True] * 20 + [False] * 30
    )


def test_mix_is_independent_of_partitioning_and_join_strategy(plan, cramped_spark):
    mixed = collect_sorted(mixing.apply_mix_plan(_plan_mix(cramped_spark, 5)), "doc_id")
    assert mixed == [
        (doc_id,)
        for doc_id, copies in collect_sorted(plan, "document.doc_id", "copies")
        for _ in range(copies)
    ]


def test_zero_length_power_gives_a_uniform_rate_per_source(spark):
    max_error_df = (
        _plan_mix(spark, length_power=0)
        .where("size > 0")
        .selectExpr("max(abs(rate - target / source_size))")
    )
    assert max_error_df.first()[0] < 1e-5


def test_edge_case_rows_are_mixed_by_source_weight(spark, odd_dir):
    rows = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, _, source in make_edge_case_rows()
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _reference_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)), Fraction(3, 2), 2
    )

    result = queries.source_mix(spark, odd_dir).collect()

    expected = [
        (doc_id, size, sizes[source], round(float(targets[source]), 6))
        for doc_id, size, source in rows
    ]
    assert sort_rows((*row[:3], round(row.target, 6)) for row in result) == sort_rows(
        expected
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    for source, source_size in sizes.items():
        source_rows = [row for row in result if row.source_size == source_size]
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
