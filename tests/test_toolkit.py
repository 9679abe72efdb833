"""Tests for the toolkit against brute-force references, forcing code paths that normally run only on large data."""

import random
from itertools import combinations, groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.toolkit import hours, quantiles, ranking, skew
from stationflow.toolkit.components import connected_components
from stationflow.toolkit.correlation import pairwise_correlations, collect_first_groups
from stationflow.toolkit.histories import pack_histories
from stationflow.toolkit.kmeans import k_means
from stationflow.toolkit.neighbours import nearest_neighbours
from stationflow.toolkit.slopes import theil_sen
from stationflow.toolkit.two_way import adjust_for_slots
from tests import promises
from tests.building import make_df, collect_sorted

CELLS_SCHEMA = "key BIGINT, slot INT, value DOUBLE"
VECTORS_SCHEMA = "owner BIGINT, name STRING, vector ARRAY<DOUBLE>"


def test_quantiles_are_exact_below_and_above_group_size_threshold(cramped_spark):
    rng = np.random.default_rng(1)
    groups = [
        [3.0],
        [-0.0, 0.0, 2.0, -1.0],
        [7.5] * 40,
        rng.normal(0, 100, 501),
        rng.integers(-3, 4, 300).astype(float),
        1e6 + rng.random(200) / 1000,
        [-1e150, 1e150, 1e-300, -1e-300, *range(6)],
    ]
    df = make_df(
        cramped_spark,
        "key INT, value DOUBLE",
        [(key, float(x)) for key, group in enumerate(groups) for x in group],
    )
    quantile_positions = {
        "p90": quantiles.interpolated_position(0.9),
        "median": quantiles.MEDIAN,
        "q1": quantiles.midpoint_position(0.25),
    }
    summary_rows = collect_sorted(
        quantiles.describe(df, ["key"], quantile_positions),
        "key",
        "n",
        "coalesce(std, 0)",
        *quantile_positions,
    )
    assert len(summary_rows) == len(groups)
    for (_, *stats), group in zip(summary_rows, groups):
        std = np.std(group, ddof=1) if len(group) > 1 else 0
        expected = [
            len(group),
            std,
            np.quantile(group, 0.9),
            np.median(group),
            np.quantile(group, 0.25, method="hazen"),
        ]
        assert stats == pytest.approx(expected, rel=1e-13, abs=1e-9)


def test_ids_are_dense_and_independent_of_partitioning(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key")
    first, second = (
        collect_sorted(
            ranking.assign_ids(keys_df.repartition(n), "id", ["key"], after=41),
            "id",
            "key",
        )
        for n in (1, 7)
    )
    assert first == second and [assigned_id for assigned_id, _ in first] == list(
        range(42, 50_042)
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(1000).selectExpr("id % 2 AS kind", "id")
    assert (
        ranking.with_row_number(df, "place", ["kind"], ["id"])
        .where("place = id DIV 2 + 1")
        .count()
        == 1000
    )


def test_skew_join_splits_hot_key_even_when_followed_by_group_by_on_join_key(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 97, 0) AS key", "id"
    )
    totals_df = (
        skew.join_group_stats(skewed_df, session.range(97).toDF("key"), ["key"])
        .groupBy("key")
        .sum("id")
    )

    assert sum(total for _, total in totals_df.collect()) == sum(range(100_000))
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scattered_hours() -> list[tuple[int, int, bool]]:
    """Return (key, hour, filled) rows, including duplicates, that cross bitmask and slice boundaries and hour 0."""
    rng = random.Random(2)
    hour_ranges = [range(-200, 200), range(4000, 4200)]
    rows = [
        (key, hour, rng.random() < density)
        for key, density in enumerate([0.3, 0.9, 1])
        for hour_range in hour_ranges
        for hour in hour_range
    ]
    rows = [row for row in rows if row[0] == 2 or rng.random() < 0.9]
    return rows + rng.sample(rows, 50)


def test_hour_runs_match_brute_force(spark, scattered_hours):
    filled_hours = sorted(
        {(key, hour) for key, hour, filled in scattered_hours if filled}
    )
    runs = [
        [item for _, item in run]
        for _, run in groupby(
            enumerate(filled_hours), lambda pair: (pair[1][0], pair[1][1] - pair[0])
        )
    ]
    df = make_df(spark, "key INT, hour INT, filled BOOLEAN", scattered_hours).where(
        "filled"
    )
    for min_length in (1, 6, 70):
        expected = [(*run[0], run[-1][1]) for run in runs if len(run) >= min_length]
        assert collect_sorted(hours.find_hour_runs(df, ["key"], min_length)) == expected


def test_hour_gaps_match_brute_force(spark, scattered_hours):
    observed_hours = {(key, hour) for key, hour, _ in scattered_hours}
    expected = [
        (
            key,
            prev_hour + 1,
            next_hour - 1,
            next_hour - prev_hour - 1,
            sum(
                (key, hour) in observed_hours
                for hour in range(prev_hour + 1, next_hour)
            ),
        )
        for (key, prev_hour), (next_key, next_hour) in pairwise(
            sorted({row[:2] for row in scattered_hours if row[2]})
        )
        if key == next_key and next_hour > prev_hour + 1
    ]
    df = make_df(spark, "key INT, hour INT, filled BOOLEAN", scattered_hours)
    assert (
        collect_sorted(hours.find_hour_gaps(df, ["key"], F.col("filled"))) == expected
    )


def test_sliced_window_includes_rows_across_slice_boundaries(spark, scattered_hours):
    sliced_df, window = hours.build_sliced_window(
        make_df(spark, "key INT, hour INT", scattered_hours), ["key"], back=7, ahead=2
    )
    counts_df = sliced_df.withColumn(
        "n", F.count("*").over(window.rangeBetween(-7, 2))
    ).where("own")
    expected = [
        (
            key,
            hour,
            sum(k == key and -7 <= h - hour <= 2 for k, h, _ in scattered_hours),
        )
        for key, hour, _ in scattered_hours
    ]
    assert collect_sorted(counts_df, "key", "hour", "n") == sorted(expected)


@pytest.mark.parametrize("size", [2, 7, 1101, 1102])
@pytest.mark.parametrize("shape", ["noisy", "stepped", "flat"])
def test_theil_sen_matches_median_of_all_pairwise_slopes(size, shape):
    rng = np.random.default_rng(size)
    x = 19_000 + np.cumsum(rng.integers(1, 4, size))
    y_by_shape = {
        "noisy": 0.01 * x + rng.standard_cauchy(size),
        "stepped": rng.integers(0, 3, size) * 1.0,
        "flat": np.full(size, 16.5),
    }
    y = y_by_shape[shape]
    i, j = np.triu_indices(size, 1)
    assert theil_sen(x, y) == pytest.approx(
        np.median((y[j] - y[i]) / (x[j] - x[i])), abs=1e-12
    )


def test_small_group_partition_count_scales_with_row_count(spark):
    splits = [
        skew.BySize(spark.range(10), None, n_rows).gathered(["id"])
        for n_rows in (10, 30_000_000)
    ]
    small_input_partitions, large_input_partitions = (
        split.small.rdd.getNumPartitions() for split in splits
    )
    assert small_input_partitions <= 8 and large_input_partitions == 30


def test_tiled_correlations_cover_each_pair_exactly_once(spark):
    rng = np.random.default_rng(3)
    wide_pdf = pd.DataFrame(rng.normal(1000, 1, (30, 11))).mask(
        rng.random((30, 11)) < 0.4
    )
    wide_pdf[10] = 16.5
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [
            (key, slot, value)
            for (slot, key), value in wide_pdf.stack().dropna().items()
        ],
    )
    histories_df = pack_histories(cells_df, ["key"], F.col("slot")).withColumn(
        "everyone", F.lit(0)
    )

    actual = collect_sorted(
        pairwise_correlations(
            histories_df, "everyone", "key", min_common=10, members_per_band=3
        ),
        "a",
        "b",
        "correlation",
    )

    expected_pairs = [
        (a, b)
        for a, b in combinations(wide_pdf, 2)
        if len(wide_pdf[[a, b]].dropna()) >= 10
    ]
    assert [row[:2] for row in actual] == expected_pairs
    assert [row[2] for row in actual] == pytest.approx(
        [None if b == 10 else wide_pdf[a].corr(wide_pdf[b]) for a, b in expected_pairs]
    )


@pytest.mark.parametrize(("limit", "repeated"), [(64, []), (1, [(3, 2, 4), (3, 3, 4)])])
def test_pair_in_overlapping_groups_is_computed_in_first_shared_group(
    spark, limit, repeated
):
    groups = {1: [0, 1, 2, 3], 2: [2, 3, 4], 3: [0, 1, 2, 3, 4, 5]}
    memberships_df = make_df(
        spark,
        "team BIGINT, key BIGINT",
        [(group_id, key) for group_id in groups for key in groups[group_id]],
    )
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [(key, slot, float(slot**key)) for key in range(6) for slot in range(5)],
    )
    histories_df = pack_histories(cells_df, ["key"], F.col("slot")).join(
        memberships_df, "key"
    )
    histories_df = histories_df.join(
        collect_first_groups(memberships_df, "team", "key", limit), "key"
    )

    actual = collect_sorted(
        pairwise_correlations(
            histories_df, "team", "key", min_common=5, members_per_band=2
        ),
        "team",
        "a",
        "b",
    )

    first_group_by_pair = {
        pair: group_id
        for group_id in reversed(groups)
        for pair in combinations(groups[group_id], 2)
    }
    assert actual == sorted(
        [(group_id, *pair) for pair, group_id in first_group_by_pair.items()] + repeated
    )


def test_connected_components_are_merged_across_tasks(spark):
    chain = list(pairwise(range(100, 400)))
    star = [(7, leaf) for leaf in range(1000, 1100)]
    edges_df = make_df(
        spark, "a BIGINT, b BIGINT", [*chain, *star, *star[:5], (-2, -1), (5, 5)]
    )
    expected = {
        (100, 300): range(100, 400),
        (7, 101): [7, *range(1000, 1100)],
        (-2, 2): [-2, -1],
        (5, 1): [5],
    }
    actual = collect_sorted(
        connected_components(edges_df, edges_per_task=100), "node", "component", "size"
    )
    assert actual == sorted(
        (node, *component) for component, nodes in expected.items() for node in nodes
    )


@pytest.mark.parametrize("max_direct_slots", [2048, 0])
def test_adjusted_means_match_dense_least_squares_on_chained_and_disconnected_keys(
    spark, max_direct_slots
):
    rng = random.Random(4)
    slots_by_key = {
        **{key: [key, key + 1] for key in range(6)},
        10: [50, 51, 52],
        11: [51, 52],
        12: [90],
    }
    cells = [
        (key, slot, rng.uniform(0, 50))
        for key, slots in slots_by_key.items()
        for slot in slots
    ]
    adjusted_df = adjust_for_slots(
        pack_histories(make_df(spark, CELLS_SCHEMA, cells), ["key"], F.col("slot")),
        max_direct_slots,
    )
    expected = promises.reference_two_way_levels(
        pd.DataFrame(cells, columns=["key", "slot", "value"])
    )
    assert dict(collect_sorted(adjusted_df, "key", "adjusted_mean")) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("n_distinct", [2, 600])
def test_k_means_clusters_are_compact_and_independent_of_partitioning(
    spark, n_distinct
):
    rng = np.random.default_rng(5)
    blobs = rng.normal(size=(n_distinct, 3)) + 4 * rng.integers(
        0, 2, (n_distinct, 3)
    ) * [1, 1, 0]
    points = blobs[np.arange(600) % n_distinct]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, "", point) for n, point in enumerate(points.tolist())],
    )
    clusterings = (
        k_means(vectors_df.repartition(n), ["owner"], "vector", 4) for n in (1, 5)
    )
    first, second = (
        np.array(collect_sorted(clustering.rows, "owner", "cluster_no", "distance"))
        for clustering in clusterings
    )
    assert first == pytest.approx(second)
    promises.assert_good_clustering(points, first[:, 1].astype(int), first[:, 2], 4)


def test_k_means_assigns_rare_outliers_to_their_own_cluster(spark):
    points = (
        np.random.default_rng(7).normal(size=(6000, 2))
        + 1000 * (np.arange(6000) < 2)[:, None]
    )
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, "", point) for n, point in enumerate(points.tolist())],
    )
    assert collect_sorted(
        k_means(vectors_df, ["owner"], "vector", 2).rows.groupBy("cluster_no").count()
    ) == [(0, 5998), (1, 2)]


def test_nearest_neighbours_handles_skewed_owner_with_near_duplicate_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = {(n // 2, f"s{n}"): rng.normal(size=12) for n in range(2000)}
    vectors |= {
        (-1, f"hot{n}"): np.full(12, 0.5) + rng.normal(size=12) * 0.01 * (n % 2)
        for n in range(1000)
    }
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(*key, vector.tolist()) for key, vector in vectors.items()],
    )
    promises.assert_good_neighbours(
        vectors, nearest_neighbours(vectors_df, 5, pack_size=200).toArrow(), 5
    )


def test_nearest_neighbours_returns_fewer_than_k_only_when_candidates_are_exhausted(
    spark,
):
    vectors = {(1, "a"): np.zeros(2), (1, "b"): np.zeros(2), (2, "a"): np.ones(2)}
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(*key, vector.tolist()) for key, vector in vectors.items()],
    )
    promises.assert_good_neighbours(
        vectors, nearest_neighbours(vectors_df, 5).toArrow(), 5
    )
