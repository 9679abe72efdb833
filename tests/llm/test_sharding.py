"""Tests for the Feistel shuffle and shard assignment."""

import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import queries, sharding
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, sort_rows, make_edge_case_rows


def test_cycle_walking_yields_permutation_for_any_size(spark):
    sizes = [1, 2, 3, 5, 16, 17, 26, 101, 1000]
    permuted_dfs = [
        spark.range(0, n, 1, 1).select(
            F.lit(n), sharding.permute_index(F.col("id"), n, seed=n)
        )
        for n in sizes
    ]
    assert collect_sorted(reduce(DataFrame.union, permuted_dfs)) == [
        (n, index) for n in sizes for index in range(n)
    ]


def test_permutation_is_uncorrelated_with_row_index_and_other_seeds(spark):
    permuted_cols = [sharding.permute_index(F.col("id"), 5000, seed) for seed in (0, 1)]
    indices = np.array(spark.range(5000).select("id", *permuted_cols).collect()).T
    correlations = np.corrcoef([*indices, np.roll(indices[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_permutation_scales_to_trillions_of_rows(spark):
    n_rows = 3 * 10**12 + 1
    permuted = collect_sorted(
        spark.range(n_rows - 500, n_rows).select(
            sharding.permute_index(F.col("id"), n_rows)
        )
    )
    assert (
        len(set(permuted)) == 500 and permuted[0][0] >= 0 and permuted[-1][0] < n_rows
    )


def test_edge_case_rows_fill_balanced_shards_without_gaps(spark, odd_dir):
    actual = queries.shuffled_shards(spark, odd_dir).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert sorted(row.slot * 16 + row.shard for row in actual) == list(
        range(len(expected))
    )
    assert set(Counter(row.shard for row in actual).values()) == {2, 3}


def test_shard_assignment_ignores_partitioning_and_overwrites_previous_assignment(
    spark, choppy_spark
):
    texts = [f"text {n % 7}" for n in range(100)]
    sharded_df = sharding.shuffle_into_shards(make_documents(spark, texts), 4, seed=3)
    other_seed_df = sharding.shuffle_into_shards(
        make_documents(choppy_spark, texts).repartition(5), 4, seed=4
    )
    assert (
        collect_sorted(sharded_df)
        == collect_sorted(sharding.shuffle_into_shards(other_seed_df, 4, seed=3))
        != collect_sorted(other_seed_df)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(make_documents(spark, map(str, range(90))), 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_no_python_runs_on_the_executors(spark, odd_dir, capsys):
    queries.shuffled_shards(spark, odd_dir).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        sharding.shuffle_into_shards(make_documents(spark, ["a"]), 0)
