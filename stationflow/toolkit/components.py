"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node is contracted into the lowest-hash node reachable within a single edge partition. This
shrinks any graph, including a long chain, by a constant factor, so the number of iterations is logarithmic. Edges are
partitioned by both endpoints, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sources.scratch import materialize
from stationflow.toolkit.skew import skew_safe_join


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, given zero-based IDs and edges from ``a`` to ``b``."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    a, b, a_hash, b_hash = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    endpoints = np.column_stack(
        [np.concatenate([a_hash, b_hash]), np.concatenate([a, b])]
    )
    nodes_by_hash, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
    leaders = nodes_by_hash[
        label_components(len(nodes_by_hash), *np.split(node_indices.ravel(), 2))
    ]
    yield pa.record_batch(
        [nodes_by_hash[:, 1], leaders[:, 0], leaders[:, 1]], ["node", "lot", "leader"]
    )


def _relabel_nodes(df: DataFrame, column: str, leader_mapping: DataFrame) -> DataFrame:
    lookup = leader_mapping.selectExpr(f"node AS {column}", "leader AS destination")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("destination", column))
        .drop("destination")
    )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` (smallest node) and ``size``."""
    leaders = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .withColumn("leader", F.col("node"))
    )
    iteration = 0
    while n_edges := edges.count():
        hashed_edges = edges.selectExpr(
            "a",
            "b",
            f"xxhash64({iteration}, a) AS a_lot",
            f"xxhash64({iteration}, b) AS b_lot",
        )
        leader_mapping = materialize(
            hashed_edges.repartition(ceil(n_edges / edges_per_task), "a", "b")
            .mapInArrow(
                _find_partition_leaders, "node BIGINT, lot BIGINT, leader BIGINT"
            )
            .groupBy("node")
            .agg(F.expr("min(struct(lot, leader)).leader AS leader"))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leader_mapping), "b", leader_mapping
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        leaders = (
            materialize(_relabel_nodes(leaders, "leader", leader_mapping))
            if iteration
            else leader_mapping
        )
        iteration += 1
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(leaders, components, ["leader"]).drop("leader")
