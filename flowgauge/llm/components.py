"""Connected components of a similarity graph, by iterative contraction.

In each iteration, tasks reduce their local edges to star graphs, every node merges into its adjacent
centre with the lowest rank, and the edges are relabelled accordingly. Ranks are rehashed each time,
so even a long chain takes only a logarithmic number of iterations. A node's edges are never collected
in one place: they are combined before each shuffle. Every iteration is checkpointed to shared storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, min_by

from flowgauge.llm.arrays import flatten_lists
from flowgauge.operators.joins import skew_aware_join
from flowgauge.session import materialize, ship_package

EDGES_PER_TASK = 1_000_000
BROADCAST_BYTES = 4 << 20


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` over the given edges."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    return root


def _hash_ranks(nodes: np.ndarray, turn: int) -> np.ndarray:
    """Hash nodes to distinct pseudo-random ranks, using the constants of the SplitMix64 generator."""
    mixed = nodes.view(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def _build_star_edges(edges: np.ndarray, turn: int) -> pa.RecordBatch:
    ranks, first_indices, endpoints = np.unique(
        _hash_ranks(edges.ravel(), turn), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    centres = find_min_reachable_nodes(len(nodes), *endpoints.reshape(2, -1))
    is_leaf = centres != np.arange(len(nodes))
    return pa.record_batch(
        {
            "node": nodes[is_leaf],
            "centre": nodes[centres[is_leaf]],
            "rank": ranks[centres[is_leaf]],
        }
    )


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], turn: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        neighbours, degrees = flatten_lists(batch["neighbours"])
        edge_buffer.append(
            np.stack([np.repeat(batch["node"].to_numpy(), degrees), neighbours])
        )
        num_edges += len(neighbours)
        if num_edges >= EDGES_PER_TASK:
            yield _build_star_edges(np.hstack(edge_buffer), turn)
            edge_buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(edge_buffer), turn)


def _relabel_nodes(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    joined_df = df.join(merges_df.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        *df.columns
    )


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Convert ``(node, neighbours)`` rows of longs to one ``(node, component)`` row per non-isolated node.

    A component's id is an arbitrary one of its nodes. Edges may be listed in one direction or
    both, and may be duplicated.
    """
    ship_package(edges_df.sparkSession)
    merge_history = []
    for turn in count():
        stars_df = materialize(
            edges_df.mapInArrow(
                partial(_reduce_to_stars, turn=turn),
                "node LONG, centre LONG, rank LONG",
            )
        )
        if not (num_partitions := math.ceil(stars_df.count() / links_per_task)):
            break
        stars_df = stars_df.coalesce(num_partitions)
        merges_df = materialize(
            stars_df.groupBy("node")
            .agg(min_by("centre", "rank").alias("component"))
            .coalesce(num_partitions)
        )
        merge_history.append(merges_df)
        remaining_df = _relabel_nodes(
            _relabel_nodes(stars_df.drop("rank"), "node", merges_df),
            "centre",
            merges_df,
        ).filter("node != centre")
        edges_df = (
            remaining_df.distinct()
            .coalesce(num_partitions)
            .select("node", array("centre").alias("neighbours"))
        )

    labels_df = (
        merge_history.pop()
        if merge_history
        else stars_df.select("node", col("centre").alias("component"))
    )
    for merges_df in reversed(merge_history):
        # A merged node's id may still be the label of other nodes that merged into it.
        labels_df = materialize(
            _relabel_nodes(merges_df, "component", labels_df).union(
                labels_df.join(merges_df, "node", "left_anti")
            )
        )
    return labels_df.select(
        explode(array("node", "component")).alias("node"), "component"
    ).distinct()


def with_component_minimum(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    value_col: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``minimum``, the smallest ``value_col`` in each node's component.

    ``nodes_df`` must be materialized and have one row per ``node``.
    """
    components_df = materialize(
        connected_components(edges_df, links_per_task).join(
            nodes_df.select("node", value_col), "node"
        )
    )
    component_min_df = components_df.groupBy("component").agg(
        F.min(value_col).alias("minimum")
    )
    node_min_df = skew_aware_join(
        components_df, component_min_df, ["component"], broadcast_bytes=BROADCAST_BYTES
    ).select("node", "minimum")
    return nodes_df.join(node_min_df, "node", "left").withColumn(
        "minimum", coalesce("minimum", value_col)
    )
