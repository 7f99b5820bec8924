"""Compute connected components in a few passes by solving bounded blocks of edges locally in each task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.skew import salted_join
from faultline.llm.words import mix64
from faultline.llm.workspace import store

EDGES_PER_BLOCK = 500_000


def label_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK, depth: int = 0
) -> DataFrame:
    """Return each ``node`` of the materialised edges (``a``, ``b``) with its component's representative as ``label``.

    Edges are hash-partitioned into blocks, so high-degree nodes do not cause skew. Within a block, each node takes
    the member of its local component with the lowest random priority as its leader. Nodes are then contracted into
    their leaders, and the remaining edges between leaders are repartitioned with new priorities. The graph shrinks
    by a constant factor on each pass, regardless of its structure.
    """
    n_blocks = max(1, math.ceil(edges.count() / links_per_block))

    def contract_block(block: pa.Table) -> pa.Table:
        return _contract_by_random_priority(
            block["a"].to_numpy(), block["b"].to_numpy(), depth
        )

    blocks = edges.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(n_blocks)))
    local_labels = blocks.applyInArrow(
        contract_block, "node bigint, label bigint, lot bigint"
    )
    if n_blocks == 1:
        return store(local_labels.drop("lot"))

    leaders = store(
        local_labels.groupBy("node").agg(F.min_by("label", "lot").alias("leader"))
    )
    degrees = {endpoint: edges.groupBy(endpoint).count() for endpoint in ("a", "b")}
    for endpoint, key_counts in degrees.items():
        edges = salted_join(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            endpoint,
            ["a", "b"],
            key_counts,
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    cross_edges = (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    leader_labels = label_components(
        store(cross_edges), links_per_block, depth + 1
    ).withColumnRenamed("node", "leader")
    labelled = salted_join(leaders, leader_labels, "leader", ["node"], how="left")
    return store(labelled.select("node", F.coalesce("label", "leader").alias("label")))


def _contract_by_random_priority(a: np.ndarray, b: np.ndarray, seed: int) -> pa.Table:
    endpoints = np.concatenate([a, b])
    priorities, first_seen, ranks = np.unique(
        mix64(mix64(endpoints) + seed), return_index=True, return_inverse=True
    )
    nodes, parent, (left, right) = (
        endpoints[first_seen],
        np.arange(len(priorities)),
        ranks.reshape(2, -1),
    )
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.table({"node": nodes, "label": nodes[parent], "lot": priorities[parent]})
