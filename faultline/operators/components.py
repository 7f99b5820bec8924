"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.joins import look_up
from faultline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges (``a``, ``b``) with its ``component`` (smallest node) and its ``size``.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. The hash
    is reseeded each time, so the graph shrinks by a constant factor regardless of its structure, and even a long
    chain converges in a logarithmic number of iterations. Self-loops are ignored.
    """
    edges = materialize(_normalise_edges(edges))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = leaders.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        leaders = look_up(mapping, final_leaders, ["leader"], "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return look_up(leaders, components, ["leader"]).select("node", "component", "size")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64(F.lit(seed), "a")
    hash_b = F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _normalise_edges(edges)
