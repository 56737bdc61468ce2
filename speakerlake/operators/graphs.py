"""Connected components and PageRank on edge DataFrames."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.operators.joins import allow_skew_join
from speakerlake.scratch import scratch_table

# Number of iterations between materializing the ranks and checking for convergence.
_STEPS_PER_STAGE = 6

# Approximate number of nodes per block when computing the initial rank estimate.
BLOCK_NODES = 256


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(node, root)` for the edges `(a, b)`; `root` is the component's smallest node.

    Roots themselves have no row. Alternates large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which shortens paths geometrically
    and never increases the number of edges.
    """
    edges = scratch_table(
        _distinct_descending_edges(
            links.selectExpr("greatest(a, b) node", "least(a, b) root")
        )
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        large_star = _with_min_neighbor(symmetric_edges).where("root > node")
        large_star = _distinct_descending_edges(
            large_star.selectExpr("root AS node", "least(node, lowest) AS root")
        )
        small_star = _with_min_neighbor(large_star).selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = scratch_table(_distinct_descending_edges(small_star))
    return edges


def _distinct_descending_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node > root").distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.join(
        allow_skew_join(edges.groupBy("node").agg(F.min("root").alias("lowest"))),
        "node",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 1000,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """`(graph, node, rank)` for the weighted edges `(graph, source, target, weight)`.

    The walk follows an edge with probability `damping` and otherwise jumps to any node of its
    graph, as it always does from a node without edges. A graph's ranks add up to 1. The iteration
    stops once no graph's ranks change by more than `tolerance` in total.
    """
    out_weights = edges.groupBy("graph", "source").agg(F.sum("weight").alias("outflow"))
    transitions = scratch_table(
        edges.join(allow_skew_join(out_weights), ["graph", "source"]).selectExpr(
            "graph",
            "source AS node",
            "target",
            f"{damping}D * weight / outflow AS chance",
        )
    )
    endpoints = transitions.selectExpr(
        "graph", "stack(2, node, chance, target, 0D) AS (node, chance)"
    )
    nodes = endpoints.groupBy("graph", "node").agg(F.expr("1 - sum(chance) AS jumps"))
    nodes = scratch_table(nodes)
    estimate = nodes.join(
        _estimate_block_visits(nodes, transitions, block_nodes),
        ["graph", "node"],
        "left",
    )
    state = _rescale_visits(
        estimate.fillna(1.0, "visits").withColumn("rank", F.lit(0.0))
    )
    for _ in range(0, max_steps, _STEPS_PER_STAGE):
        visits = scratch_table(_walk(state, transitions))
        state = _rescale_visits(state.drop("visits").join(visits, ["graph", "node"]))
        deltas = state.groupBy("graph").agg(F.sum("change").alias("change"))
        if deltas.where(F.col("change") > tolerance).isEmpty():
            return state.select("graph", "node", "rank")
    raise ArithmeticError(f"The ranks did not settle in {max_steps} steps.")


def _estimate_block_visits(
    nodes: DataFrame, transitions: DataFrame, block_nodes: int
) -> DataFrame:
    """Estimate visits from intra-block transitions only, omitting nodes that have none.

    This only initializes the iteration (Kamvar et al., "Exploiting the Block Structure of the Web
    for Computing PageRank", 2003). The fewer blocks a graph has, the closer the estimate.
    """

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        codes, node_ids = pd.factorize(pd.concat([block["target"], block["node"]]))
        coefficients = np.eye(len(node_ids))
        np.subtract.at(
            coefficients, tuple(codes.reshape(2, -1)), block["chance"].to_numpy()
        )
        visits = np.linalg.solve(coefficients, np.ones(len(node_ids)))
        return pd.DataFrame(
            {"graph": block["graph"].iloc[0], "node": node_ids, "visits": visits}
        )

    block_counts = nodes.groupBy("graph").agg(
        F.ceil(F.count("*") / block_nodes).alias("n_blocks")
    )
    intra_block_df = (
        transitions.join(allow_skew_join(block_counts), "graph")
        .withColumn("block", F.expr("pmod(xxhash64(node), n_blocks)"))
        .where("block = pmod(xxhash64(target), n_blocks)")
        .groupBy("graph", "block", "node", "target")
        .agg(F.sum("chance").alias("chance"))
    )
    schema = nodes.selectExpr("graph", "node", "1D AS visits").schema
    return scratch_table(
        intra_block_df.groupBy("graph", "block").applyInPandas(solve_block, schema)
    )


def _walk(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate visits = 1 + inflow. Teleportation is uniform, so ranks are normalized visits."""
    base_visits, visits = (
        state.selectExpr("graph", "node", expr) for expr in ("1D AS visits", "visits")
    )
    for _ in range(_STEPS_PER_STAGE):
        inflow = transitions.join(allow_skew_join(visits), ["graph", "node"])
        contributions = base_visits.union(
            inflow.selectExpr("graph", "target", "visits * chance")
        )
        visits = contributions.groupBy("graph", "node").agg(
            F.sum("visits").alias("visits")
        )
    return visits


def _rescale_visits(state: DataFrame) -> DataFrame:
    """Rescale visits to balance teleport inflow and outflow, removing the slowest error mode."""
    totals = state.groupBy("graph").agg(
        F.expr("count(*) / sum(visits * jumps) AS scale"),
        F.sum("visits").alias("total"),
    )
    return scratch_table(
        state.join(allow_skew_join(totals), "graph").selectExpr(
            "graph",
            "node",
            "jumps",
            "abs(visits / total - rank) AS change",
            "visits / total AS rank",
            "visits * scale AS visits",
        )
    )
