"""Find connected components of matching members within groups without materializing all pairs.

Members are compared inside tasks, in tiles of bounded size, and each task returns only a spanning
forest. Members that are already connected are skipped, so a duplicate cluster of any size costs
about one comparison per member. No match that would change a component is missed.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.llm.tasks import chunk_slices
from speakerlake.operators.graphs import connected_components
from speakerlake.operators.joins import broadcast_if_small, checkpoint_with_metrics
from speakerlake.scratch import scratch_table

# Takes a tile's payloads and returns a function that reports which candidates match a given member.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Approximate limits on a block's payload size and member count.
BLOCK_BYTES = 1 << 20
BLOCK_MEMBERS = 512
LINKS_PER_TASK = 1 << 20

_LINKS_PER_BATCH = 1 << 16


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    block_members: int = BLOCK_MEMBERS,
    candidate_lists_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Cluster `members` `(group, node, payload)` and return `(node, root)` for each non-root node.

    A group that fits in one block is resolved in a single tile. A larger group is hash-partitioned
    into blocks twice with different salts, which connects most of each cluster. Members still
    outside the group's largest component are then compared with all others, one pair of blocks at
    a time.

    `candidate_lists_fn` optionally prunes that last step. It takes the `(node, payload)` rows
    involved and returns candidate lists as `(group, node)`, such that any two matching members
    share a list. This reduces the cost from quadratic to linear for a group that forms one long
    chain, or whose members are similar but do not match.
    """
    load_sql = f"greatest(length(payload) / {BLOCK_BYTES}, 1 / {block_members})"
    members = scratch_table(members.withColumn("load", F.expr(f"least({load_sql}, 1)")))
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    large_groups, metrics = checkpoint_with_metrics(group_sizes.where("n_blocks > 1"))
    large_groups = large_groups.hint("broadcast" if metrics["small"] else "merge")

    salted = members.join(large_groups, "group", "left").selectExpr(
        "*", "explode(if(n_blocks IS NULL, array(0), array(0, 1))) AS deal"
    )
    block_sql = "pmod(xxhash64(node, group, deal), coalesce(n_blocks, 1))"
    tiles = salted.selectExpr(
        f"xxhash64(group, deal, {block_sql}) AS tile", "node AS root", "payload"
    )
    components = components_of(_compare(tiles, matcher))
    if not metrics["n_rows"]:
        return components

    labeled = (
        members.join(large_groups, "group", "left_semi")
        .join(broadcast_if_small(components), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    unresolved_groups, metrics = checkpoint_with_metrics(
        _find_multi_component_groups(labeled)
    )
    if metrics["n_rows"] and candidate_lists_fn:
        labeled = labeled.join(unresolved_groups, "group", "left_semi")
        candidate_lists = candidate_lists_fn(
            labeled.select("node", "payload").distinct()
        )
        labeled = labeled.join(candidate_lists.toDF("list", "node"), "node")
        labeled = labeled.withColumn("group", F.xxhash64("group", "list"))
        unresolved_groups, metrics = checkpoint_with_metrics(
            _find_multi_component_groups(labeled)
        )
    if not metrics["n_rows"]:
        return components
    unresolved_groups = unresolved_groups.hint(
        "broadcast" if metrics["small"] else "merge"
    )
    new_links = _compare(
        _build_remaining_tiles(labeled.join(unresolved_groups, "group")), matcher
    )
    return components_of(new_links.union(components))


def components_of(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Compute the connected components of links `(a, b)`, after star contraction in each task."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    links = scratch_table(links)
    n_tasks = max(1, math.ceil(links.count() / links_per_task))
    return connected_components(
        links.coalesce(n_tasks).mapInArrow(contract_partition, links.schema)
    )


def find_spanning_links(
    roots: np.ndarray, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile, traversing each component and skipping visited members."""
    unvisited = np.arange(len(roots))
    while len(unvisited) > 1:
        start_root = int(roots[unvisited[0]])
        is_reached = roots[unvisited] == start_root
        frontier = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            matched_roots = roots[unvisited[match_fn(frontier.pop(), unvisited)]]
            if len(matched_roots):
                yield from ((start_root, root) for root in set(matched_roots.tolist()))
                is_reached = np.isin(roots[unvisited], matched_roots, kind="sort")
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]


def _find_multi_component_groups(labeled_members: DataFrame) -> DataFrame:
    """Return groups with several components, with block counts for the largest and for the rest."""
    component_loads = labeled_members.groupBy("group", "root").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        F.max(F.struct("load", "root")).alias("largest"),
        F.sum("load").alias("load"),
        F.count("*").alias("n_parts"),
    )
    return group_stats.where("n_parts > 1").selectExpr(
        "group",
        "largest.root AS main",
        "ceil(largest.load) AS n_main",
        "ceil(load - largest.load) AS n_rest",
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside the largest component with every other block.

    The largest component's blocks are numbered last.
    """
    block_pairs = members.selectExpr(
        "*",
        "if(root = main, n_rest, 0) + pmod(xxhash64(node), if(root = main, n_main, n_rest)) block",
        "explode(sequence(0, if(root = main, n_rest, n_rest + n_main) - 1)) AS partner",
    )
    tile_sql = "xxhash64(group, least(block, partner), greatest(block, partner))"
    return block_pairs.where("block != partner").selectExpr(
        f"{tile_sql} AS tile", "root", "payload"
    )


def _compare(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Compare `(tile, root, payload)` rows within each tile and return root links `(a, b)`."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["payload"])
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        links: list[tuple[int, int]] = []
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, roots, payloads = zip(*tile_rows)
            if len(set(roots)) > 1:
                links += find_spanning_links(np.array(roots), matcher(list(payloads)))
            if len(links) >= _LINKS_PER_BATCH:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(compare_partition, "a bigint, b bigint")


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(links, np.int64).reshape(-1, 2).T.copy()
    return pa.record_batch({"a": a, "b": b})


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Link each node to its component's minimum node, using union-find with path compression."""
    nodes, endpoints = np.unique(np.append(links["a"], links["b"]), return_inverse=True)
    (a, b), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"a": nodes, "b": nodes[root]})
