"""Diff versions using their stored hash trees, reading only the buckets that differ."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.operators.hash_trees import TREE_DEPTH, build_tree_levels
from speakerlake.operators.joins import Demand, allow_skew_join
from speakerlake.operators.versions import classify_file_changes
from speakerlake.scratch import scratch_table
from speakerlake.session import single_row_df
from speakerlake.sources.store import PackageSource
from speakerlake.sources.tables import BatchTable

_VERSION_PAIR_KEY = ["previous_hash", "top_hash"]
_NODES_SCHEMA = """depth int, digest string, children array<struct<
    name string, digest string, logical_key string, size bigint, sha256 string>>"""
# zstd halves the size of hex strings, which Spark's default codec does not shrink at all.
_COMPRESSION_OPTIONS = {"compression": "zstd"}
# Small pages and row groups let a lookup of a few digests skip most of a sorted file.
_POINT_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    "parquet.block.size": str(8 << 20),
    "parquet.bloom.filter.enabled#digest": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class VersionTrees:
    """Storage for `operators.hash_trees`: `roots` keyed by version and `nodes` keyed by digest.

    Nodes are deduplicated across versions, so each version adds only the nodes it changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.roots = BatchTable(
            spark, f"{folder}/roots", "top_hash string, digest string"
        )
        self.nodes = BatchTable(
            spark,
            f"{folder}/nodes",
            _NODES_SCHEMA,
            _POINT_LOOKUP_OPTIONS | _COMPRESSION_OPTIONS,
        )

    def add(self, manifests: DataFrame) -> None:
        """Store a tree for each version in `manifests` that lacks one, writing the roots last."""
        entry_columns = ["logical_key", "size", "sha256"]
        new_entries = manifests.select("top_hash", *entry_columns).join(
            self.roots.read(), "top_hash", "left_anti"
        )
        materialize = partial(scratch_table, options=_COMPRESSION_OPTIONS)
        *lower_levels, roots = build_tree_levels(
            new_entries, ["top_hash"], entry_columns, materialize
        )
        node_schema = self.nodes.read([]).drop("batch").schema
        nodes = reduce(
            DataFrame.union, (level.to(node_schema) for level in [*lower_levels, roots])
        )
        new_nodes = nodes.dropDuplicates(["digest"]).join(
            self.nodes.read(), "digest", "left_anti"
        )
        self.nodes.append(new_nodes.orderBy("depth", "digest"))
        self.roots.append(roots.select("top_hash", "digest"))

    def diff(self, transitions: DataFrame) -> DataFrame:
        """Join `transitions` to the files that differ between `previous_hash` and `top_hash`.

        The columns match `versions.diff_versions`. A version without a tree is treated as empty.
        Both trees are traversed level by level, descending only where their digests differ.
        Version pairs use a surrogate key during traversal, as two hashes would dominate row size.
        """
        distinct_pairs = transitions.select(*_VERSION_PAIR_KEY).distinct()
        pairs = scratch_table(
            distinct_pairs.withColumn("_pair", F.monotonically_increasing_id())
        )
        unpivot_versions = (
            "stack(2, top_hash, true, previous_hash, false) AS (version, is_new)"
        )
        frontier = pairs.selectExpr("_pair", "'' AS address", unpivot_versions)
        roots = self.roots.read().selectExpr("top_hash AS version", "digest")
        frontier = frontier.join(roots, "version").drop("version")
        for depth in range(TREE_DEPTH):
            address_expr = "address || child.name AS address"
            paired = self._paired_children(
                frontier, depth, address_expr, "unhex(child.digest)"
            )
            unpivot_digests = "stack(2, lower(hex(new)), true, lower(hex(old)), false) AS (digest, is_new)"
            changed = paired.where("old IS DISTINCT FROM new")
            frontier = changed.selectExpr("_pair", "address", unpivot_digests).dropna(
                subset="digest"
            )
        key_expr = "child.logical_key AS logical_key"
        entry_expr = "struct(child.size, child.sha256)"
        files = self._paired_children(frontier, TREE_DEPTH, key_expr, entry_expr)
        changes = allow_skew_join(classify_file_changes(files, "_pair", "logical_key"))
        return (
            transitions.join(pairs, _VERSION_PAIR_KEY)
            .join(changes, "_pair")
            .drop("_pair")
        )

    def diff_stored(
        self, store: PackageSource, package: str, old_hash: str, new_hash: str
    ) -> DataFrame:
        """Diff two versions of a package, building any missing trees first."""
        for top_hash in {
            store.resolve(package, old_hash),
            store.resolve(package, new_hash),
        }:
            matches_version = F.col("top_hash") == top_hash
            if self.roots.read().where(matches_version).isEmpty():
                self.add(store.entries.where(matches_version))
        return self.diff(
            single_row_df(self.roots.spark, previous_hash=old_hash, top_hash=new_hash)
        )

    def _paired_children(
        self, frontier: DataFrame, depth: int, key_expr: str, value_expr: str
    ) -> DataFrame:
        """Look up the nodes in `frontier` and pair their children as `old` and `new`.

        `key_expr` and `value_expr` are SQL expressions over `child` that select the pairing key
        and the value to return.
        """
        lookup = Demand(frontier, "digest")
        nodes = (
            self.nodes.read()
            .where(F.col("depth") == depth)
            .select("digest", "children")
        )
        return (
            lookup.join(lookup.pruned(nodes))
            .selectExpr("_pair", "address", "is_new", "explode(children) AS child")
            .withColumn("kept", F.expr(value_expr))
            .groupBy("_pair", F.expr(key_expr))
            .agg(
                F.expr("first(kept) FILTER (WHERE NOT is_new) AS old"),
                F.expr("first(kept) FILTER (WHERE is_new) AS new"),
            )
        )
