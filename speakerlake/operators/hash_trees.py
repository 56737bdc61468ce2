"""Fingerprint a set of files as the root of a Merkle tree over hash buckets of their keys.

Keys are bucketed by hash prefix, so the tree's shape depends only on the set of files, not on row
order or partitioning. A node's digest is the SHA-256 of its children, sorted by name, so two
different sets with the same root would imply a SHA-256 collision. Changing a file changes only
its ancestor nodes, which allows two versions to be diffed top-down.

Each node above the buckets has at most 256 children, and there are 2^24 buckets: a version with a
billion files has about 60 per bucket. Even a single version is hashed in 2^16 independent groups.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Depth of the buckets; the root has depth 0. Each level consumes two hex digits of the key hash.
TREE_DEPTH = 3

_DIGIT_COLUMNS = [f"_digits_{n}" for n in range(TREE_DEPTH)]
# One shuffle builds the subtrees from this depth down, and a second one merges their roots.
_SHARED_DEPTH = 2


def fingerprint(manifest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_files`, `total_bytes` and `fingerprint` for each group of manifest entries."""
    *_, roots = build_tree_levels(manifest, by)
    return roots.select(
        *by, "n_files", "total_bytes", F.col("digest").alias("fingerprint")
    )


def compute_fingerprint(entries: Collection[tuple[str, int, str]]) -> str:
    """Compute the `fingerprint` of a small in-memory set of `(logical_key, size, sha256)`."""
    nodes = {_sha256(key): _sha256(f"{size}:{digest}") for key, size, digest in entries}
    for depth in range(TREE_DEPTH, -1, -1):
        children_by_prefix = defaultdict(str, {} if depth else {"": ""})
        for prefix, digest in sorted(nodes.items()):
            name = prefix if depth == TREE_DEPTH else prefix[-2:]
            children_by_prefix[prefix[: 2 * depth]] += name + digest
        nodes = {
            prefix: _sha256(f"{depth}{children}")
            for prefix, children in children_by_prefix.items()
        }
    return nodes[""]


def build_tree_levels(
    manifest: DataFrame,
    by: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield the nodes of each group's tree, one DataFrame per level from the buckets to the root.

    Each node has a `depth`, a `digest`, and `children` with a `name` and `digest` each. A bucket's
    children are its files, which also include `extra_cols`. `materialize` can persist each level.
    """
    key_hash = F.sha2("logical_key", 256)
    bucket_cols = {
        column: F.substring(key_hash, 2 * i + 1, 2)
        for i, column in enumerate(_DIGIT_COLUMNS)
    }
    partitioned_df = manifest.withColumns(bucket_cols).repartition(
        *by, *_DIGIT_COLUMNS[:_SHARED_DEPTH]
    )
    # A file's two hashes are as large as its manifest entry, so compute them after the shuffle.
    level_df = partitioned_df.withColumn("name", key_hash).selectExpr(
        *by,
        *_DIGIT_COLUMNS,
        *("name", "sha2(concat(size, ':', sha256), 256) AS digest", *extra_cols),
        *("1L AS n_files", "size AS total_bytes"),
    )
    name_col = "name"
    for depth in range(TREE_DEPTH, -1, -1):
        if depth == _SHARED_DEPTH - 1:
            level_df = level_df.repartition(*by) if by else level_df.repartition(1)
        child_fields = ", ".join(
            [
                f"{name_col} AS name",
                "digest",
                *(extra_cols if depth == TREE_DEPTH else ()),
            ]
        )
        hash_input = (
            f"concat_ws('', '{depth}', sort_array(collect_list({name_col} || digest)))"
        )
        agg_exprs = [
            f"{depth} AS depth",
            f"sha2({hash_input}, 256) AS digest",
            f"collect_list(struct({child_fields})) AS children",
            *(
                f"coalesce(sum({total}), 0) AS {total}"
                for total in ("n_files", "total_bytes")
            ),
        ]
        level_df = level_df.groupBy(*by, *_DIGIT_COLUMNS[:depth]).agg(
            *map(F.expr, agg_exprs)
        )
        level_df = materialize(level_df) if materialize else level_df
        name_col = _DIGIT_COLUMNS[depth - 1]
        yield level_df


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
