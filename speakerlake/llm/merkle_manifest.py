"""A Merkle manifest of a dataset: a single root digest and an inclusion proof for any row.

Each row is a leaf. The leaves of a group, such as a language, form a tree ordered by id, and the
groups' subroots form a top-level tree. A node's digest is the SHA-256 of its children's
concatenated hex digests. A manifest is a folder of four Parquet tables:

- `nodes`: the children of each digest, deduplicated and partitioned by level;
- `leaves`: each row's id, leaf digest, tree and rank within that tree;
- `trees`: each group's tree number, subroot and height;
- `root`: the root digest and the layout used to build it.

Proofs are built top-down. At each level, one digit of the leaf's rank selects a child and its
siblings are collected; the path is then reversed. Requests for nearby leaves are batched in one row
until their digits diverge, so the upper levels are read once per block. The proof steps above a
branch (a small subtree) are stored once per branch and joined back to its leaves at the end.
"""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.sql import let
from speakerlake.operators.joins import broadcast_if_small, allow_skew_join
from speakerlake.operators.ranking import with_row_number
from speakerlake.scratch import scratch_table
from speakerlake.session import run_concurrently
from speakerlake.sources.files import require_empty_folder, not_a_glob

# Maximum number of digests or requests per row, unless the fan-out is larger.
BLOCK_LEAVES = 1024

# Maximum number of leaves per branch, unless the fan-out is larger.
_BRANCH_LEAVES = 16

# Materialize the traversal after this many joins.
_LEVELS_PER_STAGE = 8
_NODE_SCHEMA = "digest string, children array<string>, level int"
_EMPTY_PROOF_PATH_SQL = "cast(array() AS array<struct<before: binary, after: binary>>)"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the `columns` hashed into each leaf, the key columns and the fan-out."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    fan_out: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A node needs room for two children or more.")

    def leaf(self) -> Column:
        """Return a row's digest, encoding each value as `<byte length>:<bytes>`, or `-` if null."""
        string_cols = (F.col(f"`{name}`").cast("string") for name in self.columns)
        length_prefixed = (
            F.concat(F.octet_length(col), F.lit(":"), col) for col in string_cols
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
        )

    def block_levels(self, block_leaves: int) -> int:
        return max(n for n in range(1, 64) if n == 1 or self.fan_out**n <= block_leaves)


def write_manifest(
    df: DataFrame,
    folder: str,
    layout: MerkleLayout = MerkleLayout(),
    block_leaves: int = BLOCK_LEAVES,
) -> "Manifest":
    """Write the manifest of `df` to a new folder. Only digests are shuffled, never the text.

    Null groups sort first, as do null ids within a group. Rows with equal ids are ordered by leaf
    digest, and each duplicate row gets its own leaf. Null and empty values hash differently, text
    is never truncated, and columns outside the layout are ignored. An empty table has a null root.
    """
    spark, folder = df.sparkSession, require_empty_folder(df.sparkSession, folder)
    # Wrapping the group in a struct makes the join key non-null and preserves its sort order.
    group_key = F.struct(F.col(f"`{layout.group_column}`").alias("name")).alias("group")
    id_col = F.col(f"`{layout.id_column}`").alias("id")
    hashed = scratch_table(df.select(group_key, id_col, layout.leaf().alias("leaf")))

    group_sizes = (
        hashed.groupBy("group")
        .agg(F.count("*").alias("n_leaves"))
        .withColumn("all", F.lit(0))
    )
    numbered_groups, ranked_leaves = run_concurrently(
        spark,
        lambda: with_row_number(scratch_table(group_sizes), ["all"], ["group"], "tree"),
        lambda: with_row_number(hashed, ["group"], ["id", "leaf"], "rank"),
    )
    groups = broadcast_if_small(
        numbered_groups.selectExpr(
            "group",
            "tree - 1 AS tree",
            "n_leaves",
            _tree_height_sql("n_leaves", layout),
        )
    )
    indexed_leaves = ranked_leaves.join(groups, "group")
    indexed_leaves.selectExpr("id", "leaf", "tree", "rank - 1 AS rank").write.parquet(
        f"{folder}/leaves"
    )
    leaves = spark.read.parquet(not_a_glob(f"{folder}/leaves")).join(groups, "tree")

    heights = groups.selectExpr(
        "coalesce(max(height), 0)", _tree_height_sql("count(*)", layout)
    )
    max_group_height, top_height = heights.first()
    group_leaves = leaves.selectExpr("tree", "height", "rank", "leaf AS digest")
    group_nodes, subroots = _build(group_leaves, max_group_height, layout, block_leaves)
    top_leaves = subroots.selectExpr(
        "0L AS tree", f"{top_height} AS height", "tree AS rank", "digest"
    )
    top_nodes, roots = _build(top_leaves, top_height, layout, block_leaves)

    nodes = (
        group_nodes.union(top_nodes).distinct().sortWithinPartitions("level", "digest")
    )
    trees = subroots.join(groups, "tree").selectExpr(
        "tree", "group.name AS group", "n_leaves", "height", "digest AS subroot"
    )
    run_concurrently(
        spark,
        lambda: nodes.write.partitionBy("level").parquet(
            f"{folder}/nodes", compression="zstd"
        ),
        lambda: trees.write.parquet(f"{folder}/trees"),
    )
    metadata = asdict(layout) | {
        "columns": [*layout.columns],
        "height": top_height,
        "tallest": max_group_height,
    }
    root_df = roots.agg(
        F.min("digest").alias("root"), *(F.lit(v).alias(k) for k, v in metadata.items())
    )
    root_df.write.parquet(f"{folder}/root")
    return Manifest(spark, folder, block_leaves)


class Manifest:
    """A stored manifest, used to generate inclusion proofs and verify rows."""

    def __init__(
        self, spark: SparkSession, folder: str, block_leaves: int = BLOCK_LEAVES
    ):
        folder = not_a_glob(folder)
        self._head = metadata = spark.read.parquet(f"{folder}/root").first()
        self.root: str | None = metadata.root
        self.layout = MerkleLayout(
            tuple(metadata.columns),
            metadata.id_column,
            metadata.group_column,
            metadata.fan_out,
        )
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        self.trees = spark.read.parquet(f"{folder}/trees")
        self.nodes = spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes")
        self._block = self.layout.fan_out ** self.layout.block_levels(block_leaves)
        self._branch_levels = self.layout.block_levels(
            min(block_leaves, _BRANCH_LEAVES)
        )

    def prove(self, requests: DataFrame, with_claims: bool = False) -> DataFrame:
        """Return `(tree, rank, leaf, subroot, proof)` for each distinct requested `(tree, rank)`.

        Requests refer to rows of `leaves`. A proof has one step per level from the leaf up to the
        root, holding the sibling digests `before` and `after` the node on the path.

        If `with_claims` is set, requests must also have an `id` and a `claimed` leaf digest. Each
        request then gets its own row, which includes that `id` and the `folded_root` recomputed
        from the claimed digest and the proof.
        """
        requested_trees = self.trees.join(
            requests.select("tree").distinct(), "tree", "left_semi"
        )
        top_requests = requested_trees.select(
            F.lit(0).alias("tree"),
            F.lit(self._head.height).alias("height"),
            F.lit(self.root).cast("string").alias("digest"),
            F.col("tree").alias("rank"),
        )
        top_paths = self._descend(self._walkers(top_requests), self._head.height)
        top_paths = top_paths.selectExpr(
            "explode(ranks) AS tree", "digest AS subroot", "path AS upper"
        )
        top_paths = broadcast_if_small(
            top_paths.join(self.trees.select("tree", "height"), "tree")
        )

        leaf_requests = requests.select("tree", "rank").join(top_paths, "tree")
        cursors = self._walkers(leaf_requests.withColumnRenamed("subroot", "digest"))
        branch_level = min(self._branch_levels, self._head.tallest)
        branch_width = self.layout.fan_out**branch_level
        branches = scratch_table(
            self._descend(cursors, self._head.tallest, branch_level)
        )
        branch_proofs = branches.join(top_paths, "tree").selectExpr(
            "tree",
            f"ranks[0] div {branch_width} AS branch",
            "digest AS branch_digest",
            "subroot",
            "reverse(path) || reverse(upper) AS above",
        )
        branch_proofs = branch_proofs.withColumn(
            "branch_root", fold("branch_digest", "above")
        )

        leaves = self._descend(
            branches.withColumn("path", F.expr(_EMPTY_PROOF_PATH_SQL)), branch_level
        ).selectExpr(
            "tree", "explode(ranks) AS rank", "digest AS leaf", "reverse(path) AS below"
        )
        if with_claims:
            claims = requests.select("tree", "rank", "id", "claimed")
            leaves = leaves.join(claims.hint("shuffle_hash"), ["tree", "rank"])
        proofs = (
            leaves.withColumn("branch", F.expr(f"rank div {branch_width}"))
            .join(branch_proofs.hint("shuffle_hash"), ["tree", "branch"])
            .withColumn("proof", F.concat("below", "above"))
        )
        output_cols = ["tree", "rank", "leaf", "subroot", "proof"]
        if not with_claims:
            return proofs.select(output_cols)
        # Claims that hash up to their branch's digest can reuse the root computed for that branch.
        matches_branch = fold("claimed", "below") == F.col("branch_digest")
        folded_root = F.when(matches_branch, F.col("branch_root")).otherwise(
            fold("claimed", "proof")
        )
        return proofs.select(
            *output_cols, "id", F.explode(F.array(folded_root)).alias("folded_root")
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify each row of `df` against the root, using the proof of the leaf with the same id.

        Returns the id, the stored `leaf`, `subroot`, `root`, `proof`, the `folded_root` recomputed
        from the row's current values, and `verified`, which is true if the two roots match. If
        several leaves share the id, the one matching the row's digest is used, falling back to the
        first. A row with an unknown id gets nulls and is not verified.
        """
        id_column = self.layout.id_column
        claims = df.select(
            F.col(f"`{id_column}`").alias("id"), self.layout.leaf().alias("claimed")
        )
        first_position = F.min(F.struct("tree", "rank"))
        by_leaf = self.leaves.groupBy(F.col("leaf").alias("claimed")).agg(
            first_position.alias("own")
        )
        by_id = self.leaves.groupBy(F.col("id").alias("listed")).agg(
            first_position.alias("first")
        )
        requests = scratch_table(
            claims.join(allow_skew_join(by_leaf), "claimed", "left")
            .join(allow_skew_join(by_id), F.expr("id <=> listed"), "left")
            .selectExpr("id", "claimed", "inline(array(coalesce(own, first)))")
        )
        matched = requests.where("tree IS NOT NULL")
        unmatched = requests.where("tree IS NULL")
        proofs = self.prove(matched, with_claims=True)
        root = F.lit(self.root).cast("string").alias("root")
        return (
            proofs.unionByName(unmatched, allowMissingColumns=True)
            .select(
                F.col("id").alias(id_column),
                "leaf",
                "subroot",
                root,
                "proof",
                "folded_root",
            )
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
        )

    def _walkers(self, requests: DataFrame) -> DataFrame:
        """Batch `(tree, height, digest, rank)` requests into one traversal cursor per block.

        Each cursor holds the block's requested `ranks` and an empty `path`.
        """
        # Aggregate `digest` instead of grouping by it: as a grouping key, the literal root would be
        # constant-folded into the join condition and cause a cross join.
        return requests.groupBy(
            "tree", "height", F.expr(f"rank div {self._block}")
        ).agg(
            F.min("digest").alias("digest"),
            F.collect_set("rank").alias("ranks"),
            F.expr(_EMPTY_PROOF_PATH_SQL).alias("path"),
        )

    def _descend(
        self, cursors: DataFrame, start_level: int, end_level: int = 0
    ) -> DataFrame:
        """Traverse down to `end_level`, returning each `digest` with its `ranks` and `path`."""
        fan_out = self.layout.fan_out
        proof_step = f"""struct(unhex(array_join(slice(children, 1, digit), '')) AS before,
            unhex(array_join(slice(children, digit + 2, {fan_out}), '')) AS after)"""
        for level in range(start_level, end_level, -1):
            # For a tree shorter than this level, every digit is 0 and the cursor is unchanged.
            digit = f"int(rank div {fan_out ** (level - 1)}L % {fan_out})"
            skip_level = f"height < {level}"
            digits = f"array_distinct(transform(ranks, rank -> {digit}))"
            cursors = (
                cursors.join(self.nodes.where(f"level = {level}"), "digest", "left")
                .selectExpr("*", f"explode({digits}) AS digit")
                .selectExpr(
                    "tree",
                    "height",
                    f"if({skip_level}, digest, get(children, digit)) AS digest",
                    f"filter(ranks, rank -> {digit} = digit) AS ranks",
                    f"if({skip_level}, path, array_append(path, {proof_step})) AS path",
                )
            )
            if level % _LEVELS_PER_STAGE == 0:
                cursors = scratch_table(cursors)
        return cursors.select("tree", "height", "digest", "ranks", "path")


def fold(leaf_col: str, proof_col: str) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""
    parent_digest = (
        "sha2(lower(hex(step.before)) || own || lower(hex(step.after)), 256)"
    )
    return F.expr(f"aggregate({proof_col}, {leaf_col}, (own, step) -> {parent_digest})")


def proof_digest(proof_col: str) -> Column:
    """Return the SHA-256 of a proof's hex digests, concatenated bottom-up and left to right."""
    siblings = f"transform({proof_col}, step -> lower(hex(step.before || step.after)))"
    return F.expr(f"sha2(array_join({siblings}, ''), 256)")


def _tree_height_sql(n_leaves: str, layout: MerkleLayout) -> str:
    """Return SQL for the height of a tree with `n_leaves` leaves, using integer arithmetic."""
    powers = ", ".join(f"{p}L" for n in range(63) if (p := layout.fan_out**n) < 1 << 63)
    return f"size(filter(array({powers}), room -> room < {n_leaves})) AS height"


def _build(
    leaves: DataFrame, max_height: int, layout: MerkleLayout, block_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees from `(tree, height, rank, digest)`; return the nodes and `(tree, digest)` roots.

    One shuffle collects each block into a single row, where all of the block's levels are hashed.
    """
    fan_out = layout.fan_out
    n_levels = layout.block_levels(block_leaves)
    parent_layer = let(
        f"""transform(sequence(1, size(layer), {fan_out}),
            at -> sha2(array_join(slice(layer, at, {fan_out}), ''), 256))""",
        layer="element_at(layers, -1)",
    )
    nodes, roots = [], []
    for base_level in range(0, max(max_height, 1), n_levels):
        blocks = leaves.groupBy(
            "tree", "height", F.expr(f"rank div {fan_out**n_levels} AS block")
        ).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias(
                "digests"
            )
        )
        layers = f"""aggregate(array_repeat(0, least(height - {base_level}, {n_levels})), array(digests),
            (layers, unused) -> array_append(layers, {parent_layer})) AS layers"""
        blocks = scratch_table(
            blocks.selectExpr("tree", "height", "block AS rank", layers)
        )
        node_structs = f"""transform(slice(layers, 2, {n_levels}), (layer, n) -> transform(layer,
            (digest, at) -> named_struct('digest', digest,
                'children', slice(layers[n], at * {fan_out} + 1, {fan_out}), 'level', {base_level} + n + 1)))"""
        nodes.append(blocks.selectExpr(f"inline(flatten({node_structs}))"))
        leaves = blocks.selectExpr(
            "tree", "height", "rank", "element_at(layers, -1)[0] AS digest"
        )
        roots.append(
            leaves.where(f"height <= {base_level + n_levels}").select("tree", "digest")
        )
        leaves = leaves.where(f"height > {base_level + n_levels}")
    return reduce(DataFrame.union, nodes), reduce(DataFrame.union, roots)
