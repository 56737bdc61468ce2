"""Exact Jaccard similarity join on word shingles, using prefix filters under multiple orderings.

Under any global ordering of shingles, two sufficiently similar sets share a shingle in their
prefixes (the first few elements of each). Dissimilar sets may do so under one ordering but rarely
under several, so only pairs that pass every filter are verified (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013). The cheapest ordering is applied first:

1. By hash, which needs no statistics. Prunes documents whose prefix barely overlaps any other.
2. By ascending frequency in the remaining documents. Produces the posting lists of candidates.
3. By additional hashes, applied to each pair within the blocks where candidates are compared.

Remaining pairs are verified on the actual words, so there are no false positives or negatives.
"""

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from speakerlake.llm import shingle_sets, spans
from speakerlake.llm.linking import BLOCK_MEMBERS, components_of, link_within_groups
from speakerlake.llm.shingle_sets import JaccardThreshold, hash_shingle_sets
from speakerlake.llm.tasks import convert, sanitize_text
from speakerlake.operators.joins import broadcast_if_small, keep_listed
from speakerlake.scratch import scratch_table

NUM_HASH_ORDERINGS = 3

# Extend the first prefix by 1/N of the set size; the required overlap grows accordingly.
_PREFIX_EXTENSION_DIVISOR = 10
# Prefix keys are the low 48 bits of each hash. Collisions can only add candidates, not drop them.
_KEY_MASK = np.uint64((1 << 48) - 1)
_PREFIX_SUMMARY_SCHEMA = pa.struct(
    {
        "n_shingles": pa.int64(),
        "identity": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_needed": pa.int64(),
    }
)


def jaccard_components(
    docs: DataFrame,
    overlap: JaccardThreshold = JaccardThreshold(),
    hashed_orders: int = NUM_HASH_ORDERINGS,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster near-duplicates, returning `(doc_id, n_shingles, component_id)` per row with an id.

    `component_id` is the smallest id in the connected component. The threshold is inclusive, and a
    text that is null or has no words matches nothing. Rows with the same id form one document, which
    matches if any of its texts does. A task processes one text at a time, however long, using about
    20 times its size in memory. Other columns are ignored, and empty input gives an empty result.
    `hashed_orders` and `block_members` affect only performance.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("node"),
        sanitize_text("text").alias("text"),
    )
    summary = convert(
        partial(summarize, overlap=overlap),
        from_arrow_type(_PREFIX_SUMMARY_SCHEMA),
        texts.text,
    )
    summaries = scratch_table(
        texts.select("node", summary.alias("s")).select("node", "s.*")
    )
    duplicates = scratch_table(shingle_sets.find_duplicate_sets(summaries))
    deduplicated = summaries.join(
        broadcast_if_small(duplicates), ["node", "identity"], "left_anti"
    )

    candidates = keep_listed(texts, _filter_by_shared_prefix(deduplicated))
    candidates = scratch_table(
        candidates.selectExpr("node", "binary(text) AS payload").distinct()
    )
    postings = scratch_table(
        shingle_sets.build_rare_prefix_postings(candidates, overlap)
    )
    # Merge overlapping posting lists into one group so a text is not shuffled once per list.
    groups = components_of(postings.toDF("a", "b"))
    members = groups.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()
    edges = link_within_groups(
        candidates.join(members.hint("shuffle_hash"), "node"),
        partial(filter_and_verify, overlap=overlap, hashed_orders=hashed_orders),
        block_members,
        lambda _: postings,
    )

    components = components_of(
        edges.union(duplicates.select("node", "root")).toDF("a", "b")
    )
    return summaries.join(components, "node", "left").selectExpr(
        "node AS doc_id", "n_shingles", "coalesce(root, node) AS component_id"
    )


def summarize(texts: pa.Array, overlap: JaccardThreshold) -> pa.Array:
    """Compute each shingle set's size, digest and extended prefix in hash order.

    `n_needed` is the minimum number of prefix keys that a matching set must share.
    """
    rows = []
    for hashes in hash_shingle_sets(texts, overlap.shingle_words):
        min_overlap = overlap.least_shared(len(hashes))
        prefix = hashes[
            : len(hashes)
            - min_overlap
            + 1
            + min(len(hashes) // _PREFIX_EXTENSION_DIVISOR, min_overlap - 1)
        ]
        n_needed = 1 + min(
            min_overlap // _PREFIX_EXTENSION_DIVISOR,
            overlap.least_shared(min_overlap) - 1,
        )
        keys = (prefix & _KEY_MASK).view(np.int64)
        rows.append(
            (len(hashes), shingle_sets.shingle_set_digest(hashes), keys, n_needed)
        )
    return pa.array(rows, _PREFIX_SUMMARY_SCHEMA)


def make_prefix_filter(
    texts: list[bytes], overlap: JaccardThreshold, hashed_orders: int
) -> Callable:
    """Build a candidate filter that applies a size filter, then a prefix filter per ordering."""
    hash_sets = list(
        hash_shingle_sets(pa.array(texts, pa.large_string()), overlap.shingle_words)
    )
    sizes = np.array([len(hashes) for hashes in hash_sets])
    min_overlap = overlap.least_shared(sizes)
    prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)

    @cache
    def get_intersection_counter(seed: int) -> Callable:
        sorted_sets = (
            np.sort(spans.splitmix64_mix(hashes + np.uint64(seed))) if seed else hashes
            for hashes in hash_sets
        )
        prefixes = np.concatenate(
            [hashes[:length] for hashes, length in zip(sorted_sets, prefix_lengths)]
        )
        tokens, token_ids = np.unique(prefixes, return_inverse=True)
        return shingle_sets.make_intersection_counter(
            np.split(token_ids, np.cumsum(prefix_lengths)[:-1]), len(tokens)
        )

    def filter_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            (sizes[candidates] >= min_overlap[probe])
            & (min_overlap[candidates] <= sizes[probe])
        )
        for seed in range(hashed_orders):
            if len(indices):
                indices = indices[
                    get_intersection_counter(seed)(probe, candidates[indices]) > 0
                ]
        return indices

    return filter_candidates


def filter_and_verify(
    texts: list[bytes], overlap: JaccardThreshold, hashed_orders: int
) -> Callable:
    """Build a matcher for `link_within_groups` that verifies only pairs passing every filter."""
    filter_candidates = make_prefix_filter(texts, overlap, hashed_orders)
    get_verifier = cache(lambda: shingle_sets.overlap_matcher(texts, overlap))

    def match_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(candidates), bool)
        if len(indices := filter_candidates(probe, candidates)):
            is_match[indices] = get_verifier()(probe, candidates[indices])
        return is_match

    return match_candidates


def _filter_by_shared_prefix(summaries: DataFrame) -> DataFrame:
    """Return the nodes with at least `n_needed` prefix keys that also occur in other prefixes.

    Only keys that occur once are mapped back to their node, so a hot key aggregates to a single row.
    """
    summaries = summaries.where("n_shingles > 0")
    by_key = summaries.selectExpr("node", "explode(prefix) AS key").groupBy("key")
    singleton_keys = by_key.agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    ).where("n = 1")
    partial_counts = summaries.selectExpr(
        "node", "size(prefix) AS n_shared", "n_needed"
    ).union(singleton_keys.selectExpr("node", "-1", "NULL"))
    flagged_nodes = partial_counts.groupBy("node").agg(
        F.expr("sum(n_shared) >= min(n_needed) AS enough")
    )
    return flagged_nodes.where("enough").select("node")
