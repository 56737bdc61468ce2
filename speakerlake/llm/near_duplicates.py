"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each representative is indexed under every (coordinate, value) pair of its signature. Two
   similar documents collide in at least `required_collisions` of these posting lists.
3. They must therefore also collide in each document's prefix, i.e. its shortest posting lists.
   Only those are merged; long lists are skipped, and a candidate's collisions in them are counted
   by probing its signature (DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
   Algorithms for Approximate String Searches", 2008). Already connected candidates are skipped too.
4. Pairs with enough collisions form candidate clusters, within which matches are verified against
   the actual shingles. In large clusters, caused by incremental revisions or a shared template,
   prefix filtering limits comparisons to members that share a rare shingle in their prefixes.

There are no false positives. The probability of missing a true match is about
`FALSE_NEGATIVE_RATE` at the threshold, and much lower above it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from speakerlake.llm import shingle_sets, spans
from speakerlake.llm.linking import BLOCK_MEMBERS, components_of, link_within_groups
from speakerlake.llm.shingle_sets import JaccardThreshold, overlap_matcher
from speakerlake.llm.tasks import convert, sanitize_text
from speakerlake.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    allow_skew_join,
)
from speakerlake.scratch import scratch_table

FALSE_NEGATIVE_RATE = 1e-6

_SHINGLES_PER_CHUNK = 1024
_SIGNATURE_SCHEMA = pa.struct(
    {
        "n_shingles": pa.int64(),
        "identity": pa.binary(),
        "signature": pa.list_(pa.int32()),
        "low_bytes": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig(JaccardThreshold):
    """The `JaccardThreshold` for a match, plus two settings that only affect performance."""

    n_coordinates: int = 128
    block_members: int = BLOCK_MEMBERS

    @property
    def required_collisions(self) -> int:
        """The highest collision cutoff that meets `FALSE_NEGATIVE_RATE` at the threshold."""
        n, p = self.n_coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        required = next(
            k for k, probability in enumerate(cdf) if probability > FALSE_NEGATIVE_RATE
        )
        if not required:
            raise ValueError(
                f"{n} coordinates are too few for a similarity of {self.percent}%."
            )
        return required


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row with a non-null id.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Null texts and texts without words match nothing. Rows with the same id are treated as
    one document, which matches if any of its texts does. Other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("node"),
        sanitize_text("text").alias("text"),
    )
    signature_col = convert(
        partial(sign, similarity=similarity),
        from_arrow_type(_SIGNATURE_SCHEMA),
        texts.text,
    )
    signatures = scratch_table(
        texts.select("node", signature_col.alias("s")).select("node", "s.*")
    )
    duplicates = scratch_table(shingle_sets.find_duplicate_sets(signatures))
    representatives = signatures.join(
        broadcast_if_small(duplicates), ["node", "identity"], "left_anti"
    )

    prefix_postings = scratch_table(_build_prefix_postings(representatives, similarity))
    posting_lists = scratch_table(shingle_sets.merge_posting_lists(prefix_postings))
    candidate_edges = link_within_groups(
        _with_payload(
            posting_lists, signatures.selectExpr("node", "low_bytes AS payload")
        ),
        partial(collision_matcher, required=similarity.required_collisions),
        similarity.block_members,
    )
    candidates = candidate_edges.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    )
    candidates = scratch_table(candidates.distinct())
    verified_edges = link_within_groups(
        _with_payload(candidates, texts.selectExpr("node", "binary(text) AS payload")),
        partial(overlap_matcher, overlap=similarity),
        similarity.block_members,
        lambda unresolved: scratch_table(
            shingle_sets.build_rare_prefix_postings(unresolved, similarity)
        ),
    )

    components = components_of(
        verified_edges.union(duplicates.select("node", "root")).toDF("a", "b")
    )
    component_id = F.coalesce("root", "node")
    return signatures.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    prior_versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. `prior_versions` optionally supplies additional `(doc_id, text)` rows for these
    documents, such as their texts before cleaning, which are matched like the current texts.
    """
    texts = docs.select("doc_id", "text")
    texts = (
        texts
        if prior_versions is None
        else texts.union(prior_versions.select("doc_id", "text"))
    )
    duplicate_ids = (
        find_near_duplicate_groups(texts, similarity).where("NOT kept").select("doc_id")
    )
    rows = docs.where("doc_id IS NOT NULL").selectExpr("struct(*) AS row")
    rows = rows.withColumn("doc_id", F.col("row.doc_id").cast("bigint"))
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = rows.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).withColumn("nth", row_num)
    return ranked.where("nth = 1").select("row.*").union(docs.where("doc_id IS NULL"))


def sign(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's distinct shingle count, shingle set digest and MinHash signature.

    The low 32 bits of a shingle's hash determine its rank under each permutation, and the high 32
    bits of the lowest-ranked shingle become the signature value. The minimum rank itself is not
    used because it is a small number and would cause accidental collisions.
    """
    coordinates = np.arange(similarity.n_coordinates)
    multipliers = (
        spans.splitmix64_mix(coordinates.astype(np.uint64) + 1).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    rows = []
    for shingles in shingle_sets.hash_shingle_sets(texts, similarity.shingle_words):
        if not len(shingles):
            rows.append((0, None, None, None))
            continue
        chunks = np.split(
            shingles, range(_SHINGLES_PER_CHUNK, len(shingles), _SHINGLES_PER_CHUNK)
        )
        chunk_minima = np.array(
            [c[(multipliers * c.astype(np.uint32)).argmin(1)] for c in chunks]
        ).T
        signature = (
            chunk_minima[
                coordinates, (multipliers * chunk_minima.astype(np.uint32)).argmin(1)
            ]
            >> 32
        )
        digest = shingle_sets.shingle_set_digest(shingles)
        low_bytes = signature.astype(np.uint8).tobytes()
        rows.append((len(shingles), digest, signature.astype(np.int32), low_bytes))
    return pa.array(rows, _SIGNATURE_SCHEMA)


def collision_matcher(signatures: list[bytes], required: int) -> Callable:
    """Build a matcher that compares one byte per value, so it never undercounts collisions."""
    matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return (
        lambda query, candidates: (matrix[candidates] == matrix[query]).sum(axis=1)
        >= required
    )


def _build_prefix_postings(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, key)` for each document's shortest posting lists, excluding singletons."""
    exploded = signatures.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    )
    postings = exploded.selectExpr(
        "node", "shiftleft(bigint(coordinate), 32) + value AS key"
    )
    key_counts = postings.groupBy("key").count().where("count > 1")
    shared_keys = (
        postings.join(allow_skew_join(key_counts).hint("shuffle_hash"), "key")
        .repartition("node")
        .groupBy("node")
        .agg(F.collect_list(F.struct("count", "key")).alias("shared"))
    )
    # It is safe to skip this many of the longest lists: a similar pair also collides in another.
    n_skipped = similarity.required_collisions - 1
    return shared_keys.where(f"size(shared) > {n_skipped}").selectExpr(
        "node",
        f"explode(slice(sort_array(shared), 1, size(shared) - {n_skipped}).key) AS key",
    )


def _with_payload(members: DataFrame, payloads: DataFrame) -> DataFrame:
    filtered_payloads = prefilter_by_keys(
        payloads.where("payload IS NOT NULL"), members, "node"
    )
    return filtered_payloads.join(members.hint("shuffle_hash"), "node")
