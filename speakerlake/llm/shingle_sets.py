"""Word shingle sets: duplicate detection, exact Jaccard matching, and prefix filtering.

Input rows are `(node, payload)`, where `node` is the document id and `payload` is its UTF-8 text.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.llm import spans
from speakerlake.llm.tasks import convert
from speakerlake.operators.joins import allow_skew_join
from speakerlake.scratch import scratch_table


@dataclass(frozen=True)
class JaccardThreshold:
    """Documents match if their shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, compared after ASCII lowercasing. A text with
    fewer words yields a single shingle, and a text without words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Shingles need a word and the overlap 1 to 100%, unlike {self}."
            )

    def least_shared(self, size: int) -> int:
        """Return the minimum intersection size needed to match a set of `size` shingles.

        This is also a lower bound on the size of any matching set.
        """
        return -(-size * self.percent // 100)


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = spans.words(pc.ascii_lower(texts))
    hashes, offsets = spans.hash_shingles(words.hashes(), words.bounds, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        row = np.sort(hashes[start:end])
        yield row[np.append(True, row[1:] != row[:-1])] if len(row) else row


def shingle_set_digest(hashes: np.ndarray) -> bytes:
    """Return a 16-byte digest of a shingle set. Equal sets have equal digests."""
    return hashlib.sha256(hashes).digest()[:16]


def find_duplicate_sets(sets_df: DataFrame) -> DataFrame:
    """Return `(identity, node, root)` for each text whose set duplicates a smaller id's, `root`."""
    sets_df = sets_df.where("n_shingles > 0").select("identity", "node")
    id_ranges = sets_df.groupBy("identity").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    duplicate_groups = allow_skew_join(id_ranges.where("root < last").drop("last"))
    return sets_df.join(duplicate_groups, "identity").where("node > root")


def overlap_matcher(texts: list[bytes], overlap: JaccardThreshold) -> Callable:
    """Return a function that checks the exact Jaccard similarity of texts against the threshold.

    Shingles are dictionary-encoded by their words, so hash collisions cannot cause false matches.
    """
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    sets = []
    for text in texts:
        words = text.lower().split()
        width = min(overlap.shingle_words, len(words))
        shingles = set(zip(*(words[shift:] for shift in range(width))))
        sets.append(
            np.array(
                [shingle_ids.setdefault(s, len(shingle_ids)) for s in shingles], np.intp
            )
        )
    sizes = np.array([len(ids) for ids in sets])
    count_intersections = make_intersection_counter(sets, len(shingle_ids))

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        intersection = count_intersections(query, candidates)
        union = sizes[query] + sizes[candidates] - intersection
        return (intersection > 0) & (100 * intersection >= overlap.percent * union)

    return matches


def make_intersection_counter(sets: list[np.ndarray], n_items: int) -> Callable:
    """Return a function that computes the intersection size of a query set with each candidate.

    Set elements must be integers below `n_items`.
    """
    sizes = np.array([len(items) for items in sets])
    in_query = np.zeros(n_items, bool)

    def count_intersections(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query[sets[query]] = True
        hits = in_query[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        in_query[sets[query]] = False
        return spans.segment_sums(hits, spans.sizes_to_offsets(sizes[candidates]))

    return count_intersections


def build_rare_prefix_postings(
    texts: DataFrame, overlap: JaccardThreshold
) -> DataFrame:
    """Build posting lists `(group, node)` such that any two matching texts share a list.

    `texts` must be distinct. Shingles are ordered by ascending document frequency, and two texts
    become candidates under their first common shingle. Earlier shingles cannot contribute to the
    intersection, so each posting has a `reach`: the size of the largest set it can still match
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Postings with
    no possible match in their list are pruned, so pages that share only a template, and too little
    of it to meet the threshold, appear in no list.
    """
    kernel = partial(_to_shingle_hash_array, shingle_words=overlap.shingle_words)
    tokens = convert(kernel, "array<bigint>", F.col("payload").cast("string")).alias(
        "tokens"
    )
    sets_df = scratch_table(
        texts.select("node", F.xxhash64("payload").alias("variant"), tokens)
    )
    shingles = sets_df.selectExpr(
        "node", "variant", "size(tokens) AS size", "explode(tokens) AS key"
    )
    frequencies = shingles.groupBy("key").count().where("count > 1")
    ordered_sets = (
        shingles.join(allow_skew_join(frequencies).hint("shuffle_hash"), "key")
        .repartition("node", "variant")
        .groupBy("node", "variant", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
                "shared"
            )
        )
    )
    percent = overlap.percent
    prefix_length = f"int(size(shared) - (size * {percent}L + 99) div 100 + 1)"
    postings = scratch_table(
        ordered_sets.where(f"{prefix_length} > 0")
        .selectExpr(
            "node",
            "size",
            "size(shared) n",
            f"posexplode(slice(shared, 1, {prefix_length}))",
        )
        .selectExpr(
            "node",
            "size",
            "col key",
            f"(n - pos) * {100 + percent}L div {percent} - size reach",
        )
    )
    # In a matching pair, the smaller set's reach is at least its own size.
    smaller_by_key = postings.where("reach >= size").groupBy("key")
    bounds = smaller_by_key.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidates = postings.join(allow_skew_join(bounds), "key")
    return merge_posting_lists(
        scratch_table(candidates.where("reach >= least_size AND size <= most_reach"))
    )


def merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same minimum document id to reduce duplicate candidate pairs."""
    id_ranges = postings.groupBy("key").agg(
        F.min("node").alias("group"), F.max("node").alias("last")
    )
    key_groups = allow_skew_join(id_ranges.where("`group` < last").drop("last"))
    return postings.join(key_groups, "key").select("group", "node").distinct()


def _to_shingle_hash_array(texts: pa.Array, shingle_words: int) -> pa.Array:
    sets = [hashes.view(np.int64) for hashes in hash_shingle_sets(texts, shingle_words)]
    return pa.array(sets, pa.list_(pa.int64()))
