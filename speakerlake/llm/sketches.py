"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Whether a shingle is sampled does not depend on its document. A sketch therefore grows with its
text, and the sketch of a union is the union of the sketches. Unlike fixed-size sketches, these can
estimate the containment of a short text in a very long one (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022).

A sketch is a sorted array of distinct non-negative integers. These functions build column
expressions and need no shuffle; all rows are preserved, including duplicates and other columns.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speakerlake.llm import spans
from speakerlake.llm.tasks import apply_arrow_kernel, sanitize_text

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = (1 << 63) - 1


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sketch of a whole text, sampling about one in `scale` of its shingles.

    Words are compared after ASCII lowercasing, and a text with too few words yields a single
    shingle. Null and blank texts have an empty sketch, as very short texts often do.
    """
    kernel = partial(sketch_texts, scale=scale, shingle_words=shingle_words)
    return apply_arrow_kernel(kernel, "array<bigint>", sanitize_text(text))


def fingerprint(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the `sketch`, falling back to the minimum shingle hash if the sketch is empty.

    This distinguishes unrelated short texts, whose empty sketches would look like duplicates. Only
    null and blank texts have an empty fingerprint. `downsample_sketch` recovers the plain sketch,
    which is the one to use for `merge` and `containment`.
    """
    kernel = partial(
        sketch_texts, scale=scale, shingle_words=shingle_words, keep_least=True
    )
    return apply_arrow_kernel(kernel, "array<bigint>", sanitize_text(text))


def sketch_texts(
    texts: pa.Array, scale: int, shingle_words: int, keep_least: bool = False
) -> pa.ListArray:
    words = spans.words(pc.ascii_lower(texts))
    hashes, shingle_offsets = spans.hash_shingles(
        words.hashes(), words.bounds, shingle_words
    )
    hashes = (hashes >> 1).astype(np.int64)
    is_sampled = hashes <= _MAX_HASH // scale
    if keep_least:
        nonempty_offsets = np.unique(shingle_offsets)
        is_sampled |= hashes == np.repeat(
            np.minimum.reduceat(hashes, nonempty_offsets[:-1]),
            np.diff(nonempty_offsets),
        )
    sampled_indices = np.flatnonzero(is_sampled)
    text_ids = np.searchsorted(shingle_offsets, sampled_indices, side="right") - 1
    sorted_hashes = hashes[sampled_indices][
        np.lexsort((hashes[sampled_indices], text_ids))
    ]
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    offsets = np.searchsorted(text_ids[is_first], np.arange(len(shingle_offsets)))
    return pa.ListArray.from_arrays(offsets, sorted_hashes[is_first])


def merge(*sketches: Column | str) -> Column:
    """Return the union of the sketches, which must all have the same scale."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def downsample_sketch(sketch_col: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger `scale` so it can be compared with a coarser one."""
    return F.filter(sketch_col, lambda value: value <= _MAX_HASH // scale)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query`'s shingles in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity. Equal sketches give 1, even if both are empty."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def compare_texts(df: DataFrame, text_col: str, *other_cols: str) -> DataFrame:
    """Replace `text_col` and `other_cols` with structs describing their similarity to `text_col`.

    Each struct holds the column's serialized `fingerprint`, its `resemblance` to `text_col`, and
    the `containment` of `text_col` in it. Each text is fingerprinted once, and the remaining
    columns are unchanged.
    """
    fingerprints_df = df.withColumns(
        {name: fingerprint(name) for name in (text_col, *other_cols)}
    )

    def build_similarity_struct(name: str) -> Column:
        return F.struct(
            serialize_sketch(name).alias("fingerprint"),
            resemblance(text_col, name).alias("resemblance"),
            containment(downsample_sketch(text_col, SCALE), name).alias("containment"),
        )

    return fingerprints_df.withColumns(
        {name: build_similarity_struct(name) for name in (text_col, *other_cols)}
    )


def serialize_sketch(sketch_col: Column | str) -> Column:
    """Serialize a sketch as a comma-separated string of hashes."""
    sketch_col = F.col(sketch_col) if isinstance(sketch_col, str) else sketch_col
    return F.array_join(sketch_col.cast("array<string>"), ",")


def parse_sketch(serialized: Column | str) -> Column:
    return F.array_remove(F.split(serialized, ","), "").cast("array<bigint>")
