"""Vector helpers for `array<double>` columns in SQL and for batches of vectors in NumPy."""

import numpy as np
import pyarrow as pa

from speakerlake.functions.sql import let


def squared_distance_sql(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two vectors."""
    squared_diffs = f"zip_with({left}, {right}, (p, q) -> (p - q) * (p - q))"
    return f"aggregate({squared_diffs}, 0D, (running, term) -> running + term)"


def mean_vector_sql(vectors: str) -> str:
    """Return SQL for the element-wise mean of an array of vectors (null if the array is empty)."""
    return let(
        """aggregate(slice(many, 2, size(many)), get(many, 0),
            (sums, one) -> zip_with(sums, one, (p, q) -> p + q),
            sums -> transform(sums, s -> s / size(many)))""",
        many=vectors,
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax, subtracting each row's maximum to avoid overflow."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where `null_mask` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)
