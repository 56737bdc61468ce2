"""Select labeled documents for training a quality model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_column: str = "doc_id") -> Column:
    """Check whether an id is in the holdout set, a deterministic third reserved for evaluation."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `(doc_id, text, quality)` for at most `max_documents` ids, sampled by hash.

    `labels` has the columns `(doc_id, quality)`. Labels other than 0 and 1, and labels for documents
    not in `docs`, are ignored. If a document has several labels, the lowest is used.
    """
    valid_labels = labels.where("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
