"""Pair each document with its successor without a single-partition sort."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.llm.tasks import sanitize_text

# Blocks are hash-partitioned, so each task gets many. Only their start ids are collected.
BLOCKS_PER_TASK = 64


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, text, next_text)`, where `next_text` is the next text in `doc_id` order.

    The last document wraps around to the first. Ids are split into blocks at randomly sampled
    boundaries, and each block's first document is replicated into the previous block (`is_guest`).
    The texts are therefore shuffled once, and no window partition is larger than a block.

    Null texts are treated as empty. Rows with duplicate ids are all kept, ordered by text, and rows
    with a null id are dropped. A single document is its own successor. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    n_rows, min_id = docs.selectExpr("count(1)", "coalesce(min(doc_id), 0)").first()
    n_blocks = BLOCKS_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_ids = docs.select("doc_id").sample(
        min(n_blocks / max(n_rows, 1), 1 / 16), seed=0
    )
    block_starts = np.union1d(sampled_ids.toArrow()["doc_id"].to_numpy(), [min_id])

    def assign_blocks(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        block = np.searchsorted(block_starts, ids, side="right") - 1
        return pa.record_batch(
            {"block": block, "opens": block_starts[block] == ids}
        ).to_struct_array()

    assigned_df = docs.withColumn(
        "at", F.arrow_udf(assign_blocks, "block bigint, opens boolean")("doc_id")
    )
    replicated_df = assigned_df.selectExpr(
        "*", "explode(if(at.opens, array(0, 1), array(0))) AS is_guest"
    ).selectExpr(
        "doc_id",
        "text",
        "is_guest",
        f"pmod(at.block - is_guest, {len(block_starts)}) AS block",
    )
    block_window = Window.partitionBy("block").orderBy("is_guest", "doc_id", "text")
    paired_df = replicated_df.withColumn(
        "next_text", F.lead("text").over(block_window)
    ).where("is_guest = 0")
    return paired_df.select("doc_id", "text", "next_text")
