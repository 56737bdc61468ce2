"""Union training examples from multiple sources, assign splits and balance labels."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.operators.joins import broadcast_if_small, allow_skew_join
from speakerlake.operators.ranking import with_row_number
from speakerlake.scratch import checkpoint_and_observe

SPLITS = ("train", "test", "valid")
SPLIT_WEIGHTS = (60, 20, 20)
SEED = 42

# Label balancing hashes each label's rows into 2**_BUCKET_BITS buckets and sorts only one of them.
_BUCKET_BITS = 12


def union_examples(*sources: DataFrame) -> DataFrame:
    """Union all sources by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)


def assign_splits(
    examples: DataFrame,
    group_col: str = "conversation_id",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign `split` from a hash of `group_col`, so that no recording leaks across splits.

    This requires no shuffle, and adding new examples never changes existing assignments.
    """
    if len(weights) != len(SPLITS) or min(weights) < 0 or not sum(weights):
        raise ValueError(
            f"Give one weight of 0 or more for each of {SPLITS}, not {weights}."
        )
    hash_expr = (
        f"bigint(conv(left(sha2(concat('{seed:d}:', {group_col}), 256), 8), 16, 10))"
    )
    thresholds = [
        round(2**32 * cumulative_weight / sum(weights))
        for cumulative_weight in accumulate(weights)
    ]
    cases = " ".join(
        f"WHEN {hash_expr} < {threshold} THEN '{s}'"
        for s, threshold in zip(SPLITS[:-1], thresholds)
    )
    return examples.withColumn("split", F.expr(f"CASE {cases} ELSE '{SPLITS[-1]}' END"))


def assign_folds(
    examples: DataFrame,
    n_folds: int,
    group_col: str = "conversation_id",
    seed: int = SEED,
) -> DataFrame:
    """Assign groups to a `fold` round-robin in pseudorandom order, so that no fold is left empty."""
    sort_keys = [F.xxhash64(F.lit(seed), group_col), group_col]
    groups_df = examples.select(group_col).distinct().withColumn("_all", F.lit(0))
    numbered_df = with_row_number(groups_df, ["_all"], sort_keys, "_turn")
    folds_df = numbered_df.selectExpr(
        group_col, f"int((_turn - 1) % {n_folds:d}) AS fold"
    )
    return examples.join(broadcast_if_small(folds_df), group_col)


def balance_labels(
    examples: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `quota`, the size of the split's rarest label, and flag that many rows per label as `kept`.

    Each example gets a sampling key by hashing its unique `key_cols`, and the lowest keys are kept.
    To avoid sorting a whole label, a histogram of the keys locates the bucket containing the cutoff.
    Only that bucket is ranked, and each row is then compared with the cutoff key in place.
    """
    group_cols = ["split", "label"]
    sampling_key = F.struct(F.xxhash64(F.lit(seed), *key_cols).alias("draw"), *key_cols)
    bucketed_df = examples.select(*group_cols, sampling_key.alias("lot")).withColumn(
        "bucket", F.shiftright("lot.draw", 64 - _BUCKET_BITS)
    )

    histogram_df = bucketed_df.groupBy(*group_cols, "bucket").count()
    label_sizes_df = histogram_df.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    quotas_df = label_sizes_df.groupBy("split").agg(F.min("size").alias("quota"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    ) - F.col("count")
    cutoff_buckets_df = (
        histogram_df.withColumn("before", preceding_count)
        .join(allow_skew_join(quotas_df), "split")
        .where("before < quota AND quota <= before + count")
    )
    cutoffs_df = (
        bucketed_df.join(broadcast_if_small(cutoff_buckets_df), [*group_cols, "bucket"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy("lot"))
        )
        .where("before + place = quota")
        .selectExpr(*group_cols, "quota", "lot AS last_lot")
    )
    return examples.join(broadcast_if_small(cutoffs_df), group_cols).select(
        *examples.columns, "quota", (sampling_key <= F.col("last_lot")).alias("kept")
    )


def count_by_split_and_label(examples: DataFrame) -> DataFrame:
    """Count total and leaked examples per split and label, including empty combinations.

    An example is leaked if its conversation also occurs in another split.
    """
    conversation_counts_df = examples.groupBy(
        "conversation_id", "split", "label"
    ).count()
    leakage_df = conversation_counts_df.groupBy("conversation_id").agg(
        F.expr("min(split) < max(split) AS leaks")
    )
    split_structs = ", ".join(
        f"""struct('{split}' AS split,
            sum(if(split = '{split}', count, 0)) AS n_examples,
            count_if(split = '{split}') AS n_conversations,
            sum(if(split = '{split}' AND leaks, count, 0)) AS n_leaked)"""
        for split in SPLITS
    )
    counts_df = (
        conversation_counts_df.join(leakage_df, "conversation_id")
        .groupBy("label")
        .agg(F.expr(f"array({split_structs}) AS by_split"))
        .selectExpr("label", "inline(by_split)")
    )
    share_expr = (
        "try_divide(n_examples, sum(n_examples) OVER (PARTITION BY split)) AS share"
    )
    return counts_df.selectExpr(
        "split", "label", "n_examples", "n_conversations", "n_leaked", share_expr
    )


def summarize_labels(chunks: DataFrame) -> DataFrame:
    """Summarize the amount of speech per label for chunks of origin 'annotation' or 'clip'."""
    per_label_df, metrics = checkpoint_and_observe(
        chunks.groupBy("label").agg(
            F.expr("count_if(origin = 'annotation') AS n_annotation_chunks"),
            F.expr("count_if(origin = 'clip') AS n_clip_chunks"),
            F.expr("count(DISTINCT conversation_id) AS n_conversations"),
            F.expr("sum(end_ms - start_ms) AS total_ms"),
        ),
        all_ms="sum(total_ms)",
    )
    return per_label_df.withColumn(
        "share", F.col("total_ms") / (metrics["all_ms"] or 1)
    )
