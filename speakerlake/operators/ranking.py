"""Ranking within groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speakerlake.operators.joins import broadcast_if_small
from speakerlake.scratch import checkpoint


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Up to the session's window group limit threshold, Spark keeps only `n` rows per group in each
    map task, so a large group is never shuffled whole to one task. Above it, all rows are numbered.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        df = df.withColumn(output_col, F.row_number().over(window))
    else:
        df = with_row_number(df, group_cols, order_by, output_col)
    return df.where(F.col(output_col) <= n)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. The group columns must not be null.

    Rows are range-partitioned and sorted, so a large group spans many tasks. Each task numbers its
    own rows, which are then offset by the group's row count in the preceding partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("size")
    offsets = partition_stats.select(
        *group_cols, "_range", (rows_before + 1 - F.col("first")).alias("_shift")
    )
    return sorted_df.join(broadcast_if_small(offsets), [*group_cols, "_range"]).select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )
