"""Replay stored tables through a streaming job to backfill its state or test it."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from speakerlake.session import run_concurrently
from speakerlake.sources.files import ensure_folder, write_files
from speakerlake.sources.folder_source import stream_folder
from speakerlake.streaming.runner import Pace, read_feed

# Each state partition adds fixed overhead to every micro-batch, so small replays use few partitions.
_ROWS_PER_PARTITION = 8_000
_MIN_PARTITIONS = 2
# Each stateful task also sends the driver metrics for all partitions, a cost that is quadratic in
# the partition count. Each core therefore gets only one partition per this many rows.
_ROWS_PER_DELIVERY = 2_000_000


def replay(
    feeds: Sequence[tuple[DataFrame, str]],
    landing_folder: str,
    start_query: Callable[..., StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay each `(table, arrival time column)` in batches, via a subfolder of `landing_folder`.

    After each batch is written, `start_query(*streams, pace=...)` runs until it catches up and
    stops, so every batch after the first is processed by a restarted query. Each row is delivered
    exactly once.
    """
    spark = feeds[0][0].sparkSession
    splits = run_concurrently(
        spark, *(partial(_split_by_arrival_time, *feed, n_batches) for feed in feeds)
    )
    stream_config = _stream_config_for_rows(spark, sum(n_rows for n_rows, _ in splits))

    folders = [f"{landing_folder}/feed-{i}" for i in range(len(feeds))]
    for batch_dfs in zip(*(batches for _, batches in splits)):
        writes = [
            partial(df.write.parquet, folder, "append")
            for df, folder in zip(batch_dfs, folders)
        ]
        run_concurrently(spark, *writes)
        streams = [
            read_feed(spark, folder, df.schema)
            for df, folder in zip(batch_dfs, folders)
        ]
        start_query(*streams, pace=stream_config).awaitTermination()


def replay_as_files(
    files: DataFrame,
    landing_folder: str,
    start_query: Callable[..., StreamingQuery],
    prefix: str = "",
    n_batches: int = 3,
) -> None:
    """Like `replay`, but write the rows as individual files and stream those under `prefix`."""
    spark, (n_rows, batches) = files.sparkSession, _split_by_arrival_time(
        files, "modified_at", n_batches
    )
    folder = ensure_folder(spark, f"{landing_folder}/files")
    stream = stream_folder(spark, folder, f"{landing_folder}/journal", prefix)
    for batch_df in batches:
        write_files(batch_df, {"path": folder})
        start_query(
            stream, pace=_stream_config_for_rows(spark, n_rows)
        ).awaitTermination()


def _stream_config_for_rows(spark: SparkSession, n_rows: int) -> Pace:
    n_cores = spark.sparkContext.defaultParallelism
    max_partitions = n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_DELIVERY))
    n_partitions = max(
        _MIN_PARTITIONS, min(max_partitions, math.ceil(n_rows / _ROWS_PER_PARTITION))
    )
    return Pace(
        partitions=min(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    )


def _split_by_arrival_time(
    table: DataFrame, arrival: str, n_parts: int
) -> tuple[int, list[DataFrame]]:
    """Return the row count and the table split by arrival time into roughly equal parts."""
    arrival_ts = F.expr(f"coalesce(unix_seconds({arrival}), 0)")
    quantiles = [i / n_parts for i in range(1, n_parts + 1)]
    n_rows, upper_bounds = table.agg(
        F.count("*"), F.percentile_approx(arrival_ts, quantiles, 100)
    ).first()
    bounds = [-math.inf, *(upper_bounds or [0] * n_parts)[:-1], math.inf]
    return n_rows, [
        table.where((arrival_ts > lower) & (arrival_ts <= upper))
        for lower, upper in pairwise(bounds)
    ]
