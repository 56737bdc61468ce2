"""Utilities that bound Python worker memory regardless of the number of rows per task.

A worker holds several copies of each batch, and Arrow's memory pool retains freed memory. Workers
are reused across stages, so each would otherwise stay at its peak memory usage.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speakerlake.session import changed_settings

# Spark's defaults are 10,000 rows and 64 MB.
BATCH_ROWS = 2048
BATCH_BYTES = 2 << 20
_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

_batch_limits_lock = threading.Lock()
# One entry per active context, keyed by session. The first entry restores the original config.
_active_limit_contexts: dict[SparkSession, list[ExitStack]] = {}


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch limits, except those already set on the session.

    Contexts may overlap across threads; the config is restored when the last one exits.
    """
    with _batch_limits_lock:
        exit_stack = ExitStack()
        overrides = {
            key: limit
            for key, limit in _LIMITS.items()
            if spark.conf.get(key, None) is None
        }
        exit_stack.enter_context(changed_settings(spark, overrides))
        _active_limit_contexts.setdefault(spark, []).append(exit_stack)
    try:
        yield
    finally:
        with _batch_limits_lock, _active_limit_contexts[spark].pop():
            if not _active_limit_contexts[spark]:
                del _active_limit_contexts[spark]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` to large rows, releasing unused worker memory after each task."""

    @wraps(func)
    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_and_release, schema)


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool to the operating system."""
    pa.default_memory_pool().release_unused()
