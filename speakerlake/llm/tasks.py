"""Helpers for running vectorized text kernels in Spark tasks with bounded memory.

Batches are processed in chunks, but a single text is never split. A task's peak memory can thus be
tens of times the size of its longest text: statistics for a 20 MB text take about 400 MB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take tens of times the size of their input.
CHUNK_BYTES = 1 << 20

# A task holds several copies of a batch outside the JVM heap, and Spark's default limit is 64 MB.
BATCH_BYTES = 4 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session sets a limit."""
    spark.conf.set(
        MAX_BATCH_BYTES_KEY, spark.conf.get(MAX_BATCH_BYTES_KEY, str(BATCH_BYTES))
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_batches` to jobs run in this context, then restore the previous setting."""
    was_set = spark.conf.get(MAX_BATCH_BYTES_KEY, None) is not None
    use_small_batches(spark)
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)


def sanitize_text(text: Column | str) -> Column:
    """Return the text as non-null, valid UTF-8, which is the form every operator works on."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts or lists, each with about `CHUNK_BYTES` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // CHUNK_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(offsets))


def apply_arrow_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply `kernel` chunk by chunk in an Arrow UDF. Such columns share one Python worker."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(batch[chunk]) for chunk in chunk_slices(batch)])

    return F.arrow_udf(apply, result_type)(values)


def convert(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Like `apply_arrow_kernel`, but stream back each chunk's result, so the output may be large.

    The UDF is marked nondeterministic only so that Spark evaluates it once, not at each reference.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch):
                yield kernel(batch[chunk])

    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker.

    The instance is reused across tasks, so its caches stay warm, and is released along with the
    broadcast. A new worker rebuilds it.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        # Use cloudpickle: broadcasts pickle functions by name, and executors may lack this package.
        self._shared = spark.sparkContext.broadcast(
            {"arguments": cloudpickle.dumps(arguments)}
        )

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*cloudpickle.loads(state["arguments"]))
        return state["built"]
