"""SparkSession configuration tuned for audio tables, and session utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only reduce runtime and memory usage; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Audio can be 25 times larger in memory than on disk, so use small partitions and batches.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # One concurrent writer per split avoids sorting the audio before writing a dataset.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `settings` on top of the recommended settings."""
    builder = SparkSession.builder.appName("speakerlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def single_row_df(spark: SparkSession, **columns: str | None) -> DataFrame:
    """Create a single-row DataFrame of string columns.

    Uses VALUES because selected literals would be constant-folded, turning joins into cross joins.
    """
    placeholders = ", ".join("string(?)" for _ in columns)
    return spark.sql(f"VALUES ({placeholders})", list(columns.values())).toDF(*columns)


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small single-partition DataFrame that is read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    struct_array = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(struct_array), struct_type
    ).coalesce(1)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").where("false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
