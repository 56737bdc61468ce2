"""Start streaming queries with exactly-once output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from speakerlake.session import changed_settings
from speakerlake.sources.archive import TABLE_SCHEMAS, Archive, is_text_table
from speakerlake.sources.files import hadoop_path, not_a_glob
from speakerlake.sources.folder_source import stream_folder
from speakerlake.sources.in_place import as_stored
from speakerlake.sources.tables import BatchTable

# An upserted table is compacted whenever it exceeds this many batches.
COMPACT_AFTER = 64

# State is unbounded without watermarks, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and partitioning settings for a streaming query.

    With an `interval` such as '5 minutes', the query keeps running; without one, it processes the
    available data and stops. `partitions` overrides the session's number of shuffle partitions;
    for a stateful query, it cannot be changed after the first run.
    """

    interval: str | None = None
    partitions: int | None = None


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, path = hadoop_path(spark, folder)
    # Spark can stream a single-file table only if its path is a glob pattern.
    df = reader.parquet(f"{not_a_glob(folder)}{{}}" if fs.isFile(path) else folder)
    return as_stored(df, folder) if "content" in df.columns else df


def stream_archive_table(
    archive: Archive, name: str, journal: str, prefix: str = ""
) -> DataFrame:
    """Stream the files in an archive table whose paths start with `prefix`.

    For a folder of loose files, the listing is persisted under `journal`; see `stream_folder`.
    """
    if archive.is_loose(name):
        folder = f"{archive.folder}/{name}"
        return stream_folder(
            archive.spark, folder, f"{journal}/{name}", prefix, is_text_table(name)
        )
    files = read_feed(archive.spark, archive.path(name), TABLE_SCHEMAS[name])
    return files.where(F.col("path").startswith(prefix)) if prefix else files


def start(
    stream: DataFrame,
    output: str,
    store: Callable[[DataFrame, str], None],
    pace: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `store` with each micro-batch and an idempotency tag for its writes.

    A micro-batch replayed after a crash gets the same tag, so the tables skip any writes that
    were already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables AQE for the stream, but the batch jobs in `store` need it to handle skew.
        with changed_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            store(batch_df, f"{query_id}/{batch_id}")

    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if pace.partitions:
        settings["spark.sql.shuffle.partitions"] = str(pace.partitions)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts.
    with changed_settings(spark, settings):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def start_table_sink(
    stream: DataFrame,
    output: str,
    table: BatchTable,
    pace: Pace,
    key: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Append a stream to `table`, or upsert its updated rows if `key` is given.

    The optional `transform` is applied to each micro-batch before writing and must read it once.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if table.find(tag):
            # The batch is already committed, but it must be consumed for the state to advance.
            batch_df.write.format("noop").mode("append").save()
        table.append(transform(batch_df) if transform else batch_df, tag)
        if key:
            table.compact(*key, max_batches=COMPACT_AFTER)

    return start(stream, output, write_batch, pace, "update" if key else "append")
