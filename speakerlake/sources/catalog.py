"""A persistent catalog mapping transcript, recording and clip paths to their storage locations.

The catalog is a Spark table bucketed and sorted by path. Small lookups use bucket pruning and then
open only the files that hold the requested paths. Large lookups use a bucketed join, which avoids
shuffling the catalog. File content is never copied into the catalog.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.operators.joins import Demand
from speakerlake.sources.files import exists, glob_paths, not_a_glob, qualify_path
from speakerlake.sources.in_place import address, read_contents
from speakerlake.sources.outputs import OutputTable

# Maps each archive table to the kind of file it holds.
KIND_BY_TABLE = {
    "transcript_files": "transcript",
    "audio_files": "audio",
    "clip_files": "clip",
}

BUCKETS = 32

_ENTRIES_SCHEMA = """kind string, path string, modified_at timestamp,
    place struct<folder string, file string, row bigint, block bigint>"""
_TABLE_NAME_TEMPLATE = "entries-in-{}-buckets"


class MediaCatalog:
    """A media catalog stored in a folder and populated by `streaming.catalog`.

    `n_buckets` applies only to a new catalog; allow about one bucket per million files.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int = BUCKETS):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        for table_path in glob_paths(
            spark, f"{not_a_glob(self.folder)}/{_TABLE_NAME_TEMPLATE.format('*')}"
        ):
            n_buckets = int(table_path.split("-")[-2])
        self.n_buckets = n_buckets
        location = f"{self.folder}/{_TABLE_NAME_TEMPLATE.format(n_buckets)}"
        self._table = _BucketedTable(
            spark, location, _ENTRIES_SCHEMA, n_buckets=n_buckets
        )

    def entries(self) -> DataFrame:
        """Return all catalog entries as `(kind, path, modified_at, place)`."""
        if not exists(self.spark, self._table.folder):
            raise FileNotFoundError(f"{self.folder} holds no catalog.")
        return self._table.read()

    def add(self, entries_df: DataFrame, tag: str) -> None:
        """Append entries exactly once, using `tag` as the idempotency key."""
        self._table.append(entries_df, tag)

    def compact(self) -> None:
        """Compact the files that `add` wrote to each bucket. Requires exclusive catalog access."""
        self._table.replace(self.entries().distinct())

    def look_up(self, kind: str, paths_df: DataFrame) -> DataFrame:
        """Return `(path, modified_at, place)` for each distinct path in single-column `paths_df`.

        Paths missing from the catalog have a null `place`. Duplicate entries resolve to the latest.
        """
        lookup = Demand(paths_df.toDF("path").dropna().distinct(), "path")
        keys_df = lookup.rows.hint(
            "broadcast" if lookup.observed["small"] else "shuffle_hash"
        )
        entries_df = lookup.pruned(self.entries().where(F.col("kind") == kind))
        latest = F.max(F.struct("modified_at", "place")).alias("latest")
        matched_df = (
            entries_df.join(keys_df, "path", "left_semi").groupBy("path").agg(latest)
        )
        return lookup.rows.join(matched_df, "path", "left").select("path", "latest.*")

    def missing(self, kind: str, paths_df: DataFrame) -> DataFrame:
        """Return `(path, reason)` for each path in `paths_df` that is not in the catalog."""
        missing_df = self.look_up(kind, paths_df).where("place IS NULL")
        return missing_df.selectExpr("path", "'not_in_catalog' AS reason")

    def fetch(self, kind: str, paths_df: DataFrame) -> DataFrame:
        """Return `(path, modified_at, address, content, problem)` for each distinct path.

        If `content` is null, `problem` is 'not_in_catalog', or 'vanished' for a deleted file.
        """
        fetched_df = read_contents(
            self.look_up(kind, paths_df).withColumn("address", address())
        )
        problem_sql = """CASE WHEN address IS NULL THEN 'not_in_catalog'
                          WHEN content IS NULL THEN 'vanished' END"""
        return fetched_df.withColumn("problem", F.expr(problem_sql))


@dataclass(frozen=True)
class _BucketedTable(OutputTable):
    """An output table bucketed by `path`."""

    n_buckets: int = BUCKETS

    def read(self) -> DataFrame:
        with self._declared(self.spark, self.folder) as table_name:
            return self.spark.table(table_name)

    def _write(self, df: DataFrame, folder: str) -> None:
        self._claim(folder)
        repartitioned_df = df.to(StructType.fromDDL(self.schema)).repartition(
            self.n_buckets, "path"
        )
        with self._declared(df.sparkSession, folder) as table_name:
            repartitioned_df.write.insertInto(table_name)

    @contextmanager
    def _declared(self, spark: SparkSession, folder: str) -> Iterator[str]:
        """Temporarily register `folder` as an external table and yield the table name.

        Spark supports bucketing only for named tables. Dropping an external table keeps its files.
        """
        table_name = f"speakerlake_catalog_{uuid.uuid4().hex}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS ('__globPaths__' 'false')
                CLUSTERED BY (path) SORTED BY (path) INTO {self.n_buckets:d} BUCKETS
                LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
