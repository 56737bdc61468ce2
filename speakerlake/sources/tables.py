"""Tables that persist job state between runs, with atomic appends and upserts on plain file storage.

Each write goes to a new `batch=...` subfolder, which is committed once Spark writes its `_SUCCESS`
marker. Readers never see partial writes, and nothing has to be deleted: `superseded` lists the
folders that a retention policy may expire. For results used by other tools, see `sources.outputs`.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speakerlake.session import empty_df
from speakerlake.sources.files import hadoop_path, not_a_glob

# Batch ID format: sequence number, write mode (append or replace), tag hash and random attempt ID.
_COMPLETE_BATCH_PATTERN = re.compile(
    r"/batch=(\d{9}-(?:add|all)-[0-9a-f]*-[0-9a-f]+)/_SUCCESS"
)

# Tables of audio or whole files use small row groups so that each fits in memory when decompressed.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary#audio": "false",
    "parquet.enable.dictionary#content": "false",
}


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table, partitioned by a `batch` column that sorts in write order."""

    spark: SparkSession
    folder: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Append rows and return their batch ID. Skips the write if `tag` is already committed."""
        return self._write(df, "add", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> str:
        """Like `append`, but replace all existing rows."""
        return self._write(df, "all", tag)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, defaulting to the active ones."""
        schema = f"{self.schema}, batch string"
        paths = [
            self.path(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(not_a_glob, paths))

    def latest(self, *key_columns: str) -> DataFrame:
        """Return the latest row for each key, which gives `append` upsert semantics.

        Keys must be unique within a batch.
        """
        batches = self.batches()
        df = self.read(batches)
        if len(batches) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*key_columns).orderBy(F.desc("batch"))
            )
            df = df.withColumn("_age", row_number).where("_age = 1").drop("_age")
        return df.drop("batch")

    def compact(self, *key_columns: str, max_batches: int = 1) -> None:
        """Compact the upserts into one batch if the table has more than `max_batches`."""
        if len(self.batches()) > max_batches:
            self.replace(self.latest(*key_columns))

    def batches(self) -> list[str]:
        """Return the active batch IDs, oldest first."""
        committed = self._complete()
        return committed[
            max((i for i, b in enumerate(committed) if "-all-" in b), default=0) :
        ]

    def superseded(self) -> list[str]:
        """Return the folders of batches made obsolete by a later `replace`."""
        return [
            self.path(batch)
            for batch in sorted({*self._complete()} - {*self.batches()})
        ]

    def find(self, tag: str) -> str | None:
        """Return the ID of the committed batch written with `tag`, or None."""
        return next(
            (b for b in self._complete() if b.split("-")[2] == _hash_tag(tag)), None
        )

    def path(self, batch: str) -> str:
        return f"{self.folder}/batch={batch}"

    def _write(self, df: DataFrame, mode: str, tag: str | None) -> str:
        if tag and (existing_batch := self.find(tag)):
            return existing_batch
        sequence_no = 1 + max(
            (int(batch.split("-")[0]) for batch in self._complete()), default=0
        )
        batch = f"{sequence_no:09d}-{mode}-{_hash_tag(tag) if tag else ''}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.options).parquet(self.path(batch))
        return batch

    def _complete(self) -> list[str]:
        fs, marker_glob = hadoop_path(
            self.spark, f"{not_a_glob(self.folder)}/batch=*/_SUCCESS"
        )
        # Fetch the paths from the JVM as one string; a list would take several Py4J calls per batch.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(marker_glob))
        return sorted(
            _COMPLETE_BATCH_PATTERN.findall(
                apache.commons.lang3.ArrayUtils.toString(paths)
            )
        )


def _hash_tag(tag: str) -> str:
    return hashlib.sha256(tag.encode()).hexdigest()[:16]
