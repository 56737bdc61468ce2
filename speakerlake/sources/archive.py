"""Access to the tables of a meeting archive."""

import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.functions.times import TimeLike, in_time_range
from speakerlake.scratch import scratch_table
from speakerlake.session import run_concurrently
from speakerlake.sources import schemas
from speakerlake.sources.catalog import KIND_BY_TABLE, MediaCatalog
from speakerlake.sources.files import exists, read_files_by_path, read_folder
from speakerlake.sources.folder_source import scan_folder
from speakerlake.sources.in_place import as_stored
from speakerlake.sources.store import PackageSource, PackageTables

TABLE_SCHEMAS = {
    "meeting_sessions": schemas.SESSIONS,
    "transcript_files": schemas.TEXT_FILES,
    "audio_files": schemas.BINARY_FILES,
    "annotation_files": schemas.TEXT_FILES,
    "annotation_archives": schemas.BINARY_FILES,
    "clip_files": schemas.BINARY_FILES,
    "prepared_examples": schemas.EXAMPLES,
    "chunk_scores": schemas.SCORES,
    "package_versions": schemas.VERSIONS,
    "package_files": schemas.PACKAGE_FILES,
    "model_pins": schemas.PINS,
    "speaker_roster": schemas.ROSTER,
    "network_versions": schemas.VERSIONS,
    "network_files": schemas.PACKAGE_FILES,
}


def is_text_table(name: str) -> bool:
    return TABLE_SCHEMAS[name] == schemas.TEXT_FILES


def _table(name: str) -> property:
    return property(lambda archive: archive.table(name), doc=f"The table `{name}`.")


class Archive:
    """A folder with one Parquet table, `{name}.parquet`, for each name in `TABLE_SCHEMAS`.

    A file table may instead be a folder `{name}` of raw files. Tables are loaded lazily, so a job
    needs only those it reads. `with_tables` overrides a table with any DataFrame. If that DataFrame
    scans Parquet files, pass it through `sources.in_place.as_stored` first, or the recordings that
    a job needs will be copied to the scratch folder.

    If a `catalog` is provided, annotation jobs use it to look up transcripts and recordings, and
    never list or scan those tables.
    """

    sessions = _table("meeting_sessions")
    transcripts = _table("transcript_files")
    recordings = _table("audio_files")
    annotations = _table("annotation_files")
    packed_annotations = _table("annotation_archives")
    clips = _table("clip_files")
    examples = _table("prepared_examples")
    scores = _table("chunk_scores")
    versions = _table("package_versions")
    package_files = _table("package_files")
    pins = _table("model_pins")
    roster = _table("speaker_roster")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: PackageSource | None = None,
        catalog: MediaCatalog | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._store = store
        self._catalog = catalog
        self._given: dict[str, DataFrame] = {}
        self._listed: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        if name in self._given:
            return self._given[name]
        if not self.is_loose(name):
            df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
            has_binary_content = "content binary" in TABLE_SCHEMAS[name]
            return as_stored(df, self.path(name)) if has_binary_content else df
        if name not in self._listed:
            self._listed[name] = read_folder(
                self.spark, f"{self.folder}/{name}", is_text_table(name)
            )
        return self._listed[name]

    def files_at(self, name: str, paths_df: DataFrame) -> DataFrame:
        """Return at least the files in `paths_df`, reading raw files by path without a listing."""
        if self._is_catalogued(name) and is_text_table(name):
            fetched_df = self._catalog.fetch(KIND_BY_TABLE[name], paths_df).where(
                "problem IS NULL"
            )
            return scratch_table(
                fetched_df.selectExpr("path", "modified_at", "string(content) content")
            )
        if self._is_catalogued(name):
            return self._catalog.look_up(KIND_BY_TABLE[name], paths_df).dropna(
                subset="place"
            )
        if name in self._given or not self.is_loose(name):
            return self.table(name)
        return read_files_by_path(
            paths_df, f"{self.folder}/{name}", is_text_table(name)
        )

    def files_below(self, name: str, folder: str) -> DataFrame:
        """Return at least the files under `folder`, without listing raw files outside it."""
        if name in self._given or not self.is_loose(name):
            return self.table(name)
        path_filter = F.col("path").startswith(f"{folder}/")
        return scan_folder(
            self.spark, f"{self.folder}/{name}", path_filter, is_text_table(name)
        )

    def is_loose(self, name: str) -> bool:
        """Return whether the table is stored as a folder of raw files."""
        is_file_table = TABLE_SCHEMAS[name] in (
            schemas.TEXT_FILES,
            schemas.BINARY_FILES,
        )
        return is_file_table and exists(self.spark, f"{self.folder}/{name}")

    def path(self, name: str) -> str:
        """Return the path of a Parquet-backed table."""
        return f"{self.folder}/{name}.parquet"

    @property
    def networks(self) -> PackageSource:
        """The package source for neural networks."""
        return PackageTables(
            self.table("network_versions"), self.table("network_files")
        )

    @property
    def store(self) -> PackageSource:
        """The source of models and training data: the configured store, or the package tables."""
        return self._store or PackageTables(self.versions, self.package_files)

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of the archive with the given tables overridden."""
        if unknown := tables.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"An archive has no tables named {sorted(unknown)}.")
        archive_copy = copy.copy(self)
        archive_copy._given = {**self._given, **tables}
        return archive_copy

    def refreshed(self) -> Self:
        """Return a copy of the archive with its cached file listings cleared."""
        archive_copy = copy.copy(self)
        archive_copy._listed = {}
        return archive_copy

    def before(self, cutoff: TimeLike, *names: str) -> Self:
        """Return a copy with the named tables filtered to rows that arrived before `cutoff`."""

        def filter_before_cutoff(df: DataFrame) -> DataFrame:
            arrival_col = "listed_at" if "listed_at" in df.columns else "modified_at"
            return df.where(in_time_range(arrival_col, end=cutoff))

        return self.with_tables(
            **{name: filter_before_cutoff(self.table(name)) for name in names}
        )

    def validate(self, *names: str) -> None:
        """Validate table schemas, since a missing column would otherwise be read as all nulls."""
        run_concurrently(self.spark, *(partial(self._validate, name) for name in names))

    def _validate(self, name: str) -> None:
        if name in self._given:
            df = self._given[name]
        elif self._is_catalogued(name) or self.is_loose(name):
            return
        else:
            df = self.spark.read.parquet(self.path(name))
        if name == "audio_files" and "place" in df.columns:
            df = df.withColumn("content", F.lit(b""))
        actual_types = {field.name: type(field.dataType) for field in df.schema}
        mismatched_cols = [
            f"{field.name} {field.dataType.simpleString()}"
            for field in StructType.fromDDL(TABLE_SCHEMAS[name])
            if actual_types.get(field.name) is not type(field.dataType)
        ]
        if mismatched_cols:
            raise ValueError(
                f"Table {name} lacks the columns: {', '.join(mismatched_cols)}."
            )

    def _is_catalogued(self, name: str) -> bool:
        return (
            self._catalog is not None
            and name in KIND_BY_TABLE
            and name not in self._given
        )
