"""Versioned, content-addressed packages of model and training data files."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.operators.hash_trees import fingerprint, compute_fingerprint
from speakerlake.operators.joins import (
    Demand,
    broadcast_if_small,
    keep_listed,
    checkpoint_with_metrics,
    allow_skew_join,
)
from speakerlake.operators.manifests import build_manifest
from speakerlake.operators.versions import resolve_versions
from speakerlake.session import local_table, single_row_df, run_concurrently
from speakerlake.sources import schemas
from speakerlake.sources.in_place import as_stored, read_contents, with_file_location
from speakerlake.sources.tables import LARGE_ROW_PARQUET_OPTIONS, BatchTable


class UnknownVersionError(LookupError):
    """Raised when the package does not exist or the hash was never pushed to it."""


class PackageSource(ABC):
    """Base class for reading package versions."""

    @property
    @abstractmethod
    def versions(self) -> DataFrame:
        """One row per push: `package`, `top_hash`, `created_at` and `message`."""

    @property
    @abstractmethod
    def entries(self) -> DataFrame:
        """One row per file of a version: `top_hash`, `logical_key`, `size` and `sha256`."""

    @abstractmethod
    def files_of(
        self, selected_versions: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        """Join `selected_versions` to their files on `top_hash`.

        `key_filter` is an optional predicate on `logical_key`. The added columns are `logical_key`,
        the recorded `size` and `sha256`, and `content`.
        """

    def resolve(self, package: str, top_hash: str | None = None) -> str:
        """Validate and return `top_hash`, or return the package's latest hash if it is omitted."""
        pushes = self.versions.where(F.col("package") == package)
        if top_hash is not None:
            pushes = pushes.where(F.col("top_hash") == top_hash)
        resolved = resolve_versions(pushes).first()
        if resolved is None:
            raise UnknownVersionError(
                f"Package {package!r} has no version {top_hash or 'yet'}."
            )
        return resolved.top_hash

    def version(self, package: str, top_hash: str | None = None) -> DataFrame:
        """Return the result of `resolve` as a single-row `(package, top_hash)` DataFrame."""
        resolved_hash = self.resolve(package, top_hash)
        return single_row_df(
            self.versions.sparkSession, package=package, top_hash=resolved_hash
        )


class PackageTables(PackageSource):
    """A read-only store backed by a table of pushes and a table of files with their content."""

    def __init__(self, versions: DataFrame, files: DataFrame):
        self._versions = versions
        self._files = files

    @property
    def versions(self) -> DataFrame:
        return self._versions

    @property
    def entries(self) -> DataFrame:
        return self._files.drop("content")

    def files_of(
        self, selected_versions: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        files = self._files if key_filter is None else self._files.where(key_filter)
        version_lookup = Demand(selected_versions, "top_hash")
        files = version_lookup.pruned(files)
        if (
            version_lookup.is_light
            or "place" not in (with_location := with_file_location(files)).columns
        ):
            return version_lookup.join(files)
        return read_contents(
            version_lookup.rows.join(with_location.drop("content"), "top_hash")
        )


class PackageStore(PackageSource):
    """A writable store backed by three Parquet tables under one folder.

    `contents` holds the deduplicated file contents, `manifests` lists the files of every version,
    and `history` lists the pushes. They are written in that order, so a version is never visible
    before it is complete, and an interrupted push can be retried safely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.contents = BatchTable(
            spark,
            f"{folder}/contents",
            "sha256 string, size bigint, content binary",
            options=LARGE_ROW_PARQUET_OPTIONS,
        )
        self.manifests = BatchTable(
            spark, f"{folder}/manifests", f"{schemas.MANIFEST}, content_batch string"
        )
        self.history = BatchTable(
            spark,
            f"{folder}/history",
            f"""{schemas.VERSIONS}, details string, n_files bigint, total_bytes bigint,
                new_content_batch string""",
        )

    @property
    def versions(self) -> DataFrame:
        """The push history, with `version_no` numbering the `publish` calls from 1."""
        version_no = F.substring_index("batch", "-", 1).cast("int")
        return self.history.read().withColumn("version_no", version_no).drop("batch")

    @property
    def entries(self) -> DataFrame:
        """Manifest entries, deduplicated because re-pushing a version writes its manifest again."""
        return self.manifests.read().drop("content_batch", "batch").distinct()

    def files_of(
        self, selected_versions: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        version_lookup = Demand(selected_versions, "top_hash")
        entries = version_lookup.pruned(self.manifests.read().drop("batch"))
        entries = version_lookup.rows.join(
            entries if key_filter is None else entries.where(key_filter), "top_hash"
        )
        entry_lookup = Demand(
            entries.dropDuplicates([*selected_versions.columns, "logical_key"]),
            "sha256",
            batches="collect_set(content_batch)",
        )
        contents = as_stored(
            self.contents.read(entry_lookup.observed["batches"]), self.contents.folder
        )
        contents = (
            entry_lookup.pruned(contents)
            .withColumnRenamed("batch", "content_batch")
            .drop("size")
        )
        if (
            entry_lookup.is_light
            or "place" not in (with_location := with_file_location(contents)).columns
        ):
            return entry_lookup.left_join(contents, also_on=["content_batch"]).drop(
                "content_batch"
            )
        joined = entry_lookup.rows.join(
            with_location.drop("content"), ["sha256", "content_batch"], "left"
        )
        return read_contents(joined.drop("content_batch"))

    def publish(self, files: DataFrame, pushes: DataFrame) -> DataFrame:
        """Add one version to each package in `pushes` and return the new history rows.

        `files` has `package`, `logical_key` and `content`; `pushes` has `package`, `message` and
        optionally `details`, a JSON string. Files are hashed in place, and only contents that are
        new to the store are copied. If each file has a `place`, as provided by `select_folders`,
        the copy never requires a shuffle.
        """
        existing = (
            self.contents.read()
            .groupBy("sha256")
            .agg(F.min("batch").alias("content_batch"))
        )
        input_columns = {"package", "logical_key", "content", "place"}
        manifest = build_manifest(
            files.select(*(c for c in files.columns if c in input_columns))
        )
        entries, metrics = checkpoint_with_metrics(
            manifest.join(allow_skew_join(existing), "sha256", "left")
        )
        if metrics["small"]:
            entries = entries.drop("place")

        hashed_pushes = pushes.join(
            fingerprint(entries, ["package"]), "package", "left"
        ).select(
            *pushes.columns,
            F.coalesce("fingerprint", F.lit(compute_fingerprint([]))).alias("top_hash"),
            F.zeroifnull("n_files").alias("n_files"),
            F.zeroifnull("total_bytes").alias("total_bytes"),
        )
        versions, new_batch = run_concurrently(
            self.spark,
            lambda: broadcast_if_small(hashed_pushes),
            lambda: self.contents.append(_select_new_contents(entries, files)),
        )
        entries_with_batch = _with_content_batch(
            entries, self.contents.read([new_batch])
        )
        self.manifests.append(
            entries_with_batch.join(versions, "package").select(
                "top_hash", "logical_key", "size", "sha256", "content_batch"
            )
        )
        return self.history.read([self._record(versions, new_batch)]).drop("batch")

    def publish_files(self, files: Mapping[str, bytes], push: DataFrame) -> str:
        """Publish a few in-memory files, keyed by logical key, as one push and return its hash.

        Only these files' digests are looked up, so the store's size has little effect on cost.
        """
        digests = {
            key: hashlib.sha256(content).hexdigest() for key, content in files.items()
        }
        entries = [(key, len(files[key]), digest) for key, digest in digests.items()]
        existing = self.contents.read().where(F.col("sha256").isin(*digests.values()))
        batch_by_digest = dict(existing.select("sha256", "batch").collect())
        row_by_digest = {
            digest: (digest, size, files[key]) for key, size, digest in entries
        }
        rows = [
            row
            for digest, row in row_by_digest.items()
            if digest not in batch_by_digest
        ]
        new_batch = self.contents.append(
            local_table(self.spark, rows, self.contents.schema)
        )

        top_hash = compute_fingerprint(entries)
        rows = [
            (top_hash, *entry, batch_by_digest.get(entry[-1], new_batch))
            for entry in entries
        ]
        self.manifests.append(local_table(self.spark, rows, self.manifests.schema))
        size_exprs = (
            f"{len(files)}L AS n_files",
            f"{sum(map(len, files.values()))}L AS total_bytes",
        )
        self._record(
            push.selectExpr("*", f"'{top_hash}' AS top_hash", *size_exprs), new_batch
        )
        return top_hash

    def publish_one(self, files: DataFrame, package: str, message: str) -> str:
        """Publish `(logical_key, content)` rows as a version of `package`, and return its hash."""
        push = single_row_df(self.spark, package=package, message=message)
        return (
            self.publish(files.withColumn("package", F.lit(package)), push)
            .first()
            .top_hash
        )

    def growth(self) -> DataFrame:
        """Return each push with the `n_new_contents` and `new_bytes` its `publish` call added."""
        batch_stats = (
            self.contents.read()
            .groupBy(F.col("batch").alias("new_content_batch"))
            .agg(F.count("*").alias("n_new_contents"), F.sum("size").alias("new_bytes"))
        )
        return self.versions.join(batch_stats, "new_content_batch", "left").fillna(0)

    def _record(self, versions: DataFrame, new_batch: str) -> str:
        audit_columns = {
            "created_at": F.current_timestamp(),
            "new_content_batch": F.lit(new_batch),
        }
        return self.history.append(versions.withColumns(audit_columns))


def _select_new_contents(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the deduplicated contents missing from the store, with digests recomputed on read."""
    source_key = ["place"] if "place" in entries.columns else ["package", "logical_key"]
    missing_by_digest = entries.where("content_batch IS NULL").groupBy("sha256")
    sources = missing_by_digest.agg(
        F.min(F.struct(*source_key)).alias("source")
    ).select("source.*")
    new_contents = (
        read_contents(sources)
        if source_key == ["place"]
        else keep_listed(files, sources)
    )
    return new_contents.selectExpr(
        "sha2(content, 256) AS sha256", "bigint(length(content)) AS size", "content"
    )


def _with_content_batch(entries: DataFrame, new_contents: DataFrame) -> DataFrame:
    """Fill null `content_batch` values from `new_contents`, failing if any has no match."""
    batch_expr = """coalesce(content_batch, batch,
        raise_error(concat('File changed or vanished during the push: ', logical_key)))"""
    joined = entries.join(new_contents.select("sha256", "batch"), "sha256", "left")
    return joined.withColumn("content_batch", F.expr(batch_expr))
