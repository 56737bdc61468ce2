"""Fetch speaker models from a package store, as files or as scorers."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.documents import parse_linear_model
from speakerlake.functions.paths import (
    MODEL_FILE,
    MODEL_FOLDER,
    PIPELINE_FILE,
    PULL_MARKER_FILE,
    is_model_package,
    package_instance,
)
from speakerlake.operators.manifests import in_folder, is_intact, select_prefix
from speakerlake.operators.pipelines import PipelineScorer, SpeakerPipeline
from speakerlake.operators.scoring import LinearScorer, Scorer, SingleModelScorer
from speakerlake.operators.versions import resolve_versions, to_package_pins
from speakerlake.plans.snapshots import find_corrupt_files, write_verified_files
from speakerlake.scratch import checkpoint, checkpoint_and_observe, new_scratch_path
from speakerlake.session import local_table, single_row_df, run_concurrently
from speakerlake.sources.archive import Archive
from speakerlake.sources.files import resolve_folder, read_files_by_path, qualify_path
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.retries import retry_on_storage_errors
from speakerlake.sources.store import PackageSource, UnknownVersionError
from speakerlake.sources.tables import BatchTable

log = logging.getLogger(__name__)

# Exceptions that MLlib's loaders raise for an incomplete or corrupt model folder.
_PIPELINE_LOAD_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    PySparkException,
    Py4JJavaError,
)


def resolve_instance_versions(
    archive: Archive, model_hash: str | None = None
) -> DataFrame:
    """Return `(package, top_hash)` for each instance's pinned model, or its latest if unpinned.

    `model_hash` overrides both, and limits the result to the instances it was pushed to.
    """
    versions = archive.store.versions.where(is_model_package())
    if model_hash is None:
        return resolve_versions(versions, to_package_pins(archive.pins))
    versions = versions.where(F.col("top_hash") == model_hash)
    if versions.isEmpty():
        raise UnknownVersionError(f"No model package has the version {model_hash}.")
    return resolve_versions(versions)


def load_models(
    store: PackageSource,
    versions: DataFrame,
    model_folder: str = MODEL_FOLDER,
    cache_folder: str | None = None,
) -> DataFrame:
    """Return the rows of `versions` that have a valid linear model, adding a `model` column.

    If `cache_folder` is set, only versions not cached by an earlier run are fetched from the store.
    """
    documents = _fetch_model_documents(store, versions, model_folder, cache_folder)
    return _parse_valid_models(documents.where("NOT is_pipeline"), *versions.columns)


def pull_pipelines(
    store: PackageSource,
    versions: DataFrame,
    model_folder: str = MODEL_FOLDER,
    cache_folder: str | None = None,
) -> dict[str, SpeakerPipeline]:
    """Load the MLlib models for the given `(package, top_hash)` versions, keyed by package.

    Versions with a corrupt file or invalid metadata are skipped with a warning. If `cache_folder`
    is set, only versions not cached by an earlier run are fetched from the store.
    """
    spark = versions.sparkSession
    hash_by_package = dict(versions.select("package", "top_hash").collect())
    cache = resolve_folder(
        spark, f"{cache_folder or new_scratch_path(spark, 'models')}/pipelines"
    )
    markers = {
        top_hash: f"{top_hash}/{model_folder}/{PULL_MARKER_FILE}"
        for top_hash in hash_by_package.values()
    }
    if cache_misses := [
        (top_hash,) for top_hash, marker in markers.items() if not cache.has(marker)
    ]:
        uncached_hashes = local_table(spark, cache_misses, "top_hash string")
        target_path = F.concat_ws("/", "top_hash", "logical_key")
        write_results = write_verified_files(
            store.files_of(uncached_hashes, in_folder(model_folder)),
            target_path,
            cache.uri,
        )
        for top_hash, all_intact in (
            write_results.groupBy("top_hash").agg(F.bool_and("intact")).collect()
        ):
            if all_intact:
                cache.write(markers[top_hash], b"")

    def load_pipeline(top_hash: str) -> SpeakerPipeline | None:
        try:
            if not cache.has(markers[top_hash]):
                raise ValueError("Its files are missing or damaged.")
            return SpeakerPipeline.load(
                spark, f"{cache}/{top_hash}/{model_folder}", top_hash
            )
        except ValueError as error:
            log.warning("Version %s holds no usable model. %s", top_hash, error)
            return None

    pipelines = dict(
        zip(
            markers,
            run_concurrently(
                spark, *(partial(load_pipeline, top_hash) for top_hash in markers)
            ),
        )
    )
    return {
        package: pipelines[top_hash]
        for package, top_hash in sorted(hash_by_package.items())
        if pipelines[top_hash]
    }


def load_models_from_folders(folders: DataFrame) -> DataFrame:
    """Return `(package, top_hash, model)` for each folder that contains a valid linear model.

    `folders` has a single column of URIs. The URI is used as `package`, and the SHA-256 digest of
    the model file as `top_hash`.
    """
    files = read_files_by_path(
        folders.toDF("folder").selectExpr(f"folder || '/{MODEL_FILE}'")
    )
    folder = F.expr(f"left(path, length(path) - {len(MODEL_FILE) + 1})")
    documents = files.withColumns(
        {"package": folder, "top_hash": F.sha2("content", 256)}
    )
    return _parse_valid_models(documents, "package", "top_hash")


def load_pipelines_from_folders(folders: DataFrame) -> dict[str, SpeakerPipeline]:
    """Load MLlib models from a single-column DataFrame of distinct folder URIs, keyed by URI.

    Incomplete or corrupt folders are skipped with a warning. Persistent storage errors are raised.
    """
    spark = folders.sparkSession
    uris = sorted(uri for (uri,) in folders.collect())

    def load_pipeline(uri: str) -> SpeakerPipeline | None:
        try:
            return retry_on_storage_errors(
                partial(SpeakerPipeline.load, spark, uri, top_hash=uri)
            )
        except _PIPELINE_LOAD_ERRORS as error:
            log.warning("%s holds no usable model. %s", uri, error)
            return None

    pipelines = run_concurrently(spark, *(partial(load_pipeline, uri) for uri in uris))
    return {uri: pipeline for uri, pipeline in zip(uris, pipelines) if pipeline}


def load_local_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Load one scorer for all instances from a model folder, such as the output of `pull_model`."""
    uri = qualify_path(spark, folder)
    models = load_models_from_folders(single_row_df(spark, folder=uri))
    if resolve_folder(spark, uri).has(PIPELINE_FILE):
        pipelines = {uri: SpeakerPipeline.load(spark, uri, top_hash=uri)}
        return SingleModelScorer(PipelineScorer(pipelines, LinearScorer(models)), uri)
    if models.isEmpty():
        raise FileNotFoundError(f"{folder} holds no well-formed {MODEL_FILE}.")
    return SingleModelScorer(LinearScorer(models), uri)


def load_stored_scorer(
    archive: Archive,
    model_hash: str | None = None,
    model_folder: str = MODEL_FOLDER,
    cache_folder: str | None = None,
) -> LinearScorer | PipelineScorer:
    """Load a scorer with every instance's linear or MLlib model, fetching each model once.

    The load is retried on storage errors.
    """

    def load_scorer() -> LinearScorer | PipelineScorer:
        store = archive.store
        versions = resolve_instance_versions(archive, model_hash)
        documents, counts = checkpoint_and_observe(
            _fetch_model_documents(store, versions, model_folder, cache_folder),
            n_pipelines="count_if(is_pipeline)",
        )
        linear_scorer = LinearScorer(
            _parse_valid_models(documents.where("NOT is_pipeline"), *versions.columns)
        )
        if not counts["n_pipelines"]:
            return linear_scorer
        pipeline_versions = documents.where("is_pipeline")
        return PipelineScorer(
            pull_pipelines(store, pipeline_versions, model_folder, cache_folder),
            linear_scorer,
        )

    return retry_on_storage_errors(load_scorer)


def load_stored_linear_scorer(archive: Archive) -> LinearScorer:
    """Load only the instances' linear models, which can also score precomputed features."""
    return LinearScorer(load_models(archive.store, resolve_instance_versions(archive)))


def pull_model(
    store: PackageSource,
    package: str,
    destination: str,
    top_hash: str | None = None,
    model_folder: str = MODEL_FOLDER,
) -> DataFrame:
    """Download the model folder of a version (the latest by default) to `destination`.

    Raises if the hash is unknown, the version has no such folder, or a file is corrupt.
    """
    files = store.files_of(store.version(package, top_hash), in_folder(model_folder))
    write_results = write_verified_files(
        select_prefix(files, model_folder), F.col("relative_path"), destination
    )
    if write_results.isEmpty():
        raise FileNotFoundError(
            f"That version of {package!r} has no folder {model_folder!r}."
        )
    if corrupt_file := find_corrupt_files(write_results).first():
        raise OSError(
            f"The stored file {corrupt_file.path!r} of {package!r} is damaged."
        )
    return write_results


def pull_instance_models(
    archive: Archive, destination: str, model_folder: str = MODEL_FOLDER
) -> DataFrame:
    """Download each instance's model folder to `{destination}/{instance}` and list the files.

    A missing or corrupt model is recorded in the 'pull' quarantine table and does not block the
    other instances.
    """
    versions = checkpoint(resolve_instance_versions(archive))
    files = select_prefix(
        archive.store.files_of(versions, in_folder(model_folder)), model_folder
    )
    files = files.withColumn("instance", package_instance())
    write_results = write_verified_files(
        files, F.concat_ws("/", "instance", "relative_path"), destination
    )

    unmatched_pins = to_package_pins(archive.pins).join(
        versions, "package", "left_anti"
    )
    versions_without_folder = versions.join(write_results, "package", "left_anti")
    write_quarantine(
        destination,
        "pull",
        pin=unmatched_pins.selectExpr(
            "package || '@' || pinned_hash path", "'unknown_hash' reason"
        ),
        version=versions_without_folder.selectExpr(
            "package || '@' || top_hash path", "'no_folder' reason"
        ),
        file=find_corrupt_files(write_results),
    )
    intact_files = write_results.where("intact")
    return intact_files.select(
        "instance", "relative_path", "top_hash", "size", "sha256"
    )


def _fetch_model_documents(
    store: PackageSource,
    versions: DataFrame,
    model_folder: str,
    cache_folder: str | None,
) -> DataFrame:
    """Join `versions` to their intact model definition files, adding `content` and `is_pipeline`."""
    linear_key, pipeline_key = (
        f"{model_folder}/{name}" for name in (MODEL_FILE, PIPELINE_FILE)
    )
    key_filter = F.col("logical_key").isin(linear_key, pipeline_key)
    if cache_folder is None:
        documents = store.files_of(versions, key_filter).where(is_intact())
    else:
        schema = "top_hash string, logical_key string, content binary"
        cache = BatchTable(versions.sparkSession, cache_folder, schema)
        requested_hashes = versions.select("top_hash").distinct()
        uncached_hashes = requested_hashes.join(
            cache.read().where(key_filter), "top_hash", "left_anti"
        )
        if not uncached_hashes.isEmpty():
            cache.append(store.files_of(uncached_hashes, key_filter).where(is_intact()))
        documents = versions.join(cache.read().where(key_filter), "top_hash")
    is_pipeline = (F.col("logical_key") == pipeline_key).alias("is_pipeline")
    return documents.select(*versions.columns, "content", is_pipeline)


def _parse_valid_models(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    model = F.explode(F.array_compact(F.array(parse_linear_model())))
    return documents.select(*passthrough_columns, model.alias("model"))
