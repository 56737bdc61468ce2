"""Run the main jobs from a shell or a scheduler: `python -m speakerlake JOB ...`."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from speakerlake.functions.paths import MODEL_FOLDER
from speakerlake.network.finetune import finetune_network
from speakerlake.network.scorer import NETWORK_FILE, NetworkScorer
from speakerlake.operators.features import MelBands
from speakerlake.operators.outcomes import count_outcomes
from speakerlake.operators.pipelines import random_forest
from speakerlake.operators.scoring import Scorer
from speakerlake.plans import (
    annotate,
    backlog,
    collect,
    models,
    prepare,
    rollout,
    snapshots,
    train,
)
from speakerlake.plans.annotate_files import annotate_file
from speakerlake.plans.resample import resample_recordings
from speakerlake.plans.transcript_fields import store_transcript_fields
from speakerlake.plans.version_trees import VersionTrees
from speakerlake.session import build_session
from speakerlake.sources.archive import Archive
from speakerlake.sources.catalog import KIND_BY_TABLE, MediaCatalog
from speakerlake.sources.datasets import read_dataset
from speakerlake.sources.files import exists, read_folder
from speakerlake.sources.store import PackageStore
from speakerlake.streaming.catalog import catalog_archive
from speakerlake.streaming.runner import Pace

_OPTIONS = {
    "archive": {"help": "folder with the archive's tables"},
    "output": {"help": "folder to write to"},
    "store": {"help": "folder of a package store"},
    "package": {"help": "name of the package, such as city_a/model"},
    "instance": {"help": "the council whose sessions and model are meant"},
    "start": {"help": "first time to include, in ISO format and UTC"},
    "end": {"help": "first time to leave out, in ISO format and UTC"},
    "top-hash": {"help": "version to use instead of the pinned or latest one"},
    "model-cache": {"help": "folder that keeps fetched models for later runs"},
    "model-folder": {"help": "folder of a model or neural network that is at hand"},
    "storage": {"help": "folder that keeps a copy of each run's output"},
    "storage-options": {
        "help": "JSON file with the storage's account or endpoint, as Arrow's file system takes it",
        "type": argparse.FileType(encoding="utf-8"),
    },
    "catalog": {"help": "folder of the catalog that says where each media file lies"},
    "tables": {
        "help": "tables of files to follow",
        "nargs": "+",
        "choices": KIND_BY_TABLE,
    },
    "prefix": {"help": "take only the files whose paths begin so", "default": ""},
    "interval": {
        "help": "keep running, and look for files this often, such as '5 minutes'"
    },
    "rate": {
        "help": "sample rate to convert to, in Hz",
        "type": int,
        "default": 16_000,
    },
    "schema": {
        "help": "fields to declare, such as 'sentences array<struct<text string>>'"
    },
    "trees": {"help": "size of the random forest", "type": int, "default": 48},
    "bands": {"help": "number of mel bands", "type": int, "default": MelBands.n_bands},
    "previous-hash": {"help": "version to compare with"},
    "transcript": {"help": "path of the transcript, in the archive if there is one"},
    "audio": {"help": "path of the recording, in the archive if there is one"},
    "destination": {
        "help": "path for the annotated transcript, below any output folder"
    },
    "waves": {"help": "how often to store progress", "type": int, "default": 10},
    "run-no": {"help": "a number that rises with each scheduled run", "type": int},
    "root": {"help": "folder that the --folders lie in"},
    "folders": {"help": "folders to publish, relative to --root", "nargs": "+"},
    "revision": {"help": "code revision that produced the data"},
    "dry-run": {"help": "only write the manifest, to --output", "action": "store_true"},
    "conversations": {"help": "take clips of these conversations only", "nargs": "+"},
    "data-package": {
        "help": "take the clips from this package instead of the working folder"
    },
    "data-hash": {"help": "version of --data-package instead of its latest"},
    "equalize": {
        "help": "give the labels of a split equal counts",
        "action": "store_true",
    },
    "dataset": {"help": "folder of a prepared dataset"},
    "model-name": {
        "help": "name of the model's folder in a version",
        "default": MODEL_FOLDER,
    },
    "conf": {
        "help": "a Spark setting as NAME=VALUE; may be repeated",
        "action": "append",
    },
    "n": {"help": "how many to list; 0 lists all", "type": int, "default": 10},
}


def annotate_sessions(spark: SparkSession, args: argparse.Namespace) -> str:
    """Annotate the sessions in a date range; print the path of the results table."""
    return annotate.annotate_sessions(
        _archive(spark, args),
        args.output,
        *(args.instance, args.start, args.end),
        _load_local_scorer(spark, args) or args.top_hash,
        args.storage,
        args.model_cache,
        model_name=args.model_name,
        storage_options=args.storage_options and json.load(args.storage_options),
    ).results_path


def annotate_transcript(spark: SparkSession, args: argparse.Namespace) -> str:
    """Annotate one transcript; print the output path."""
    outcome = annotate.annotate_transcript(
        _archive(spark, args),
        args.instance,
        args.transcript,
        args.audio,
        args.output,
        args.destination,
        _load_local_scorer(spark, args) or args.top_hash,
        args.storage,
        args.model_cache,
        args.model_name,
        args.storage_options and json.load(args.storage_options),
    )
    if outcome.error:
        raise SystemExit(f"{args.transcript}: {outcome.error}")
    return f"{args.output}/{outcome.annotated_transcript_path}"


def annotate_files(spark: SparkSession, args: argparse.Namespace) -> str:
    """Annotate a standalone transcript file using its audio file; print the output path."""
    scorer = _load_local_scorer(spark, args)
    outcome = annotate_file(
        spark, args.transcript, args.audio, scorer, args.destination
    )
    if outcome.error:
        raise SystemExit(f"{args.transcript}: {outcome.error}")
    return outcome.annotated_transcript_path


def collect_runs(spark: SparkSession, args: argparse.Namespace) -> str:
    """Consolidate the stored annotation runs into one sentences table; print its path."""
    collect.collect_runs(spark, args.storage, args.output)
    return f"{args.output}/sentences"


def annotate_backlog(spark: SparkSession, args: argparse.Namespace) -> str:
    """Annotate the whole archive, resuming where the previous run stopped."""
    outcomes_df = backlog.annotate_resumably(
        _archive(spark, args), args.output, args.waves
    )
    return count_outcomes(outcomes_df).first().summary


def annotate_new(spark: SparkSession, args: argparse.Namespace) -> str:
    """Incrementally annotate new sessions and retry failed ones."""
    outcomes_df = backlog.annotate_incrementally(
        _archive(spark, args), args.output, args.run_no
    )
    return count_outcomes(outcomes_df).first().summary


def catalog_media(spark: SparkSession, args: argparse.Namespace) -> str:
    """Register new media files in a catalog; print the catalog path."""
    archive = Archive(spark, args.archive)
    catalog = MediaCatalog(spark, args.catalog)
    tables = args.tables or tuple(KIND_BY_TABLE)
    stream_config = Pace(args.interval)
    catalog_archive(
        archive, catalog, tables, args.prefix, stream_config
    ).awaitTermination()
    return args.catalog


def resample(spark: SparkSession, args: argparse.Namespace) -> str:
    """Resample all recordings to mono at one sample rate; print the recordings table path."""
    resample_recordings(Archive(spark, args.archive).recordings, args.rate, args.output)
    return f"{args.output}/recordings"


def read_transcripts(spark: SparkSession, args: argparse.Namespace) -> str:
    """Parse all transcripts into a table with a custom schema; print its path."""
    store_transcript_fields(
        Archive(spark, args.archive).transcripts, args.schema, args.output
    )
    return f"{args.output}/transcripts"


def snapshot(spark: SparkSession, args: argparse.Namespace) -> str:
    """Publish training data folders as a package version; print its hash."""
    files_df = read_folder(spark, args.root)
    store = PackageStore(spark, args.store)
    return snapshots.snapshot_training_data(
        files_df,
        args.folders,
        store,
        args.package,
        args.revision,
        args.dry_run,
        args.output or ".",
    )


def prepare_dataset(spark: SparkSession, args: argparse.Namespace) -> str:
    """Prepare a training dataset; print its path."""
    archive = _archive(spark, args)
    return prepare.prepare_dataset(
        archive,
        args.output,
        args.conversations,
        _get_data_version(archive, args),
        args.equalize,
    ).folder


def train_and_evaluate(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train, evaluate and publish a model; print its hash."""
    store = PackageStore(spark, args.store)
    return train.train_and_evaluate(
        args.dataset, store, args.package, args.model_name, report_folder=args.output
    )


def prepare_train_evaluate(spark: SparkSession, args: argparse.Namespace) -> str:
    """Prepare a dataset and then train, evaluate and publish a model; print its hash."""
    store = PackageStore(spark, args.store)
    archive = Archive(spark, args.archive, store)
    version = _get_data_version(archive, args)
    return train.prepare_train_evaluate(
        archive,
        args.output,
        store,
        args.package,
        version,
        args.equalize,
        args.model_name,
    )


def roll_out(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train and publish a random forest on mel features per instance, then annotate the archive."""
    archive = Archive(spark, args.archive)
    store = PackageStore(spark, args.store)
    dataset = args.dataset or archive.examples
    forest = random_forest(args.trees)
    result = rollout.roll_out(
        archive, dataset, forest, store, args.output, MelBands(args.bands)
    )
    return result.run.summary


def finetune(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fine-tune a pretrained network on a dataset, evaluate and publish it; print its hash."""
    examples = read_dataset(spark, args.dataset)
    store = PackageStore(spark, args.store)
    return finetune_network(
        examples, args.model_folder, args.output, store, args.package, args.model_name
    )


def pull_model(spark: SparkSession, args: argparse.Namespace) -> str:
    """Download a model folder; print its version hash."""
    store = _archive(spark, args).store
    pulled_df = models.pull_model(
        store, args.package, args.output, args.top_hash, args.model_name
    )
    return pulled_df.first().top_hash


def list_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest versions of a package with their messages."""
    versions_df = snapshots.list_versions(
        _archive(spark, args).store, args.package, args.n
    )
    for version in versions_df.select("line").toLocalIterator():
        print(version.line)


def diff_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the files that differ between two versions, storing their hash trees in --output."""
    trees = VersionTrees(spark, args.output)
    store = _archive(spark, args).store
    changes_df = trees.diff_stored(
        store, args.package, args.previous_hash, args.top_hash
    )
    for row in changes_df.orderBy("logical_key").toLocalIterator():
        print(row.change, row.logical_key)


# Each entry is (job, required options, optional options).
_JOBS = (
    (
        annotate_sessions,
        "archive output",
        "instance start end store top-hash model-name model-cache model-folder catalog "
        "storage storage-options",
    ),
    (
        annotate_transcript,
        "archive output instance transcript audio",
        "destination store top-hash model-name model-cache model-folder catalog "
        "storage storage-options",
    ),
    (annotate_files, "transcript audio model-folder", "destination"),
    (collect_runs, "storage output", ""),
    (annotate_backlog, "archive output", "store catalog waves"),
    (annotate_new, "archive output run-no", "store catalog"),
    (catalog_media, "archive catalog", "tables prefix interval"),
    (resample, "archive output", "rate"),
    (read_transcripts, "archive output schema", ""),
    (snapshot, "root folders store package revision", "dry-run output"),
    (
        prepare_dataset,
        "archive output",
        "conversations store data-package data-hash equalize",
    ),
    (train_and_evaluate, "dataset store package", "model-name output"),
    (
        prepare_train_evaluate,
        "archive output store package",
        "data-package data-hash equalize model-name",
    ),
    (roll_out, "archive output store", "dataset trees bands"),
    (finetune, "dataset model-folder output store package", "model-name"),
    (pull_model, "package output", "archive store top-hash model-name"),
    (list_versions, "package", "archive store n"),
    (diff_versions, "package previous-hash top-hash output", "archive store"),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="speakerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, required, optional in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in f"{required} {optional} conf".split():
            subparser.add_argument(
                f"--{name}", required=name in required.split(), **_OPTIONS[name]
            )
    args = parser.parse_args(argv)
    if "store" in args and not (vars(args).get("archive") or args.store):
        parser.error("give --archive or --store")
    if vars(args).get("data_hash") and not args.data_package:
        parser.error("--data-hash needs --data-package")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("speakerlake").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf or ())
    if result := args.job(
        SparkSession.getActiveSession() or build_session(None, spark_conf), args
    ):
        print(result)


def _archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    """Build the archive from CLI arguments; `--store` overrides its package tables."""
    store = PackageStore(spark, args.store) if args.store else None
    catalog = MediaCatalog(spark, args.catalog) if vars(args).get("catalog") else None
    return Archive(spark, args.archive or "", store, catalog)


def _load_local_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer | None:
    if not args.model_folder:
        return None
    if exists(spark, f"{args.model_folder}/{NETWORK_FILE}"):
        return NetworkScorer.from_folder(spark, args.model_folder)
    return models.load_local_scorer(spark, args.model_folder)


def _get_data_version(
    archive: Archive, args: argparse.Namespace
) -> prepare.DataVersion | None:
    if not args.data_package:
        return None
    return prepare.DataVersion(archive.store, args.data_package, args.data_hash)
