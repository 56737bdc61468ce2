"""Run network inference on audio slices.

Each Python worker loads a network lazily and caches it for all later tasks and jobs of the same
scorer. Network files are broadcast to the executors if their total size is within the broadcast
limit; otherwise they are read from shared storage, still once per worker.
"""

import json
from collections.abc import Callable
from functools import partial
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.functions.paths import (
    MODEL_FOLDER,
    MODEL_PACKAGE_SUFFIX,
    NETWORK_PACKAGE_SUFFIX,
    PULL_MARKER_FILE,
)
from speakerlake.network.devices import get_task_gpu
from speakerlake.network.layers import SAMPLE_RATE, Network, iter_waveform_batches
from speakerlake.operators.features import Encoder, encode_batch, cache_encoder_loader
from speakerlake.operators.joins import (
    BROADCAST_LIMIT_CONF,
    broadcast_if_small,
    get_int_conf,
)
from speakerlake.operators.scoring import Scorer, SingleModelScorer
from speakerlake.operators.versions import resolve_versions
from speakerlake.plans.models import pull_model
from speakerlake.plans.snapshots import find_corrupt_files, write_verified_files
from speakerlake.scratch import checkpoint_and_observe
from speakerlake.session import single_row_df
from speakerlake.sources.files import (
    listing_to_files,
    stat_files,
    read_files_by_path,
    qualify_path,
)
from speakerlake.sources.reports import write_quarantine
from speakerlake.sources.storage import NO_ROOT, Folder
from speakerlake.sources.store import PackageSource

NETWORK_FILE = "network.json"
ONNX_FILE = "network.onnx"

_CHUNKS_PER_CALL = 2048
_PREDICTION_SCHEMA = "probabilities array<double>, failure string"


class NetworkScorer:
    """Scores each row with its package's network, given `(package, top_hash, folder)` rows.

    `folder` is a URI, and is ignored unless its network has a non-empty list of distinct labels.
    Rows without a network fall back to the `others` scorer, if any, in the same pass over the audio.
    """

    def __init__(self, networks: DataFrame, others: Scorer | None = None):
        self._others = others
        with_paths = networks.withColumn("path", F.expr(f"folder || '/{NETWORK_FILE}'"))
        documents = read_files_by_path(with_paths.select("path"), as_text=True)
        labels = F.sort_array(F.from_json("content", "labels array<string>")["labels"])
        with_labels = with_paths.join(
            documents.select("path", labels.alias("labels")), "path"
        )
        has_valid_labels = (
            "size(labels) > 0 AND array_distinct(array_compact(labels)) = labels"
        )
        self._networks = broadcast_if_small(with_labels.where(has_valid_labels))
        make_predictor = partial(_make_predict_fn, _broadcast_networks(networks))
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
        self._predict = predict_batch_udf(
            make_predictor,
            return_type=StructType.fromDDL(_PREDICTION_SCHEMA),
            batch_size=_CHUNKS_PER_CALL,
        ).asNondeterministic()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, top_hash: str | None = None
    ) -> Scorer:
        """Create a scorer that applies the network in `folder` to the sessions of every instance."""
        uri = qualify_path(spark, folder)
        scorer = cls(
            single_row_df(spark, package=uri, top_hash=top_hash or uri, folder=uri)
        )
        if scorer._networks.isEmpty():
            raise ValueError(
                f"{NETWORK_FILE} in {folder} must list one or more distinct labels."
            )
        return SingleModelScorer(scorer, uri)

    @classmethod
    def from_store(
        cls,
        store: PackageSource,
        package: str,
        cache_folder: str,
        top_hash: str | None = None,
        model_name: str = MODEL_FOLDER,
    ) -> Scorer:
        """Load the given or latest version, pulling it into `cache_folder` on a cache miss."""
        spark = store.versions.sparkSession
        top_hash = store.resolve(package, top_hash)
        folder = qualify_path(spark, f"{cache_folder}/{top_hash}/{model_name}")
        if not Folder(folder).has(PULL_MARKER_FILE):
            pull_model(store, package, folder, top_hash, model_name)
            Folder(folder).write(PULL_MARKER_FILE, b"")
        return cls.from_folder(spark, folder, top_hash)

    @classmethod
    def per_instance(
        cls, store: PackageSource, cache_folder: str, model_name: str = MODEL_FOLDER
    ) -> Scorer:
        """Load each instance's latest version of `{instance}/network`, if all its files are intact.

        Corrupt files are listed in the 'networks' quarantine table under `cache_folder`.
        """
        root = qualify_path(store.versions.sparkSession, cache_folder)
        network_versions = store.versions.where(
            F.col("package").endswith(NETWORK_PACKAGE_SUFFIX)
        )
        files = store.files_of(resolve_versions(network_versions))
        write_results = write_verified_files(
            files, F.concat_ws("/", "top_hash", "logical_key"), root
        )
        write_quarantine(root, "networks", file=find_corrupt_files(write_results))
        versions = write_results.groupBy("package", "top_hash").agg(
            F.bool_and("intact").alias("whole")
        )
        package = F.regexp_replace(
            "package", rf"{NETWORK_PACKAGE_SUFFIX}\z", MODEL_PACKAGE_SUFFIX
        )
        folder = F.concat_ws("/", F.lit(root), "top_hash", F.lit(model_name))
        intact_versions = versions.where("whole").select(package, "top_hash", folder)
        return cls(intact_versions.toDF("package", "top_hash", "folder"))

    def with_model_hash(self, df: DataFrame) -> DataFrame:
        hashes = self._networks.selectExpr("package", "top_hash AS _hash")
        if self._others is None:
            return df.join(hashes, "package", "left").withColumnRenamed(
                "_hash", "model_hash"
            )
        with_hashes = self._others.with_model_hash(df.join(hashes, "package", "left"))
        return with_hashes.withColumn(
            "model_hash", F.coalesce("_hash", "model_hash")
        ).drop("_hash")

    def score(self, slices: DataFrame) -> DataFrame:
        networks = self._networks.selectExpr(
            "package", "folder AS _folder", "labels AS _labels"
        )
        audio_cols = "pcm", F.zeroifnull("sample_rate"), F.zeroifnull("channels")
        predictions = slices.join(networks, "package", "left").withColumn(
            "_prediction", self._predict("_folder", *audio_cols)
        )
        probabilities = F.expr(
            "if(size(_prediction.probabilities) > 0, _prediction.probabilities, NULL)"
        )
        output_cols = {
            "labels": F.col("_labels"),
            "features": probabilities,
            "probabilities": probabilities,
            "failure": F.expr("nullif(_prediction.failure, '')"),
        }
        if self._others is not None:
            use_fallback = F.col("_folder").isNull()
            fallback_input = predictions.withColumn(
                "pcm", F.when(use_fallback, F.col("pcm"))
            )
            predictions = self._others.score(fallback_input)
            output_cols = {
                c: F.when(use_fallback, F.col(c)).otherwise(expr)
                for c, expr in output_cols.items()
            }
        temp_cols = "_folder", "_labels", "_prediction"
        return predictions.withColumns(output_cols).drop("pcm", "channels", *temp_cols)


def load_network(read: Callable[[str], bytes | None], folder: str) -> Encoder:
    """Load the network in `folder` as an encoder that returns probabilities in sorted label order."""
    document = json.loads(read(f"{folder}/{NETWORK_FILE}"))
    labels = document["labels"]
    graph = read(f"{folder}/{ONNX_FILE}")
    use_numpy = graph is None or ("layers" in document and not find_spec("onnxruntime"))
    classify = (
        Network.from_document(document).classify
        if use_numpy
        else _make_onnx_runner(graph)
    )

    def predict_probabilities(waveforms: np.ndarray) -> np.ndarray:
        probabilities = classify(waveforms)
        if (
            probabilities.shape != (len(waveforms), len(labels))
            or not np.isfinite(probabilities).all()
        ):
            raise ValueError(
                "The network must give one finite probability for each label."
            )
        return probabilities[:, sorted(range(len(labels)), key=labels.__getitem__)]

    return make_waveform_encoder(
        predict_probabilities, document.get("sample_rate", SAMPLE_RATE)
    )


def make_waveform_encoder(
    run: Callable[[np.ndarray], np.ndarray], target_rate: int
) -> Encoder:
    def encode(pcm: pa.Array, sample_rate: int, channels: int) -> np.ndarray:
        batches = iter_waveform_batches(pcm, sample_rate, channels, target_rate)
        batch_indices, vectors = zip(
            *((indices, run(waveforms)) for indices, waveforms in batches)
        )
        return np.concatenate(vectors)[np.argsort(np.concatenate(batch_indices))]

    return encode


def _broadcast_networks(networks: DataFrame) -> Broadcast:
    """Broadcast the network files keyed by URI, or None if they exceed the broadcast limit."""
    file_names = F.explode(F.lit([NETWORK_FILE, ONNX_FILE]))
    paths = networks.select("folder", file_names.alias("name")).selectExpr(
        "folder || '/' || name"
    )
    listing, metrics = checkpoint_and_observe(
        stat_files(paths), size="coalesce(sum(size), 0)"
    )
    files = None
    if metrics["size"] <= get_int_conf(networks, BROADCAST_LIMIT_CONF):
        files = dict(
            listing_to_files(listing, NO_ROOT).select("path", "content").collect()
        )
    return networks.sparkSession.sparkContext.broadcast(files)


def _make_predict_fn(shipped: Broadcast) -> Callable[..., list[dict]]:
    """Build the predict function that each worker caches.

    The function cannot return nulls, so it uses empty values as sentinels.
    """
    files, storage = shipped.value, Folder(NO_ROOT)

    def read(uri: str) -> bytes | None:
        if files is not None:
            return files.get(uri)
        is_optional = uri.endswith(ONNX_FILE)
        return None if is_optional and not storage.has(uri) else storage.read(uri)

    get_encoder = cache_encoder_loader(partial(load_network, read))
    empty_array = np.zeros(0)

    def predict(
        folders: np.ndarray,
        pcm: np.ndarray,
        sample_rates: np.ndarray,
        channels: np.ndarray,
    ) -> list[dict]:
        columns = {
            "folder": pa.array(folders, pa.string(), from_pandas=True),
            "pcm": pa.array(pcm, pa.binary(), from_pandas=True),
        }
        batch = pa.record_batch(
            columns | {"sample_rate": sample_rates, "channels": channels}
        )
        probabilities, failures = encode_batch(batch, get_encoder, ("folder",))
        return [
            {
                "probabilities": empty_array if probs is None else probs,
                "failure": failure or "",
            }
            for probs, failure in zip(
                probabilities.to_numpy(zero_copy_only=False), failures.to_pylist()
            )
        ]

    return predict


def _make_onnx_runner(graph: bytes) -> Callable[[np.ndarray], np.ndarray]:
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "Install onnxruntime on the executors to run a network."
        ) from error

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    # Log only fatal errors: failures are also raised, and are recorded in the errors table.
    options.log_severity_level = 4
    providers = ["CPUExecutionProvider"]
    if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
        providers.insert(
            0, ("CUDAExecutionProvider", {"device_id": get_task_gpu() or 0})
        )
    session = onnxruntime.InferenceSession(graph, options, providers)
    input_name = session.get_inputs()[0].name
    return lambda waveforms: session.run(
        None, {input_name: waveforms.astype(np.float32)}
    )[0]
