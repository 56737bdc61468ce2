"""Fine-tune a pretrained network on the speakers of a dataset.

A new head is first fitted on the frozen network's embeddings, then all layers are trained jointly
(Kumar et al., "Fine-Tuning can Distort Pretrained Features", 2022). In each epoch, every task
trains a replica on its own partition, and the replicas are averaged. Only weights are transferred;
the audio never goes through a Spark shuffle. A task uses its Spark-assigned GPU, or else the CPU.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.paths import MODEL_FOLDER
from speakerlake.functions.times import current_second_literal
from speakerlake.network.devices import ToDevice, on_device, get_task_gpu
from speakerlake.network.export import to_onnx
from speakerlake.network.layers import SAMPLE_RATE, Network, iter_waveform_batches
from speakerlake.network.scorer import (
    NETWORK_FILE,
    ONNX_FILE,
    NetworkScorer,
    make_waveform_encoder,
)
from speakerlake.operators.features import decode_examples, encode_audio
from speakerlake.operators.training import LogisticTrainer
from speakerlake.plans.train import EmptySplitError, publish_and_evaluate
from speakerlake.scratch import checkpoint_and_observe
from speakerlake.session import single_row_df
from speakerlake.sources.files import qualify_path
from speakerlake.sources.outputs import save_table
from speakerlake.sources.storage import Folder
from speakerlake.sources.store import PackageStore

_RUN_INPUTS_FILE = "runs/inputs.json"


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for training all layers by gradient descent with momentum.

    Gradients are clipped to `max_norm` so that a highly confident head cannot destroy the
    pretrained features.
    """

    n_epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.001
    momentum: float = 0.9
    max_norm: float = 1.0


def finetune_network(
    examples: DataFrame,
    pretrained_folder: str,
    work_folder: str,
    store: PackageStore,
    package: str,
    model_name: str = MODEL_FOLDER,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> str:
    """Train on the 'train' split, publish, evaluate on 'valid', republish and return that hash.

    The network is published as both JSON and ONNX. Under `work_folder`, the network is saved to
    `checkpoint-N/` after each epoch and the losses to `runs/`. Examples that are unreadable,
    unlabeled, too short or sampled at too low a rate are written to `quarantine/examples`.

    An interrupted run resumes from its last checkpoint and may be given more epochs. Resuming fails
    if the checkpoints came from different training examples, hyperparameters or pretrained weights.
    """
    spark = examples.sparkSession
    started_at = current_second_literal()
    pretrained = Folder(qualify_path(spark, pretrained_folder)).read(NETWORK_FILE)
    work_dir = Folder(qualify_path(spark, work_folder))
    document = json.loads(pretrained)
    decoded = _decode_for_network(document, examples)
    invalid_examples, stats = _profile_examples(decoded)
    run_inputs = asdict(replace(schedule, n_epochs=0)) | {
        "examples": stats.pop("checksum"),
        "pretrained": hashlib.sha256(pretrained).hexdigest(),
    }
    _validate_run_inputs(work_dir, run_inputs)
    save_table(invalid_examples, f"{work_folder}/quarantine/examples")
    if empty_splits := [name.removeprefix("n_") for name, n in stats.items() if not n]:
        raise EmptySplitError(
            f"The dataset has no usable example in: {', '.join(empty_splits)}."
        )

    usable_examples = decoded.where("problem IS NULL").select(
        "label",
        "split",
        "sample_rate",
        "channels",
        "pcm",
        F.lit(package).alias("package"),
    )
    train_df, valid_df = (
        usable_examples.where(F.col("split") == split) for split in ("train", "valid")
    )
    work_dir.write(_RUN_INPUTS_FILE, json.dumps(run_inputs).encode())
    for epoch in range(schedule.n_epochs + 1):
        checkpoint_path = f"checkpoint-{epoch}/{NETWORK_FILE}"
        if not work_dir.has(checkpoint_path):
            if epoch == 0:
                document = _with_new_head(document, train_df)
            else:
                document, loss = _train_epoch(document, train_df, schedule, seed=epoch)
                work_dir.write(
                    f"runs/epoch-{epoch}.json", json.dumps({"loss": loss}).encode()
                )
            work_dir.write(
                checkpoint_path, json.dumps(document, allow_nan=False).encode()
            )
        document = json.loads(work_dir.read(checkpoint_path))

    final_checkpoint = f"checkpoint-{schedule.n_epochs}"
    onnx_model = to_onnx(Network.from_document(document))
    work_dir.write(f"{final_checkpoint}/{ONNX_FILE}", onnx_model)
    run_metadata = {"started_at": started_at} | {
        name: F.lit(n) for name, n in stats.items()
    }
    return publish_and_evaluate(
        store,
        single_row_df(spark, package=package).withColumns(run_metadata),
        {NETWORK_FILE: work_dir.read(checkpoint_path), ONNX_FILE: onnx_model},
        lambda: NetworkScorer.from_folder(
            spark, f"{work_folder}/{final_checkpoint}"
        ).score(valid_df),
        model_name,
    )


def train_replica(
    document: dict,
    batches: Iterable[pa.RecordBatch],
    schedule: TrainingSchedule,
    seed: int,
    gpu: int | None = None,
) -> tuple[int, float, list[float]]:
    """Train on one partition for one epoch; return the example count, total loss and weights."""
    initial_network = Network.from_document(document)
    target_rate = document.get("sample_rate", SAMPLE_RATE)
    label_to_index = {label: i for i, label in enumerate(document["labels"])}
    rng = np.random.default_rng(seed)
    n_examples = 0
    total_loss = 0.0
    with on_device(gpu) as to_device:
        weights = to_device(initial_network.flat())
        network, velocity = initial_network.viewing(weights), np.zeros_like(weights)
        for batch in batches:
            batch = batch.take(rng.permutation(len(batch)))
            for offset in range(0, len(batch), schedule.batch_size):
                minibatch = batch.slice(offset, schedule.batch_size)
                loss, grad = _compute_loss_and_gradient(
                    network, minibatch, label_to_index, target_rate, to_device
                )
                grad /= max(
                    schedule.batch_size, float(np.linalg.norm(grad)) / schedule.max_norm
                )
                velocity = schedule.momentum * velocity + grad
                weights -= schedule.learning_rate * velocity
                n_examples, total_loss = n_examples + len(minibatch), total_loss + loss
        return n_examples, total_loss, weights.tolist()


def _decode_for_network(document: dict, examples: DataFrame) -> DataFrame:
    """Decode the examples, setting `problem` on those that this network cannot train on."""
    target_rate = document.get("sample_rate", SAMPLE_RATE)
    n_samples_expr = f"length(pcm) div (2 * channels) * {target_rate:d} div sample_rate"
    problem_expr = f"""CASE WHEN problem IS NOT NULL THEN problem
                       WHEN label IS NULL THEN 'no_label'
                       WHEN sample_rate < {target_rate:d} THEN 'rate_too_low'
                       WHEN {n_samples_expr} < {_min_input_samples(document)} THEN 'too_short' END"""
    return decode_examples(examples).withColumn("problem", F.expr(problem_expr))


def _profile_examples(decoded: DataFrame) -> tuple[DataFrame, dict]:
    """Return the invalid examples with their `reason`, and statistics on the rest, in one pass.

    The `checksum` of the training examples is independent of row order and partitioning.
    """
    row_hash = F.xxhash64("label", "sample_rate", "channels", "pcm").cast("decimal(28)")
    checkpointed, metrics = checkpoint_and_observe(
        decoded.withColumn("_hash", row_hash).drop("pcm"),
        n_train="count_if(problem IS NULL AND split = 'train')",
        n_valid="count_if(problem IS NULL AND split = 'valid')",
        checksum="string(sum(if(problem IS NULL AND split = 'train', _hash, NULL)))",
    )
    invalid_examples = checkpointed.dropna(subset="problem").withColumnRenamed(
        "problem", "reason"
    )
    return invalid_examples.drop("_hash"), metrics


def _validate_run_inputs(work_dir: Folder, inputs: dict) -> None:
    previous = (
        json.loads(work_dir.read(_RUN_INPUTS_FILE))
        if work_dir.has(_RUN_INPUTS_FILE)
        else inputs
    )
    if changed := sorted(
        name for name, value in inputs.items() if previous.get(name) != value
    ):
        raise ValueError(
            f"{work_dir} holds a run that differs in {changed}; name a new folder."
        )


def _min_input_samples(document: dict) -> int:
    """Return the receptive field: the number of samples needed for one step of the last layer."""
    n_samples = 1
    for layer in reversed(document["layers"]):
        n_samples = (n_samples - 1) * layer["stride"] + len(layer["weights"][0][0])
    return n_samples


def _with_new_head(document: dict, train_df: DataFrame) -> dict:
    network = Network.from_document(document)
    target_rate = document.get("sample_rate", SAMPLE_RATE)
    embeddings, metrics = checkpoint_and_observe(
        encode_audio(
            train_df, lambda: make_waveform_encoder(network.embed, target_rate)
        ),
        failure="min(failure)",
    )
    if metrics["failure"]:
        raise ValueError(
            f"The pretrained network fails on the examples: {metrics['failure']}"
        )
    head = json.loads(
        LogisticTrainer(max_iterations=30).fit(embeddings).first().document
    )
    return document | {"labels": head.pop("labels"), "head": head}


def _train_epoch(
    document: dict, train_df: DataFrame, schedule: TrainingSchedule, seed: int
) -> tuple[dict, float]:
    """Train for one epoch and return the averaged network and the mean training loss."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_examples, total_loss, weights = train_replica(
            document, batches, schedule, seed, get_task_gpu()
        )
        if n_examples:
            yield pa.record_batch(
                {"n": [n_examples], "values": [[total_loss / n_examples, *weights]]}
            )

    replicas = train_df.select("label", "sample_rate", "channels", "pcm").mapInArrow(
        train_partition, "n bigint, values array<double>"
    )
    exploded = replicas.select("n", F.posexplode("values").alias("at", "value"))
    means = (
        exploded.groupBy("at").agg(F.expr("sum(n * value) / sum(n) AS mean")).toArrow()
    )
    loss, *weights = means.sort_by("at")["mean"].to_pylist()
    return (
        document
        | Network.from_document(document).viewing(np.array(weights)).document(),
        loss,
    )


def _compute_loss_and_gradient(
    network: Network,
    examples: pa.RecordBatch,
    label_to_index: dict[str, int],
    target_rate: int,
    to_device: ToDevice,
) -> tuple[float, np.ndarray]:
    targets = np.array(
        [label_to_index[label] for label in examples["label"].to_pylist()]
    )
    formats = np.column_stack([examples["sample_rate"], examples["channels"]])
    results = []
    for fmt in np.unique(formats, axis=0):
        format_indices = np.flatnonzero((formats == fmt).all(axis=1))
        for indices, waveforms in iter_waveform_batches(
            examples["pcm"].take(format_indices), *fmt.tolist(), target_rate
        ):
            results.append(
                network.gradient(
                    to_device(waveforms), to_device(targets[format_indices[indices]])
                )
            )
    losses, grads = zip(*results)
    return sum(losses), sum(grads)
