"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import queue
import shutil
import tempfile
import threading
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OBSERVATION_TIMEOUT_SECONDS = 10


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out. It gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        if not folder:
            folder = tempfile.mkdtemp(prefix="speakerlake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch folder."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table. Prefer this to `checkpoint` in loops.

    A checkpoint inherits its plan's size estimate, which joins multiply on every iteration.
    """
    folder = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.options(**options or {}).parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint_and_observe(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows`, evaluating the named SQL aggregates in the same pass.

    Spark reports observed metrics through its event queue, which drops events when it is full.
    If the observation times out, the metrics are recomputed from the checkpoint.
    """
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    aggregates = [F.expr(sql).alias(name) for name, sql in metrics.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *aggregates))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return checkpointed_df, metrics_queue.get(timeout=OBSERVATION_TIMEOUT_SECONDS)
    except queue.Empty:
        return checkpointed_df, checkpointed_df.agg(*aggregates).first().asDict()
