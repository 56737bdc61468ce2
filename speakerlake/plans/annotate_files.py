"""Annotate standalone files using a model folder, without an archive, instance or store."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speakerlake.functions.documents import with_speaker_names
from speakerlake.functions.paths import PIPELINE_FILE, annotated_path
from speakerlake.network.scorer import NETWORK_FILE, NetworkScorer
from speakerlake.operators.annotate import AnnotationRules, annotate
from speakerlake.operators.outcomes import speaker_counts, nullify_on_error
from speakerlake.operators.pipelines import PipelineScorer
from speakerlake.operators.scoring import LinearScorer, Scorer
from speakerlake.plans.models import (
    load_models_from_folders,
    load_pipelines_from_folders,
)
from speakerlake.scratch import checkpoint, checkpoint_and_observe
from speakerlake.session import single_row_df
from speakerlake.sources.files import (
    qualify_path_column,
    stat_files,
    read_files_by_path,
    write_files,
)
from speakerlake.sources.storage import NO_ROOT

_PAIRS_SCHEMA = (
    "_pair string, transcript string, audio string, model string, destination string"
)


def annotate_files(
    pairs: DataFrame,
    scorer: Scorer | None = None,
    rules: AnnotationRules = AnnotationRules(),
) -> DataFrame:
    """Annotate each row's `transcript` using its `audio` and the model in its `model` folder.

    All three are paths or URIs on storage shared by the executors. Each folder may hold a linear
    model, an MLlib model or a neural network; `scorer` overrides them all. Output is written to the
    row's `destination`, by default next to the transcript. If paths collide, an arbitrary row wins.

    Every row is returned with either an `error` or `annotated_transcript_path`, `n_sentences`,
    `n_named` and `n_speakers`. A row-level failure writes no file and does not affect other rows.
    Only persistent storage failures abort the job.
    """
    spark = pairs.sparkSession
    required = {"transcript", "audio"} | (set() if scorer else {"model"})
    if missing := required - set(pairs.columns):
        raise ValueError(f"The pairs lack the columns {sorted(missing)}.")
    schema = StructType.fromDDL(_PAIRS_SCHEMA)
    key_columns = [name for name in schema.names[1:] if name in pairs.columns]
    keyed = checkpoint(
        pairs.withColumn("_pair", F.sha2(F.to_json(F.struct(*key_columns)), 256))
    )
    distinct_pairs = keyed.select("_pair", *key_columns).distinct().to(schema)
    sessions = distinct_pairs.select(
        F.col("_pair").alias("session_id"),
        qualify_path_column(spark, "transcript").alias("transcript_path"),
        qualify_path_column(spark, "audio").alias("audio_path"),
        qualify_path_column(spark, "model").alias("package"),
        qualify_path_column(spark, "destination").alias("destination"),
    )
    annotation = annotate(
        sessions,
        read_files_by_path(sessions.select("transcript_path"), as_text=True),
        read_files_by_path(sessions.select("audio_path")),
        lambda: scorer or load_scorer_from_folders(sessions.select("package")),
        rules,
    )
    return keyed.join(_write_annotated_files(annotation.sessions), "_pair").drop(
        "_pair"
    )


def annotate_file(
    spark: SparkSession,
    transcript: str,
    audio: str,
    model: str | Scorer,
    destination: str | None = None,
) -> Row:
    """Annotate one transcript with a model folder or a scorer; see `annotate_files`."""
    folder, scorer = (model, None) if isinstance(model, str) else (None, model)
    pair = single_row_df(
        spark, transcript=transcript, audio=audio, model=folder, destination=destination
    )
    return annotate_files(pair, scorer).first()


def load_scorer_from_folders(folders: DataFrame) -> Scorer:
    """Build a scorer that applies the model in each row's `package` folder, whatever its type.

    `folders` has a single column of URIs. Audio is read once, even with mixed model types. If a
    folder holds several models, the precedence is neural network, then MLlib, then linear.
    """
    file_names = F.explode(F.lit([PIPELINE_FILE, NETWORK_FILE])).alias("name")
    paths = (
        folders.toDF("folder")
        .select("folder", file_names)
        .selectExpr("folder || '/' || name")
    )
    model_files = stat_files(paths).withColumn(
        "name", F.substring_index("path", "/", -1)
    )
    model_files, observed = checkpoint_and_observe(
        model_files.selectExpr(
            "left(path, length(path) - length(name) - 1) AS folder", "name"
        ),
        names="collect_set(name)",
    )

    def find_folders_with(file_name: str) -> DataFrame:
        return model_files.where(F.col("name") == file_name).select("folder")

    scorer = LinearScorer(load_models_from_folders(folders))
    if PIPELINE_FILE in observed["names"]:
        scorer = PipelineScorer(
            load_pipelines_from_folders(find_folders_with(PIPELINE_FILE)), scorer
        )
    if NETWORK_FILE in observed["names"]:
        networks = find_folders_with(NETWORK_FILE).selectExpr(
            "folder package", "folder top_hash", "folder"
        )
        scorer = NetworkScorer(networks, others=scorer)
    return scorer


def _write_annotated_files(sessions: DataFrame) -> DataFrame:
    path_column = "annotated_transcript_path"
    success_columns = {
        path_column: F.coalesce("destination", annotated_path("transcript_path"))
    }
    success_columns |= speaker_counts()
    documents = with_speaker_names(sessions.withColumns(success_columns)).selectExpr(
        "session_id AS _pair", "error", *success_columns, "content"
    )
    return nullify_on_error(
        write_files(documents, {path_column: NO_ROOT}, "error"), *success_columns
    )
