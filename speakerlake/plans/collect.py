"""Consolidate stored annotation runs into a single sentences table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions import paths
from speakerlake.operators.transcripts import (
    SENTENCE_KEY,
    attach_transcripts,
    explode_sentences,
)
from speakerlake.scratch import scratch_table
from speakerlake.session import local_table, empty_df
from speakerlake.sources import schemas
from speakerlake.sources.files import (
    qualify_path_column,
    glob_paths,
    read_files_by_path,
    not_a_glob,
)
from speakerlake.sources.outputs import save_table
from speakerlake.sources.reports import write_quarantine

_SESSION_COLUMNS = ["event_id", "session_datetime", "run_no", "n_runs"]


def collect_runs(spark: SparkSession, storage_folder: str, output: str) -> DataFrame:
    """Write `{output}/sentences` from the runs in `storage_folder`, and return that table.

    Runs may overlap. Each session comes from the latest run whose results list it; `run_no` numbers
    runs from 1 by start time, and `n_runs` counts the runs that list the session. Runs without a
    results table, and transcripts that are missing or invalid, go to the quarantine table 'runs'.
    """
    run_glob = f"{not_a_glob(storage_folder.rstrip('/'))}/{paths.RUN_FOLDER_GLOB}"
    run_names = sorted(
        folder.rpartition("/")[2] for folder in glob_paths(spark, run_glob)
    )
    success_markers = glob_paths(
        spark, f"{run_glob}/{paths.results_name('*', '*')}/_SUCCESS"
    )
    finished = {marker.split("/")[-3] for marker in success_markers}
    run_rows = [
        (name, run_no, name in finished)
        for run_no, name in enumerate(run_names, start=1)
    ]
    runs = local_table(spark, run_rows, "run string, run_no int, finished boolean")

    sessions = _get_latest_results(
        spark, [marker.removesuffix("/_SUCCESS") for marker in success_markers], runs
    )
    transcripts = read_files_by_path(sessions.select("transcript_path"), as_text=True)
    joined = scratch_table(attach_transcripts(sessions, transcripts))
    reason = "if(content IS NULL, 'missing_transcript', 'bad_transcript') AS reason"
    write_quarantine(
        output,
        "runs",
        run=runs.where("NOT finished").selectExpr(
            "run AS path", "'no_results_table' AS reason"
        ),
        transcript=joined.where("sentences IS NULL").selectExpr(
            "transcript_path AS path", reason
        ),
    )
    sentences = explode_sentences(joined, *_SESSION_COLUMNS)
    return save_table(
        sentences.sortWithinPartitions(SENTENCE_KEY), f"{output}/sentences"
    )


def _get_latest_results(
    spark: SparkSession, table_paths: list[str], runs: DataFrame
) -> DataFrame:
    results = empty_df(spark, f"{schemas.RESULTS}, run string")
    if table_paths:
        results = spark.read.schema(schemas.RESULTS).parquet(
            *map(not_a_glob, table_paths)
        )
        results = results.withColumn(
            "run", F.expr("split_part(_metadata.file_path, '/', -3)")
        )
    location = qualify_path_column(spark, "stored_annotated_transcript_uri").alias(
        "transcript_path"
    )
    per_session = (
        results.join(runs, "run")
        .groupBy("session_id")
        .agg(
            F.max(F.struct("run_no", "event_id", "session_datetime", location)).alias(
                "latest"
            ),
            F.count_distinct("run_no").alias("n_runs"),
        )
    )
    return scratch_table(per_session.select("session_id", "n_runs", "latest.*"))
