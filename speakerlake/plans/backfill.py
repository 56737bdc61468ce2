"""Build a table of annotated sentences and backfill it when better models become available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speakerlake.functions.paths import model_package
from speakerlake.operators.scoring import LinearScorer, Scorer
from speakerlake.operators.sessions import extract_session_metadata
from speakerlake.operators.transcripts import SENTENCE_KEY
from speakerlake.operators.versions import select_best_models, reconstruct_training_runs
from speakerlake.plans.annotate import identify_speakers
from speakerlake.plans.models import load_models
from speakerlake.scratch import checkpoint_and_observe
from speakerlake.sources.archive import Archive
from speakerlake.sources.tables import BatchTable

_SENTENCES_SCHEMA = """session_id string, sentence_index int, text string, speaker_name string,
    confidence double, model_hash string"""


def read_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each stored sentence, with the `model_hash` that annotated it."""
    return BatchTable(spark, folder, _SENTENCES_SCHEMA).latest(*SENTENCE_KEY)


def store_sentences(
    archive: Archive, folder: str, scorer: Scorer | None = None
) -> None:
    """Annotate the whole archive into a sentences table, using `scorer` or the default models."""
    sentences = _annotate_sentences(
        archive, extract_session_metadata(archive.sessions), scorer
    )
    BatchTable(archive.spark, folder, _SENTENCES_SCHEMA).replace(sentences)


def load_most_accurate_scorer(archive: Archive) -> LinearScorer:
    """Build a scorer from each instance's best evaluated model, where that model can be loaded."""
    best_models = select_best_models(
        reconstruct_training_runs(archive.store.versions), archive.pins
    )
    versions = best_models.select(model_package().alias("package"), "top_hash")
    return LinearScorer(load_models(archive.store, versions))


def reannotate(archive: Archive, folder: str, scorer: Scorer) -> DataFrame:
    """Reannotate stored sessions with `scorer`, upsert the results and return the speaker changes.

    Only sessions whose model hash differs from the stored one are reprocessed. Annotation starts
    from the original transcripts, so speaker names assigned only by the old model are dropped.
    """
    table = BatchTable(archive.spark, folder, _SENTENCES_SCHEMA)
    existing = table.latest(*SENTENCE_KEY)
    stored_hashes = existing.selectExpr(
        "session_id", "model_hash AS used_hash"
    ).distinct()
    sessions = extract_session_metadata(archive.sessions)
    candidates = scorer.with_model_hash(sessions.withColumn("package", model_package()))
    outdated = candidates.join(stored_hashes, "session_id").where(
        "model_hash != used_hash"
    )
    stale, observed = checkpoint_and_observe(
        outdated.select(sessions.columns), n="count(1)"
    )
    new_batches = (
        [table.append(_annotate_sentences(archive, stale, scorer))]
        if observed["n"]
        else []
    )
    old_speakers = existing.selectExpr(*SENTENCE_KEY, "speaker_name AS old_speaker")
    new_speakers = table.read(new_batches).selectExpr(
        *SENTENCE_KEY, "speaker_name AS new_speaker", "model_hash AS top_hash"
    )
    return old_speakers.join(new_speakers, SENTENCE_KEY).where(
        ~F.expr("old_speaker <=> new_speaker")
    )


def _annotate_sentences(
    archive: Archive, sessions: DataFrame, scorer: Scorer | None
) -> DataFrame:
    sentences = identify_speakers(archive, sessions, scorer).sentences("model_hash")
    return sentences.select(
        *SENTENCE_KEY, "text", "speaker_name", "confidence", "model_hash"
    )
