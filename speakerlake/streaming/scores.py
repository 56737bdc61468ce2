"""Stream the chunk score log to maintain current votes and daily metrics per classifier.

Any record may be corrected or duplicated months later, so both jobs keep the fields they need in
keyed state on disk. A micro-batch looks up only its own keys, regardless of the stream's age.
"""

import json
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from speakerlake.operators.score_log import DAY_KEY, daily_volume
from speakerlake.operators.votes import (
    MIN_CONFIDENCE,
    SCORE_KEY,
    VOTE_KEY,
    is_valid_score,
    vote_on_current,
)
from speakerlake.sources.tables import BatchTable
from speakerlake.streaming.runner import Pace, start_table_sink

# Each state row holds the current scores of this many sentences for one scorer and session.
SENTENCES_PER_STATE = 32

_VOTES_SCHEMA = """scorer string, session_id string, sentence_index int, n_chunks bigint,
    best_label string, confidence double, speaker string"""
_DAILY_STATS_SCHEMA = """scorer string, scored_on date, n_records bigint, n_invalid bigint, n_confident bigint,
    mean_confident_score double"""

# The first three fields are the score's key; the rest are ordered so that newer records sort last.
_SCORE_FIELD_TYPES = {
    "sentence_index": "int",
    "chunk_index": "int",
    "label": "string",
    "scored_at": "bigint",
    "score_id": "bigint",
    "score": "double",
}
_STATE_KEY = ["scorer", "session_id", "stretch"]
_ARRIVALS_SCHEMA = "scorer string, session_id string, stretch bigint, scores binary"
_ARRAY_COLUMNS = ["sentence_index", "chunk_index", "label", "score"]
_CURRENT_SCORES_SCHEMA = """scorer string, session_id string, sentence_index array<int>, chunk_index array<int>,
    label array<string>, score array<double>"""


def follow_votes(
    log: DataFrame,
    output: str,
    min_confidence: float = MIN_CONFIDENCE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each sentence's vote, recomputing it only when a micro-batch changes its scores."""
    votes_table = BatchTable(log.sparkSession, f"{output}/votes", _VOTES_SCHEMA)
    compute_votes = partial(vote_on_current, min_confidence=min_confidence)
    return start_table_sink(
        stream_changed_sentences(log),
        output,
        votes_table,
        pace,
        VOTE_KEY,
        compute_votes,
    )


def read_votes(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest votes written by `follow_votes`."""
    return BatchTable(spark, f"{output}/votes", _VOTES_SCHEMA).latest(*VOTE_KEY)


def stream_changed_sentences(log: DataFrame) -> DataFrame:
    """Emit all current scores for each sentence that receives a newer score in a micro-batch.

    Duplicate and superseded records are dropped before the shuffle and again in the state update,
    so rescoring a chunk does not grow the state.

    Spark builds a pandas Series for every column of every group, which costs far more than the
    update itself. Each group's scores are therefore serialized as one value on input and output.
    """
    valid_scores = log.where(is_valid_score()).withColumns(
        {
            "scored_at": F.unix_micros("scored_at"),
            "stretch": F.expr(f"sentence_index div {SENTENCES_PER_STATE}"),
        }
    )
    groups = valid_scores.mapInPandas(_deduplicate_scores, _ARRIVALS_SCHEMA).groupBy(
        *_STATE_KEY
    )
    updates = groups.applyInPandasWithState(
        _update_score_state,
        "scores string",
        ", ".join(
            f"{name} array<{data_type}>"
            for name, data_type in _SCORE_FIELD_TYPES.items()
        ),
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed = updates.select(
        F.inline(F.array(F.from_json("scores", _CURRENT_SCORES_SCHEMA)))
    )
    return parsed.select(
        "scorer", "session_id", F.inline(F.arrays_zip(*_ARRAY_COLUMNS))
    )


def monitor_scoring(log: DataFrame, output: str, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert each scorer's daily volume, failure and confidence metrics, ignoring duplicates."""
    stats_table = BatchTable(log.sparkSession, f"{output}/days", _DAILY_STATS_SCHEMA)
    return start_table_sink(daily_volume(log), output, stats_table, pace, DAY_KEY)


def read_scoring_days(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest daily metrics written by `monitor_scoring`."""
    return BatchTable(spark, f"{output}/days", _DAILY_STATS_SCHEMA).latest(*DAY_KEY)


def _deduplicate_scores(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in parts:
        latest = pdf.sort_values(["scored_at", "score_id"]).drop_duplicates(
            SCORE_KEY, keep="last"
        )
        scores_by_key = defaultdict(list)
        for key, score in zip(
            _iter_tuples(latest, _STATE_KEY), _iter_tuples(latest, _SCORE_FIELD_TYPES)
        ):
            scores_by_key[key].append(score)
        rows = [(*key, pickle.dumps(scores)) for key, scores in scores_by_key.items()]
        yield pd.DataFrame(rows, columns=[*_STATE_KEY, "scores"])


def _iter_tuples(pdf: pd.DataFrame, columns: Iterable[str]) -> Iterator[tuple]:
    return zip(*(pdf[name].tolist() for name in columns))


def _update_score_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current = {score[:3]: score for score in zip(*state.get)} if state.exists else {}
    changed_sentences = set()
    for serialized in (value for pdf in arrivals for value in pdf["scores"]):
        for score in pickle.loads(serialized):
            if score > current.get(score[:3], ()):
                current[score[:3]] = score
                changed_sentences.add(score[0])
    if changed_sentences:
        state.update(tuple(map(list, zip(*current.values()))))
        rows = [
            (*score_key, score[-1])
            for score_key, score in current.items()
            if score_key[0] in changed_sentences
        ]
        fields = dict(zip(_ARRAY_COLUMNS, zip(*rows)), scorer=key[0], session_id=key[1])
        yield pd.DataFrame({"scores": [json.dumps(fields)]})
