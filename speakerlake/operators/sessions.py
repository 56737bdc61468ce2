"""Operators on the session feed: filtering, deduplication, media audits and grouping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakerlake.functions.times import TimeLike, in_time_range
from speakerlake.operators.graphs import connected_components
from speakerlake.operators.joins import allow_skew_join
from speakerlake.scratch import checkpoint


def filter_sessions(
    feed: DataFrame,
    instance: str | None = None,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Filter sessions by instance and start time in `[start, end)`; omitted filters are ignored."""
    if instance is not None:
        feed = feed.where(F.col("instance") == instance)
    return feed.where(in_time_range("session_datetime", start, end))


def extract_session_metadata(feed: DataFrame) -> DataFrame:
    """Flatten the feed and deduplicate it to one row per session.

    This is the schema that other operators expect for their `sessions` argument.
    """
    return feed.selectExpr(
        "id AS session_id",
        "instance",
        "event.id AS event_id",
        "session_datetime",
        "transcript_path",
        "audio_path",
    ).dropDuplicates(["session_id"])


def audit_media(
    sessions: DataFrame, transcripts: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Classify every referenced or stored path as missing, unreferenced, shared or matched."""
    referenced_paths = sessions.selectExpr(
        "stack(2, 'transcript', transcript_path, 'audio', audio_path) AS (kind, path)",
        "1 AS n_sessions",
        "bigint(NULL) AS size",
    ).where("path IS NOT NULL")

    def select_stored_paths(kind: str, files: DataFrame) -> DataFrame:
        return files.selectExpr(
            f"'{kind}'", "path", "0", "bigint(octet_length(content))"
        )

    status_expr = """CASE WHEN size IS NULL THEN 'missing' WHEN n_sessions = 0 THEN 'unreferenced'
                     WHEN n_sessions > 1 THEN 'shared' ELSE 'matched' END"""
    return (
        referenced_paths.union(select_stored_paths("transcript", transcripts))
        .union(select_stored_paths("audio", recordings))
        .groupBy("kind", "path")
        .agg(F.sum("n_sessions").alias("n_sessions"), F.max("size").alias("size"))
        .withColumn("status", F.expr(status_expr))
    )


def group_linked_sessions(sessions: DataFrame) -> DataFrame:
    """Group sessions that are transitively linked by a shared meeting or recording.

    Returns `(session_id, group_id, n_sessions)`. All sessions of a meeting map to a single node, so
    connected components runs only on the meetings that share a recording.
    """
    node_expr = (
        "coalesce(concat('event ', event_id), concat('session ', session_id)) AS node"
    )
    session_nodes = checkpoint(
        sessions.selectExpr("session_id", "audio_path", node_expr)
    )
    shared_recordings = (
        session_nodes.groupBy("audio_path")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub < last")
    )
    edges = session_nodes.join(
        allow_skew_join(shared_recordings), "audio_path"
    ).selectExpr("node AS a", "hub AS b")
    session_roots = session_nodes.join(
        connected_components(edges), "node", "left"
    ).selectExpr("session_id", "coalesce(root, node) AS root")
    groups = session_roots.groupBy("root").agg(
        F.min("session_id").alias("group_id"), F.count("*").alias("n_sessions")
    )
    return session_roots.join(allow_skew_join(groups), "root").drop("root")
