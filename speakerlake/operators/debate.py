"""Meeting metrics derived from annotated sentences: speaking time, turns and interruptions.

The `sentences` input is the result of `attach_speakers` on `session_sentences`. All windows over
sentences are partitioned by session, and a session's sentences come from a single table cell, so
partition size is bounded however skewed the data is by instance, meeting or speaker.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from speakerlake.functions.times import has_valid_time_span, utc_date, utc_month
from speakerlake.operators.graphs import page_rank
from speakerlake.operators.regression import fit_logistic
from speakerlake.scratch import checkpoint

# The baseline category of each attribute, against which the other categories are compared.
REFERENCE_LEVELS = {"gender": "man", "office": "member"}


def annotation_coverage(sessions: DataFrame, sentences: DataFrame) -> DataFrame:
    """Return sentence counts and the share of speech with a named speaker, per instance and month."""
    month = F.coalesce(utc_month("session_datetime"), F.lit("unknown")).alias("month")
    duration_ms = F.when(has_valid_time_span(), F.expr("end_ms - start_ms"))
    session_stats_df = sessions.groupBy("instance", month).agg(
        F.count("*").alias("n_sessions"), F.count_distinct("event_id").alias("n_events")
    )
    sentence_stats_df = sentences.groupBy("instance", month).agg(
        F.count("*").alias("n_sentences"),
        F.expr("count_if(source = 'vote') AS n_voted"),
        F.expr("count_if(source = 'kept') AS n_kept"),
        F.sum(duration_ms).alias("spoken_ms"),
        F.sum(F.when(F.col("speaker_name").isNotNull(), duration_ms)).alias("named_ms"),
    )
    return (
        session_stats_df.join(sentence_stats_df, ["instance", "month"], "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (named_ms)", "try_divide(named_ms, spoken_ms) AS named_share"
        )
    )


def speaking_time(sentences: DataFrame) -> DataFrame:
    """Return speaking time per meeting and speaker; the `share` denominator includes unnamed speech."""
    per_speaker_df = (
        sentences.where(has_valid_time_span() & F.col("event_id").isNotNull())
        .groupBy("event_id", "speaker_name")
        .agg(
            F.count_distinct("session_id").alias("n_sessions"),
            F.count("*").alias("n_sentences"),
            F.expr("sum(end_ms - start_ms) AS spoken_ms"),
        )
    )
    return (
        per_speaker_df.selectExpr(
            "*", "spoken_ms / sum(spoken_ms) OVER (PARTITION BY event_id) share"
        )
        .where("speaker_name IS NOT NULL")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY event_id ORDER BY spoken_ms DESC) speaker_rank",
        )
    )


def speaker_turns(sentences: DataFrame) -> DataFrame:
    """Group consecutive sentences by the same speaker into turns, ignoring invalid time spans.

    A sentence without a speaker ends a turn; a pause does not.
    """
    is_turn_start = ~F.col("speaker_name").eqNullSafe(
        F.lag("speaker_name").over(_sentence_order_window())
    )
    return (
        sentences.where(has_valid_time_span())
        .withColumn("takes_floor", is_turn_start)
        .where("speaker_name IS NOT NULL")
        .withColumn(
            "turn_no",
            F.count_if("takes_floor").over(_sentence_order_window()).cast("int"),
        )
        .groupBy("session_id", "turn_no", "speaker_name")
        .agg(
            F.min("sentence_index").alias("first_sentence"),
            F.count("*").alias("n_sentences"),
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.expr("sum(end_ms - start_ms) AS spoken_ms"),
        )
    )


def interruptions(sentences: DataFrame) -> DataFrame:
    """Count handovers (speaker changes) and interruptions per instance and speaker pair."""
    return (
        _with_handovers(sentences)
        .where("from_speaker IS NOT NULL")
        .groupBy("instance", "from_speaker", F.col("speaker_name").alias("to_speaker"))
        .agg(
            F.count("*").alias("n_handovers"),
            F.count("overlap_ms").alias("n_interruptions"),
            F.expr("coalesce(sum(overlap_ms), 0) AS overlap_ms"),
        )
        .withColumn("interruption_rate", F.expr("n_interruptions / n_handovers"))
    )


def speaking_by_demographic(sentences: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate speaking time and interruptions made and received by instance, gender and office."""
    # Attribute each sentence to its speaker and, if it interrupts, to the interrupted speaker too.
    unpivot_expr = """stack(2,
        speaker_name, end_ms - start_ms, int(overlap_ms IS NOT NULL), 0,
        from_speaker, 0L, 0, int(overlap_ms IS NOT NULL)
    ) AS (label, spoken_ms, n_made, n_suffered)"""
    sums = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in ("spoken_ms", "n_made", "n_suffered")
    ]
    by_speaker = (
        _with_handovers(sentences)
        .selectExpr("instance", unpivot_expr)
        .groupBy("instance", "label")
    )
    return (
        roster.fillna("unknown", ["gender", "office"])
        .join(by_speaker.agg(*sums), ["instance", "label"], "left")
        .groupBy("instance", "gender", "office")
        .agg(F.count("*").alias("n_members"), *sums)
        .selectExpr(
            "* EXCEPT (n_made, n_suffered)",
            "try_divide(spoken_ms, sum(spoken_ms) OVER (PARTITION BY instance)) AS time_share",
            "n_made",
            "n_suffered",
            "try_divide(n_suffered * 3600000, spoken_ms) AS suffered_per_hour",
        )
    )


def fit_interruption_odds(
    sentences: DataFrame,
    roster: DataFrame,
    reference_levels: Mapping[str, str] = REFERENCE_LEVELS,
) -> DataFrame:
    """Estimate how both speakers' attributes affect the log-odds that a handover is an interruption.

    Only handovers between roster members are used, pooled across instances. `reference_levels` maps
    each roster column to use to its baseline value, which gets no term; other values get dummy
    terms such as 'to_office=chair'. Standard errors are clustered by session.
    """
    handovers = _with_handovers(sentences).withColumnRenamed(
        "speaker_name", "to_speaker"
    )
    members = roster.fillna("unknown", list(reference_levels))
    for side in ("from", "to"):
        terms = (
            F.when(
                F.col(attribute) != reference_level,
                F.concat(F.lit(f"{side}_{attribute}="), attribute),
            )
            for attribute, reference_level in reference_levels.items()
        )
        member_terms_df = members.select(
            "instance", "label", F.array_compact(F.array(*terms))
        )
        join_keys = ["instance", f"{side}_speaker"]
        handovers = handovers.join(
            member_terms_df.toDF(*join_keys, f"{side}_terms"), join_keys
        )
    observations = handovers.selectExpr(
        "session_id AS cluster",
        "array('intercept') || from_terms || to_terms AS terms",
        "overlap_ms IS NOT NULL AS outcome",
    )
    column_renames = {"n": "n_handovers", "n_positive": "n_interruptions"}
    return fit_logistic(observations).withColumnsRenamed(column_renames)


def find_out_of_term_speakers(sentences: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each session's speakers not in office for that instance and date, with the `reason`."""
    reason_expr = """CASE WHEN term_start IS NULL THEN 'not_on_roster'
                     WHEN day < term_start THEN 'before_term'
                     WHEN day >= term_end THEN 'after_term' END AS reason"""
    members = roster.withColumnRenamed("label", "speaker_name")
    return (
        sentences.where("speaker_name IS NOT NULL")
        .withColumn("day", utc_date("session_datetime"))
        .groupBy("session_id", "speaker_name", "instance", "day")
        .agg(
            F.count("*").alias("n_sentences"),
            F.expr("count_if(source = 'vote') AS n_voted"),
        )
        .join(members, ["instance", "speaker_name"], "left")
        .selectExpr("session_id", "speaker_name", reason_expr, "n_sentences", "n_voted")
        .where("reason IS NOT NULL")
    )


def speaker_centrality(handovers: DataFrame) -> DataFrame:
    """Compute each speaker's PageRank in the per-instance handover graph from `interruptions`."""
    edges = checkpoint(
        handovers.select("instance", "from_speaker", "to_speaker", "n_handovers").toDF(
            "graph", "source", "target", "weight"
        )
    )
    in_degree_df = edges.groupBy("graph", F.col("target").alias("node")).agg(
        F.sum("weight").alias("n")
    )
    return (
        page_rank(edges)
        .join(in_degree_df, ["graph", "node"], "left")
        .select("graph", "node", "rank", F.zeroifnull("n"))
        .toDF("instance", "speaker_name", "centrality", "n_received")
    )


def _sentence_order_window() -> WindowSpec:
    return Window.partitionBy("session_id").orderBy("sentence_index")


def _with_handovers(sentences: DataFrame) -> DataFrame:
    """Keep valid time spans, adding `from_speaker` to handovers and `overlap_ms` to interruptions."""
    previous_sentence = F.lag(F.struct("speaker_name", "start_ms", "end_ms")).over(
        _sentence_order_window()
    )
    is_handover = "before.speaker_name != speaker_name"
    is_interruption = (
        f"{is_handover} AND before.start_ms <= start_ms AND start_ms < before.end_ms"
    )
    return (
        sentences.where(has_valid_time_span())
        .withColumn("before", previous_sentence)
        .selectExpr(
            "* EXCEPT (before)",
            f"if({is_handover}, before.speaker_name, NULL) AS from_speaker",
            f"if({is_interruption}, least(before.end_ms, end_ms) - start_ms, NULL) AS overlap_ms",
        )
    )
