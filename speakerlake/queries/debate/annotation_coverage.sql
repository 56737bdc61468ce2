-- Uses: distinct_sessions, spoken_sentences
SELECT
    s.instance,
    coalesce(strftime(s.began_utc, '%Y-%m'), 'unknown') AS month,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT s.event_id) AS n_events,
    count(sentence_index) AS n_sentences,
    count(*) FILTER (source = 'vote') AS n_voted,
    count(*) FILTER (source = 'kept') AS n_kept,
    coalesce(sum(length_ms), 0)::BIGINT AS spoken_ms,
    coalesce(sum(length_ms) FILTER (source <> 'none'), 0) / nullif(spoken_ms, 0) AS named_share
FROM distinct_sessions s LEFT JOIN spoken_sentences USING (session_id)
GROUP BY s.instance, month
