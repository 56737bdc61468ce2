-- Uses: spoken_sentences
WITH meetings AS (SELECT event_id, sum(length_ms) AS meeting_ms FROM spoken_sentences GROUP BY ALL)
SELECT
    event_id,
    speaker_name,
    count(DISTINCT session_id) AS n_sessions,
    count(*) AS n_sentences,
    sum(length_ms)::BIGINT AS spoken_ms,
    spoken_ms / meeting_ms AS share,
    rank() OVER (PARTITION BY event_id ORDER BY spoken_ms DESC)::INT AS speaker_rank
FROM spoken_sentences JOIN meetings USING (event_id)
WHERE length_ms IS NOT NULL AND speaker_name IS NOT NULL
GROUP BY event_id, speaker_name, meeting_ms
