-- Uses: vote_speakers
SELECT
    session_id,
    count(*) FILTER (older.speaker = newer.speaker) AS n_same,
    count(*) FILTER (older.speaker <> newer.speaker) AS n_changed,
    count(newer.speaker) FILTER (older.speaker IS NULL) AS n_gained,
    count(older.speaker) FILTER (newer.speaker IS NULL) AS n_lost,
    count(*) - n_same - n_changed - n_gained - n_lost AS n_neither,
    n_same / nullif(n_same + n_changed, 0) AS agreement
FROM (FROM vote_speakers WHERE scorer = 'main-v1') older
FULL JOIN (FROM vote_speakers WHERE scorer = 'main-v2') newer USING (session_id, sentence_index)
GROUP BY session_id
