-- Uses: spoken_sentences
SELECT
    session_id,
    speaker_name,
    CASE WHEN label IS NULL THEN 'not_on_roster'
         WHEN began_utc::DATE < term_start THEN 'before_term'
         WHEN began_utc::DATE >= term_end THEN 'after_term' END AS reason,
    count(*) AS n_sentences,
    count(*) FILTER (source = 'vote') AS n_voted
FROM spoken_sentences s
LEFT JOIN speaker_roster r ON r.instance = s.instance AND label = speaker_name
WHERE speaker_name IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
