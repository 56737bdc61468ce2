-- Uses: spoken_sentences
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY session_id ORDER BY sentence_index)
        - row_number() OVER (PARTITION BY session_id, speaker_name ORDER BY sentence_index) AS run
    FROM spoken_sentences
    WHERE length_ms IS NOT NULL
)
SELECT
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY min(sentence_index))::INT AS turn_no,
    speaker_name,
    min(sentence_index) AS first_sentence,
    count(*) AS n_sentences,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms,
    sum(length_ms)::BIGINT AS spoken_ms
FROM runs
WHERE speaker_name IS NOT NULL
GROUP BY session_id, speaker_name, run
