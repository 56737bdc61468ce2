-- Uses: session_sentences, checked_scores
WITH chunks AS (
    SELECT
        session_id, sentence_index, ((cut_ms - s.start_ms) // 2000)::INT AS chunk_index,
        cut_ms AS start_ms, least(cut_ms + 2000, s.end_ms) AS end_ms
    FROM (
        SELECT *, unnest(range(start_ms, end_ms, 2000)) AS cut_ms
        FROM session_sentences
        WHERE length_ms - 500 < 2000 * 2 ** 31
    ) s
    WHERE s.end_ms - cut_ms >= 500
),
logged AS (
    SELECT session_id, sentence_index, chunk_index, count(*) FILTER (valid) AS n_valid
    FROM checked_scores
    WHERE scorer = 'main-v2'
    GROUP BY ALL
)
SELECT chunks.*, CASE WHEN n_valid IS NULL THEN 'never_scored' ELSE 'failed' END AS reason
FROM chunks LEFT JOIN logged USING (session_id, sentence_index, chunk_index)
WHERE coalesce(n_valid, 0) = 0
