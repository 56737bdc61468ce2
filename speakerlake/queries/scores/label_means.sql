-- Each label's mean over the chunks of a sentence, from the latest valid record of each chunk.
-- Uses: checked_scores
WITH current_scores AS (
    FROM checked_scores
    WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY scorer, session_id, sentence_index, chunk_index, label
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
sizes AS (
    SELECT scorer, session_id, sentence_index, count(DISTINCT chunk_index) AS n_chunks
    FROM current_scores
    GROUP BY ALL
)
SELECT
    scorer, session_id, sentence_index, n_chunks, label,
    sum(score ORDER BY chunk_index) / n_chunks AS mean
FROM current_scores JOIN sizes USING (scorer, session_id, sentence_index)
GROUP BY scorer, session_id, sentence_index, n_chunks, label
