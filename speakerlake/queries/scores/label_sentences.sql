-- Uses: session_sentences, read_annotations
WITH per_label AS (
    SELECT
        session_id, sentence_index, length_ms, label,
        sum(least(s.end_ms, a.end_ms) - greatest(s.start_ms, a.start_ms))::BIGINT AS overlap_ms
    FROM session_sentences s JOIN read_annotations a ON conversation_id = session_id
    WHERE usable AND length_ms IS NOT NULL AND s.start_ms < a.end_ms AND a.start_ms < s.end_ms
    GROUP BY ALL
)
SELECT session_id, sentence_index, label, overlap_ms, count(*) OVER sentence AS n_labels
FROM per_label
WINDOW sentence AS (PARTITION BY session_id, sentence_index)
QUALIFY row_number() OVER (sentence ORDER BY overlap_ms DESC, label) = 1
    AND 2 * overlap_ms >= length_ms
