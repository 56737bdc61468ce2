-- Uses: label_means
SELECT
    scorer, session_id, sentence_index, n_chunks, label AS best_label, mean AS confidence,
    CASE WHEN mean >= 0.75 THEN label END AS speaker
FROM label_means
QUALIFY row_number() OVER (
    PARTITION BY scorer, session_id, sentence_index ORDER BY mean DESC, label
) = 1
