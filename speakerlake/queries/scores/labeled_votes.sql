-- The votes on hand-labeled sentences, with the mean score of the true label.
-- Uses: vote_speakers, label_sentences, label_means
SELECT scorer, best_label, confidence, label, coalesce(mean, 0) AS true_label_probability
FROM vote_speakers
JOIN label_sentences USING (session_id, sentence_index)
LEFT JOIN label_means USING (scorer, session_id, sentence_index, label)
