-- Every sentence with its session, named by the current scorer's vote where there is one.
-- Uses: session_sentences, vote_speakers
SELECT
    s.* REPLACE (coalesce(speaker, speaker_name) AS speaker_name),
    CASE WHEN speaker IS NOT NULL THEN 'vote' WHEN s.speaker_name IS NOT NULL THEN 'kept'
         ELSE 'none' END AS source
FROM session_sentences s
LEFT JOIN (FROM vote_speakers WHERE scorer = 'main-v2') USING (session_id, sentence_index)
