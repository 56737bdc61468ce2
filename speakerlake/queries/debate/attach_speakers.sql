-- Uses: spoken_sentences
SELECT session_id, sentence_index, start_ms, end_ms, text, speaker_name, source
FROM spoken_sentences
