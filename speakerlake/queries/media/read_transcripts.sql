-- Uses: valid_transcripts
SELECT
    path,
    sentence_index::INT AS sentence_index,
    round((sentence ->> 'start_time')::DOUBLE * 1000)::BIGINT AS start_ms,
    round((sentence ->> 'end_time')::DOUBLE * 1000)::BIGINT AS end_ms,
    sentence ->> 'text' AS text,
    sentence ->> 'speaker_name' AS speaker_name
FROM (
    SELECT path, unnest(range(len(sentences))) AS sentence_index, unnest(sentences) AS sentence
    FROM valid_transcripts
)
