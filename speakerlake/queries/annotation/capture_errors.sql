-- Uses: distinct_sessions, valid_transcripts, read_audio, pull_model
WITH models AS (
    SELECT instance, from_json(
        CASE WHEN json_valid(try(decode(content))) THEN decode(content) END,
        '{"labels": ["VARCHAR"], "weights": [["DOUBLE"]], "bias": ["DOUBLE"]}'
    ) AS m
    FROM pull_model JOIN package_files USING (top_hash)
    WHERE relative_path = 'model.json' AND logical_key = 'trained-model/model.json'
),
equipped AS (
    SELECT instance
    FROM (SELECT *, len(m.labels) AS n FROM models)
    WHERE n > 0 AND list_unique(m.labels) = n AND len(m.bias) = n AND list_count(m.bias) = n
        AND len(m.weights) = n
        AND len([w FOR w IN m.weights IF len(w) = 24 AND list_count(w) = 24]) = n
)
SELECT
    session_id,
    transcript_path AS transcript,
    CASE
        WHEN t.path IS NULL THEN 'missing_transcript'
        WHEN v.path IS NULL THEN 'bad_transcript'
        WHEN a.path IS NULL THEN 'missing_audio'
        WHEN NOT a.readable THEN 'bad_audio'
        WHEN e.instance IS NULL THEN 'no_model'
    END AS error
FROM distinct_sessions s
LEFT JOIN transcript_files t ON t.path = transcript_path
LEFT JOIN valid_transcripts v ON v.path = transcript_path
LEFT JOIN read_audio a ON a.path = audio_path
LEFT JOIN equipped e ON e.instance = s.instance
WHERE error IS NOT NULL
