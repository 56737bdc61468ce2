-- Uses: valid_annotations
SELECT
    path,
    segment_index::INT AS segment_index,
    conversation_id,
    monologue ->> '$.speaker.id' AS label,
    round((monologue ->> 'start')::DOUBLE * 1000)::BIGINT AS start_ms,
    round((monologue ->> 'end')::DOUBLE * 1000)::BIGINT AS end_ms,
    coalesce(label <> '' AND 0 <= start_ms AND start_ms < end_ms, false) AS usable
FROM (
    SELECT
        path, conversation_id,
        unnest(range(len(monologues))) AS segment_index, unnest(monologues) AS monologue
    FROM valid_annotations
)
