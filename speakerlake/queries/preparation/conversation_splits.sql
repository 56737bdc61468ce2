-- The split of every conversation: 32 bits of a seeded hash, cut at 60 and 80 percent.
-- Uses: chunk_clips
SELECT
    conversation_id,
    CASE WHEN draw < 0.6 THEN 'train' WHEN draw < 0.8 THEN 'test' ELSE 'valid' END AS split
FROM (
    SELECT conversation_id, ('0x' || sha256('42:' || conversation_id)[1:8])::BIGINT / 2 ^ 32 AS draw
    FROM (
        SELECT conversation_id FROM prepared_examples UNION SELECT conversation_id FROM chunk_clips
    )
)
