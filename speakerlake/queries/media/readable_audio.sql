-- The recordings, clips and examples that are whole 16-bit PCM WAV files, with format and samples.
-- Positions count from 1. Numbers are little-endian, hence the reversed bytes.
WITH RECURSIVE files AS (
    SELECT * FROM (
        SELECT 'recording' AS kind, path, content FROM audio_files
        UNION ALL
        SELECT 'clip', path, content FROM clip_files
        UNION ALL
        SELECT 'example', example_id::VARCHAR, audio FROM prepared_examples
    )
    WHERE content[1:4] = 'RIFF' AND content[9:12] = 'WAVE'
),
blocks(kind, path, tag, body_at, size) AS (
    SELECT kind, path, 'WAVE'::BLOB, 13::BIGINT, 0::BIGINT FROM files
    UNION ALL
    SELECT kind, path, head[1:4], head_at + 8,
        ('0x' || hex(head[8:8] || head[7:7] || head[6:6] || head[5:5]))::BIGINT
    FROM (
        SELECT
            kind, path, body_at + size + size % 2 AS head_at, content[head_at:head_at + 7] AS head
        FROM blocks JOIN files USING (kind, path)
        WHERE tag <> 'data'
    )
    WHERE octet_length(head) = 8
),
bodies AS (
    SELECT kind, path, tag, content[body_at:body_at + size - 1] AS body
    FROM blocks JOIN files USING (kind, path)
    WHERE body_at + size - 1 <= octet_length(content)
)
SELECT
    kind,
    path,
    ('0x' || hex(f.body[4:4] || f.body[3:3]))::INT AS channels,
    ('0x' || hex(f.body[8:8] || f.body[7:7] || f.body[6:6] || f.body[5:5]))::INT AS sample_rate,
    octet_length(d.body) // (2 * channels) AS n_frames,
    n_frames * 1000 // sample_rate AS duration_ms,
    d.body AS pcm
FROM bodies f JOIN bodies d USING (kind, path)
WHERE f.tag = 'fmt ' AND d.tag = 'data'
    AND hex(f.body[1:2]) = '0100' AND hex(f.body[15:16]) = '1000'
