-- Uses: read_annotations
SELECT
    path, segment_index, ((cut_ms - s.start_ms) // 2000)::INT AS chunk_index,
    conversation_id, label, cut_ms AS start_ms, least(cut_ms + 2000, s.end_ms) AS end_ms
FROM (
    SELECT *, unnest(range(start_ms, end_ms, 2000)) AS cut_ms
    FROM read_annotations
    WHERE usable AND end_ms::HUGEINT - start_ms - 500 < 2000 * 2 ** 31
) s
WHERE s.end_ms - cut_ms >= 500
