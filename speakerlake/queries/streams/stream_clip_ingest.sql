-- Uses: cut_chunks, conversation_splits
SELECT path, chunk_index, conversation_id, label, pcm_sha256, split
FROM cut_chunks JOIN conversation_splits USING (conversation_id)
WHERE origin = 'clip'
