-- Uses: read_labeled_clips
SELECT path, conversation_id, label
FROM read_labeled_clips
WHERE conversation_id IN (SELECT id FROM meeting_sessions)
