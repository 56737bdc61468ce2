-- One flat row per session.
SELECT DISTINCT
    id AS session_id, instance, event.id AS event_id, session_datetime, transcript_path, audio_path,
    listed_at, make_timestamp(epoch_us(session_datetime)) AS began_utc
FROM meeting_sessions
