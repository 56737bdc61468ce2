-- Each passing of the floor between two named speakers; cut_ms is null unless it interrupts.
-- Uses: spoken_sentences
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sentence_index) AS place
    FROM spoken_sentences
    WHERE length_ms IS NOT NULL
)
SELECT
    a.instance, a.session_id, a.speaker_name AS from_speaker, b.speaker_name AS to_speaker,
    CASE WHEN a.start_ms <= b.start_ms AND b.start_ms < a.end_ms
         THEN least(a.end_ms, b.end_ms) - b.start_ms END AS cut_ms
FROM timed a JOIN timed b ON b.session_id = a.session_id AND b.place = a.place + 1
WHERE a.speaker_name <> b.speaker_name
