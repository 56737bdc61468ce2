-- Uses: spoken_sentences, interruptions
WITH members AS (
    SELECT
        instance,
        coalesce(gender, 'unknown') AS gender,
        coalesce(office, 'unknown') AS office,
        (SELECT sum(length_ms) FROM spoken_sentences s
         WHERE s.instance = r.instance AND speaker_name = label) AS ms,
        (SELECT sum(n_interruptions) FROM interruptions i
         WHERE i.instance = r.instance AND to_speaker = label) AS made,
        (SELECT sum(n_interruptions) FROM interruptions i
         WHERE i.instance = r.instance AND from_speaker = label) AS suffered
    FROM speaker_roster r
)
SELECT
    instance, gender, office,
    count(*) AS n_members,
    coalesce(sum(ms), 0)::BIGINT AS spoken_ms,
    spoken_ms / nullif(sum(spoken_ms) OVER (PARTITION BY instance), 0) AS time_share,
    coalesce(sum(made), 0)::BIGINT AS n_made,
    coalesce(sum(suffered), 0)::BIGINT AS n_suffered,
    n_suffered * 3600000 / nullif(spoken_ms, 0) AS suffered_per_hour
FROM members
GROUP BY instance, gender, office
