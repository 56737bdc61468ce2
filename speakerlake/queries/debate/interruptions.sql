-- Uses: handovers
SELECT
    instance, from_speaker, to_speaker,
    count(*) AS n_handovers,
    count(cut_ms) AS n_interruptions,
    coalesce(sum(cut_ms), 0)::BIGINT AS overlap_ms,
    n_interruptions / n_handovers AS interruption_rate
FROM handovers
GROUP BY instance, from_speaker, to_speaker
