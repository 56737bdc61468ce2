-- Uses: checked_scores
SELECT
    scorer,
    make_timestamp(epoch_us(scored_at))::DATE AS scored_on,
    count(*) AS n_records,
    count(*) FILTER (NOT valid) AS n_invalid,
    count(*) FILTER (valid AND score >= 0.75) AS n_confident,
    avg(score) FILTER (valid AND score >= 0.75) AS mean_confident_score
FROM (SELECT DISTINCT * FROM checked_scores)
GROUP BY ALL
