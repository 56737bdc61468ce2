-- Uses: labeled_votes
SELECT
    scorer,
    threshold_pct,
    count(*) AS n_sentences,
    count(*) FILTER (confidence >= threshold_pct / 100) AS n_named,
    count(*) FILTER (confidence >= threshold_pct / 100 AND best_label = label) AS n_right,
    n_named / n_sentences AS coverage,
    n_right / nullif(n_named, 0) AS precision
FROM (SELECT *, unnest(range(50, 100, 5))::INT AS threshold_pct FROM labeled_votes)
GROUP BY scorer, threshold_pct
