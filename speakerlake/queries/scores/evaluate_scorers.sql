-- Uses: labeled_votes
WITH truths AS (
    SELECT
        scorer, label, count(*) AS n_true, count(*) FILTER (best_label = label) AS n_right,
        sum(-ln(greatest(true_label_probability, 1e-15))) AS total_loss
    FROM labeled_votes
    GROUP BY ALL
),
guesses AS (
    SELECT scorer, best_label AS label, count(*) AS n_guessed FROM labeled_votes GROUP BY ALL
)
SELECT
    scorer,
    sum(n_true)::BIGINT AS n_sentences,
    sum(n_right) / n_sentences AS accuracy,
    sum(n_true * coalesce(n_right / n_guessed, 0)) / n_sentences AS precision,
    avg(n_right / n_true) AS macro_recall,
    sum(total_loss) / n_sentences AS loss
FROM truths LEFT JOIN guesses USING (scorer, label)
GROUP BY scorer
