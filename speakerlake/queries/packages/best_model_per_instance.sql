-- Uses: training_run_history
SELECT
    package[:-7] AS instance,
    eval_hash AS top_hash,
    started_at,
    accuracy,
    pin.top_hash AS pinned_hash,
    max(CASE WHEN eval_hash = pin.top_hash THEN accuracy END)
        OVER (PARTITION BY package) AS pinned_accuracy,
    coalesce(eval_hash = pin.top_hash, false) AS is_pinned
FROM training_run_history LEFT JOIN model_pins pin ON package = pin.instance || '/model'
WHERE accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY package ORDER BY accuracy DESC, started_at DESC) = 1
