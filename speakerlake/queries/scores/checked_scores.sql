-- The score log with a flag on the records that hold a label and a probability.
-- NaN is tested as text: Parquet statistics leave it out, and DuckDB drops numeric tests by them.
SELECT *,
    coalesce(
        label IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT contains(score::VARCHAR, 'nan'), false
    ) AS valid
FROM chunk_scores
