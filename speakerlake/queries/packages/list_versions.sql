-- Uses: ranked_pushes
SELECT *, 'hash: ' || top_hash || ' -- message: ''' || coalesce(message, 'None') || '''' AS line
FROM ranked_pushes
WHERE recency <= 10
