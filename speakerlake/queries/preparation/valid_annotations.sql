-- The '.json' annotation files that are one JSON object with an array of monologues.
SELECT
    path,
    regexp_extract(path, '([^/]*)\.json$', 1) AS conversation_id,
    json_extract(document, '$.monologues[*]') AS monologues
FROM (SELECT path, CASE WHEN json_valid(content) THEN content END AS document FROM annotation_files)
WHERE suffix(path, '.json') AND json_type(document, '$.monologues') = 'ARRAY'
