-- The transcript files that are one JSON object with an array of sentences.
SELECT path, document, json_extract(document, '$.sentences[*]') AS sentences
FROM (SELECT path, CASE WHEN json_valid(content) THEN content END AS document FROM transcript_files)
WHERE json_type(document, '$.sentences') = 'ARRAY'
