-- Each sentence's declared values, and the names of its other fields, whose layout is open.
-- Uses: valid_transcripts
WITH sentences AS (
    SELECT
        path,
        if(json_type(document, '$.source') = 'VARCHAR', document ->> 'source', NULL) AS source,
        unnest(range(len(sentences))) AS sentence_index,
        unnest(sentences) AS s
    FROM valid_transcripts
)
SELECT
    path,
    sentence_index::INT AS sentence_index,
    source,
    if(json_type(s, '$.text') = 'VARCHAR', s ->> 'text', NULL) AS text,
    if(json_type(s, '$.confidence') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), s ->> 'confidence', NULL)
        ::DOUBLE AS confidence,
    if(json_type(s, '$.words') = 'ARRAY', json_array_length(s, '$.words'), NULL)::BIGINT AS n_words,
    if(n_words IS NULL, NULL, coalesce(array_to_string(
        [word ->> 'text' FOR word IN json_extract(s, '$.words[*]')
            IF json_type(word, '$.text') = 'VARCHAR'], ' '), '')) AS words,
    coalesce(array_to_string(list_sort(
        [name FOR name IN json_keys(s) IF name NOT IN ('text', 'confidence', 'words')]), ','), '')
        AS other_names,
    try_cast(if(json_type(s, '$.index') IN ('BIGINT', 'UBIGINT'), s ->> 'index', NULL) AS BIGINT)
        AS stated_index
FROM sentences
