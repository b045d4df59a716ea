WITH RECURSIVE lowered AS (
    SELECT doc_id, list_transform(words, lambda word:
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS words
    FROM ${document_words} WHERE len(words) > 0),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM lowered),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
