-- Components of documents that share 80% of their word pairs, from all pairs.
WITH RECURSIVE texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        CASE WHEN len(words) = 1 THEN words ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END
    ) AS shingle
    FROM texts
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT s.doc_id, other FROM sharing s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
), components AS (
    SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
