WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, 1))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
