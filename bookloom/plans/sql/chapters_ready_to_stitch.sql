WITH chunks AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
           regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
           regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS digits
    FROM text_objects WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
), marked AS (
    SELECT c.*, EXISTS (SELECT 1 FROM audio_objects a WHERE a.size > 0 AND a.path =
        c.book_id || '/chunks/' || c.chapter_id || '/audio/chunk_' || c.digits || '.mp3') AS present
    FROM chunks c
)
SELECT book_id, chapter_id, count(*) AS n_expected, count(*) FILTER (WHERE present) AS n_present,
    count(*) FILTER (WHERE present) = count(*) AS ready,
    coalesce(list(TRY_CAST(digits AS INTEGER) ORDER BY TRY_CAST(digits AS INTEGER)) FILTER (WHERE NOT present), []) AS missing
FROM marked GROUP BY book_id, chapter_id
