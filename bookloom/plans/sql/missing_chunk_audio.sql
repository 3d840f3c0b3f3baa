WITH chunks AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
           regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
           regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS digits,
           size
    FROM text_objects WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
)
SELECT c.book_id, c.chapter_id, TRY_CAST(c.digits AS INTEGER) AS chunk_index,
    CASE WHEN a.path IS NULL THEN 'absent' ELSE 'empty' END AS reason, c.size AS n_text_bytes
FROM chunks c
LEFT JOIN audio_objects a ON a.path = c.book_id || '/chunks/' || c.chapter_id || '/audio/chunk_' || c.digits || '.mp3'
WHERE a.path IS NULL OR a.size = 0
