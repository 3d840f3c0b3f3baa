WITH chunks AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
        TRY_CAST(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS INTEGER) AS chunk_index,
        try(decode(content)) AS text
    FROM text_objects WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
)
SELECT book_id, chapter_id, chunk_index, 'mp3' AS format,
    CASE WHEN text IS NOT NULL THEN encode(md5(text)) END AS audio,
    CASE WHEN text IS NULL THEN 'text is not valid UTF-8' END AS error
FROM chunks WHERE chunk_index > 0
