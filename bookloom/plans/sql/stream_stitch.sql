WITH segments AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$', 2) AS chapter_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$', 3) AS name,
        CAST(regexp_extract(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$', 3),
                            '^chunk_([0-9]+)\.mp3$', 1) AS DECIMAL(38, 0)) AS n,
        content
    FROM audio_objects
    WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$')
      AND regexp_matches(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$', 3), '^chunk_([0-9]+)\.mp3$')
), expected AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS digits
    FROM text_objects
    WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
      AND TRY_CAST(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS INTEGER) > 0
), ready AS (
    SELECT book_id, chapter_id FROM expected e
    GROUP BY book_id, chapter_id
    HAVING bool_and(EXISTS (SELECT 1 FROM audio_objects a WHERE a.size > 0 AND a.path =
        e.book_id || '/chunks/' || e.chapter_id || '/audio/chunk_' || e.digits || '.mp3'))
), stitched AS (
    SELECT book_id, chapter_id, CAST(count(*) AS INTEGER) AS n_segments,
        list_reduce(list(content ORDER BY n, name), lambda a, b: a || b) AS audio
    FROM segments WHERE (book_id, chapter_id) IN (SELECT (book_id, chapter_id) FROM ready)
    GROUP BY book_id, chapter_id
)
SELECT book_id, chapter_id, n_segments, audio, CAST(octet_length(audio) AS BIGINT) AS n_bytes FROM stitched
