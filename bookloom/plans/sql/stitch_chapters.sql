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
), stitched AS (
    SELECT book_id, chapter_id, CAST(count(*) AS INTEGER) AS n_segments, CAST(min(n) AS INTEGER) AS first_index,
        CAST(max(n) AS INTEGER) AS last_index,
        list_reduce(list(content ORDER BY n, name), lambda a, b: a || b) AS audio
    FROM segments GROUP BY book_id, chapter_id
)
SELECT book_id, chapter_id, n_segments, first_index, last_index, audio, CAST(octet_length(audio) AS BIGINT) AS n_bytes
FROM stitched
