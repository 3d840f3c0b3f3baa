, finished AS (
    SELECT regexp_extract(path, '^([^/]+)/audio/([^/]+)\.mp3$', 2) AS chapter_id,
           min(regexp_extract(path, '^([^/]+)/audio/([^/]+)\.mp3$', 1)) AS audio_book_id
    FROM audio_objects WHERE size > 0 AND regexp_matches(path, '^([^/]+)/audio/([^/]+)\.mp3$')
    GROUP BY 1
), chapter_status AS (
    SELECT entity_id AS chapter_id, status, book_id FROM statuses WHERE entity_type = 'chapter'
)
SELECT coalesce(f.chapter_id, c.chapter_id) AS chapter_id,
    CASE WHEN f.chapter_id IS NOT NULL THEN f.audio_book_id ELSE c.book_id END AS book_id,
    CASE WHEN f.chapter_id IS NOT NULL THEN 'audio_not_completed' ELSE 'completed_without_audio' END AS issue,
    c.status
FROM finished f FULL OUTER JOIN chapter_status c ON f.chapter_id = c.chapter_id
WHERE (f.chapter_id IS NOT NULL AND coalesce(c.status, '') <> 'completed')
   OR (f.chapter_id IS NULL AND c.status = 'completed')
