, titles AS (
    SELECT chapter_id, arg_max(chapter_title, message_id) AS stored FROM ev WHERE operation = 'add_chapter'
    GROUP BY chapter_id
), listing AS (
    SELECT m.book_id, m.chapter_id, s.status,
        CASE WHEN coalesce(t.stored, '') = '' THEN 'Chapter ' || m.chapter_id ELSE t.stored END AS title
    FROM members m
    LEFT JOIN statuses s ON s.entity_type = 'chapter' AND s.entity_id = m.chapter_id
    LEFT JOIN titles t ON t.chapter_id = m.chapter_id
), named AS (
    SELECT book_id, chapter_id,
        CASE WHEN title IS NULL THEN 'chapter_' || chapter_id
             ELSE regexp_replace(title, '[^\p{L}\p{N} _-]', '_', 'g') END AS base
    FROM listing
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY book_id, base ORDER BY chapter_id) AS n FROM named
), sizes AS (
    SELECT regexp_extract(path, '^([^/]+)/audio/([^/]+)\.mp3$', 1) AS book_id,
           regexp_extract(path, '^([^/]+)/audio/([^/]+)\.mp3$', 2) AS chapter_id, max(size) AS n_bytes
    FROM audio_objects WHERE regexp_matches(path, '^([^/]+)/audio/([^/]+)\.mp3$') GROUP BY 1, 2
)
SELECT n.book_id, n.chapter_id,
    CASE WHEN n.n = 1 THEN n.base || '.mp3' ELSE n.base || ' (' || CAST(n.n AS VARCHAR) || ').mp3' END AS file_name,
    s.n_bytes IS NOT NULL AS has_audio, s.n_bytes
FROM numbered n LEFT JOIN sizes s USING (book_id, chapter_id)
