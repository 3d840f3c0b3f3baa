, titles AS (
    SELECT chapter_id, arg_max(chapter_title, message_id) AS stored FROM ev WHERE operation = 'add_chapter'
    GROUP BY chapter_id
), listing AS (
    SELECT m.book_id, m.chapter_id, s.status,
        CASE WHEN coalesce(t.stored, '') = '' THEN 'Chapter ' || m.chapter_id ELSE t.stored END AS title
    FROM members m
    LEFT JOIN statuses s ON s.entity_type = 'chapter' AND s.entity_id = m.chapter_id
    LEFT JOIN titles t ON t.chapter_id = m.chapter_id
)
SELECT book_id, regexp_replace(title, '[^\p{L}\p{N} _-]', '_', 'g') AS base, count(*) AS n_chapters,
    list(chapter_id ORDER BY chapter_id) AS chapter_ids
FROM listing GROUP BY 1, 2 HAVING count(*) >= 2
