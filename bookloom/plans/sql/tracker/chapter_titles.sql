, named AS (SELECT DISTINCT chapter_id FROM ev WHERE chapter_id IS NOT NULL),
titles AS (
    SELECT chapter_id, arg_max(chapter_title, message_id) AS stored FROM ev WHERE operation = 'add_chapter'
    GROUP BY chapter_id
)
SELECT n.chapter_id,
    CASE WHEN coalesce(t.stored, '') = '' THEN 'Chapter ' || n.chapter_id ELSE t.stored END AS title,
    coalesce(t.stored, '') <> '' AS has_title
FROM named n LEFT JOIN titles t USING (chapter_id)
