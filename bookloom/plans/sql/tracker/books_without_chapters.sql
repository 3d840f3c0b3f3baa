SELECT s.entity_id AS book_id, min(e.published_at) AS first_seen, max(e.published_at) AS last_seen
FROM statuses s JOIN ev e ON e.book_id = s.entity_id
WHERE s.entity_type = 'book' AND s.status = 'in_progress'
GROUP BY s.entity_id
HAVING count(*) FILTER (WHERE e.operation = 'add_chapter') = 0
