SELECT s.entity_id AS book_id, s.status,
    coalesce(c.total_chapters, 0) AS total_chapters, coalesce(c.completed_chapters, 0) AS completed_chapters,
    coalesce((SELECT list({'chapter_id': m.chapter_id, 'status': cs.status} ORDER BY m.chapter_id)
              FROM members m LEFT JOIN statuses cs ON cs.entity_type = 'chapter' AND cs.entity_id = m.chapter_id
              WHERE m.book_id = s.entity_id), []) AS chapters,
    CASE WHEN coalesce(c.total_chapters, 0) > 0
         THEN 100.0 * c.completed_chapters / c.total_chapters END AS percent_done
FROM statuses s LEFT JOIN counters c ON c.book_id = s.entity_id
WHERE s.entity_type = 'book'
