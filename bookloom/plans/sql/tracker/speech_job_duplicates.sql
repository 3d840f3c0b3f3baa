, deliveries AS (
    SELECT book_id, chapter_id, chunk_index, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages
    FROM checked WHERE queue = 'speech' AND reject_reason IS NULL
    GROUP BY book_id, chapter_id, chunk_index HAVING count(*) > 1
)
SELECT d.book_id, d.chapter_id, d.chunk_index, d.n_messages, d.n_deliveries, t.size AS text_bytes,
    (d.n_deliveries - 1) * t.size AS extra_bytes
FROM deliveries d LEFT JOIN text_objects t
  ON t.path = d.book_id || '/chunks/' || d.chapter_id || '/chunk_' || CAST(d.chunk_index AS VARCHAR) || '.txt'
