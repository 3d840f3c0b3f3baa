, pending AS (
    SELECT chapter_id, chunk_index FROM ev WHERE operation IN ('add_chunk', 'remove_chunk')
    GROUP BY chapter_id, chunk_index HAVING arg_max(operation, message_id) = 'add_chunk'
), per_chapter AS (
    SELECT chapter_id, count(*) AS n_pending FROM pending GROUP BY chapter_id
), last_event AS (
    SELECT chapter_id, max(published_at) AS last_event_at FROM ev WHERE chapter_id IS NOT NULL GROUP BY chapter_id
), last_add AS (
    SELECT chapter_id, arg_max(book_id, message_id) AS book_id FROM ev WHERE operation = 'add_chunk' GROUP BY chapter_id
), log_end AS (SELECT max(published_at) AS end_at FROM queue_messages)
SELECT p.chapter_id, a.book_id, p.n_pending, l.last_event_at,
    CAST(floor((epoch_us(e.end_at) - epoch_us(l.last_event_at)) / 60000000) AS BIGINT) AS idle_minutes
FROM per_chapter p JOIN last_event l USING (chapter_id) LEFT JOIN last_add a USING (chapter_id), log_end e
WHERE l.last_event_at < e.end_at - INTERVAL 1 HOUR
