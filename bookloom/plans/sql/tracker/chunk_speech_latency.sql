, per_chunk AS (
    SELECT chapter_id, chunk_index,
        arg_min(book_id, message_id) FILTER (WHERE operation = 'add_chunk') AS book_id,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'add_chunk') AS queued_at,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'update_chunk_status' AND status = 'in_progress') AS started_at,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'remove_chunk') AS done_at
    FROM ev WHERE operation IN ('add_chunk', 'update_chunk_status', 'remove_chunk')
    GROUP BY chapter_id, chunk_index
)
SELECT chapter_id, chunk_index, book_id, queued_at, started_at, done_at,
    (epoch_us(started_at) - epoch_us(queued_at)) / 1e6 AS wait_seconds,
    (epoch_us(done_at) - epoch_us(started_at)) / 1e6 AS speak_seconds
FROM per_chunk WHERE queued_at IS NOT NULL
