, per_chunk AS (
    SELECT chapter_id, chunk_index,
        arg_min(book_id, message_id) FILTER (WHERE operation = 'add_chunk') AS book_id,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'add_chunk') AS queued_at,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'update_chunk_status' AND status = 'in_progress') AS started_at,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'remove_chunk') AS done_at
    FROM ev WHERE operation IN ('add_chunk', 'update_chunk_status', 'remove_chunk')
    GROUP BY chapter_id, chunk_index
)
, latency AS (
    SELECT chapter_id, chunk_index, book_id, (epoch_us(done_at) - epoch_us(started_at)) / 1e6 AS speak_seconds
    FROM per_chunk WHERE queued_at IS NOT NULL
), pairs AS (
    SELECT CAST(t.size AS DOUBLE) AS x, l.speak_seconds AS y FROM latency l JOIN text_objects t
      ON t.path = l.book_id || '/chunks/' || l.chapter_id || '/chunk_' || CAST(l.chunk_index AS VARCHAR) || '.txt'
    WHERE l.speak_seconds IS NOT NULL
)
SELECT count(*) AS n_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2
FROM pairs
