, jobs AS (
    SELECT book_id, chapter_id, chunk_index, min(message_id) AS first_id, min(published_at) AS first_at
    FROM checked WHERE queue = 'speech' AND reject_reason IS NULL
    GROUP BY book_id, chapter_id, chunk_index
), removed AS (
    SELECT book_id, chapter_id, chunk_index, max(message_id) AS last_remove
    FROM ev WHERE operation = 'remove_chunk' GROUP BY book_id, chapter_id, chunk_index
), marked AS (
    SELECT j.*, r.last_remove IS NULL OR r.last_remove <= j.first_id AS unfinished
    FROM jobs j LEFT JOIN removed r USING (book_id, chapter_id, chunk_index)
)
SELECT book_id, count(*) AS n_jobs, count(*) FILTER (WHERE unfinished) AS n_unfinished,
    min(first_at) FILTER (WHERE unfinished) AS oldest_unfinished
FROM marked GROUP BY book_id HAVING count(*) FILTER (WHERE unfinished) > 0
