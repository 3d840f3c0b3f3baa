, per_index AS (
    SELECT chapter_id, chunk_index, arg_max(operation, message_id) AS last_op,
        count(*) FILTER (WHERE operation = 'add_chunk') AS adds,
        count(*) FILTER (WHERE operation = 'remove_chunk') AS removes
    FROM ev WHERE operation IN ('add_chunk', 'remove_chunk') GROUP BY chapter_id, chunk_index
), per_chapter AS (
    SELECT chapter_id, count(*) FILTER (WHERE adds > 0) AS n_registered,
        count(*) FILTER (WHERE removes > 0) AS n_spoken,
        count(*) FILTER (WHERE last_op = 'add_chunk') AS n_pending
    FROM per_index GROUP BY chapter_id
), book_of AS (
    SELECT chapter_id, arg_max(book_id, message_id) AS book_id FROM ev WHERE operation = 'add_chunk'
    GROUP BY chapter_id
)
SELECT p.chapter_id, b.book_id, p.n_registered, p.n_spoken, p.n_pending,
    100.0 * (p.n_registered - p.n_pending) / p.n_registered AS percent_done
FROM per_chapter p JOIN book_of b USING (chapter_id) WHERE p.n_registered > 0
