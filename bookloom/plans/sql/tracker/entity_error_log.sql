, errors AS (
    SELECT body_book_id AS book_id, message_id, reject_reason AS message FROM checked
    WHERE reject_reason IS NOT NULL AND coalesce(body_book_id, '') <> ''
    UNION ALL
    SELECT book_id, message_id, 'failed ' || CASE operation WHEN 'update_book_status' THEN 'book'
        WHEN 'update_chapter_status' THEN 'chapter' ELSE 'chunk' END
    FROM ev WHERE status = 'failed'
      AND operation IN ('update_book_status', 'update_chapter_status', 'update_chunk_status')
)
SELECT book_id, count(*) AS n_errors,
    list({'message_id': message_id, 'message': message} ORDER BY message_id, message) AS errors
FROM errors GROUP BY book_id
