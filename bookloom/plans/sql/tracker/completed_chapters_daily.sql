, firsts AS (
    SELECT chapter_id, arg_min(published_at, message_id) AS finished_at, arg_min(book_id, message_id) AS book_id
    FROM ev WHERE (operation = 'update_chapter_status' AND status = 'completed') OR operation = 'remove_chapter'
    GROUP BY chapter_id
)
SELECT CAST(finished_at AS DATE) AS day, count(*) AS n_chapters, count(DISTINCT book_id) AS n_books
FROM firsts GROUP BY 1
