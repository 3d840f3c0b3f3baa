WITH files AS (
    SELECT book_id, received_at, content FROM book_uploads WHERE content IS NOT NULL AND octet_length(content) > 0
), groups AS (
    SELECT content, count(*) AS copies, arg_min(book_id, (received_at, book_id)) AS first_book_id
    FROM files GROUP BY content HAVING count(*) >= 2
)
SELECT f.book_id, g.first_book_id, g.copies, f.book_id = g.first_book_id AS is_first
FROM files f JOIN groups g USING (content)
