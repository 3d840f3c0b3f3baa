, admitted AS (
    SELECT book_id, arg_min(published_at, message_id) FILTER (WHERE operation = 'add_book') AS admitted_at,
        count(DISTINCT chapter_id) FILTER (WHERE operation = 'add_chapter') AS n_chapters
    FROM ev GROUP BY book_id
), first_done AS (
    SELECT book_id, arg_min(published_at, message_id) AS completed_at FROM completions GROUP BY book_id
)
SELECT a.book_id, a.admitted_at, f.completed_at,
    (epoch_us(f.completed_at) - epoch_us(a.admitted_at)) / 1e6 AS turnaround_seconds, a.n_chapters
FROM admitted a LEFT JOIN first_done f USING (book_id) WHERE a.admitted_at IS NOT NULL
