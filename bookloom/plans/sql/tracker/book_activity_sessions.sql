, distinct_ev AS (
    SELECT DISTINCT message_id, book_id, chapter_id, published_at FROM ev
), gaps AS (
    SELECT *, CASE WHEN lag(published_at) OVER w IS NULL
                     OR published_at - lag(published_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM distinct_ev WINDOW w AS (PARTITION BY book_id ORDER BY published_at, message_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY book_id ORDER BY published_at, message_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM gaps
)
SELECT book_id, min(published_at) AS session_start, max(published_at) AS session_end, count(*) AS n_events,
    count(DISTINCT chapter_id) AS n_chapters
FROM numbered GROUP BY book_id, session
