, chunk_ev AS (
    SELECT *, CASE WHEN operation = 'add_chunk' THEN 1 ELSE 0 END AS member
    FROM ev WHERE operation IN ('add_chunk', 'remove_chunk')
), chunk_delta AS (
    SELECT *, member - coalesce(lag(member) OVER (PARTITION BY chapter_id, chunk_index ORDER BY message_id, rid), 0) AS d_size
    FROM chunk_ev
), chunk_scan AS (
    SELECT *, sum(d_size) OVER (PARTITION BY chapter_id ORDER BY message_id, rid
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS size
    FROM chunk_delta
)
SELECT message_id, book_id, chapter_id FROM chunk_scan WHERE operation = 'remove_chunk' AND size = 0
