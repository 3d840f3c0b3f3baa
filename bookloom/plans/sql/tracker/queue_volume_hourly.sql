SELECT date_trunc('hour', published_at) AS window_start, queue,
    CASE WHEN reject_reason IS NOT NULL THEN 'rejected' WHEN queue = 'tracker' THEN operation ELSE 'job' END AS operation,
    count(*) AS n_rows, count(DISTINCT message_id) AS n_distinct
FROM checked GROUP BY ALL
