WITH per_message AS (
    SELECT queue, CAST(published_at AS DATE) AS day, message_id, count(*) AS copies
    FROM queue_messages GROUP BY ALL
)
SELECT queue, day, sum(copies) AS n_rows, count(*) AS n_messages, sum(copies) - count(*) AS n_redelivered,
    count(*) FILTER (WHERE copies > 1) AS n_twice
FROM per_message GROUP BY queue, day
