, spoken AS (
    SELECT arg_min(published_at, message_id) FILTER (WHERE operation = 'update_chunk_status' AND status = 'in_progress') AS started_at,
        arg_min(published_at, message_id) FILTER (WHERE operation = 'remove_chunk') AS done_at
    FROM ev WHERE operation IN ('add_chunk', 'update_chunk_status', 'remove_chunk')
    GROUP BY chapter_id, chunk_index
    HAVING count(*) FILTER (WHERE operation = 'add_chunk') > 0 AND done_at > started_at
), pieces AS (
    SELECT hour, greatest(started_at, hour) AS s, least(done_at, hour + INTERVAL 1 HOUR) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', started_at),
              date_trunc('hour', done_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM spoken)
), at_once AS (
    SELECT a.hour, a.s, count(*) AS n
    FROM (SELECT DISTINCT hour, s FROM pieces) a JOIN pieces b ON a.hour = b.hour AND b.s <= a.s AND b.e > a.s
    GROUP BY a.hour, a.s
)
SELECT hour, (SELECT max(n) FROM at_once o WHERE o.hour = p.hour) AS peak_chunks,
    sum(epoch_us(e) - epoch_us(s)) / 1e6 AS busy_seconds
FROM pieces p GROUP BY hour
