SELECT message_id, any_value(queue) AS queue, any_value(published_at) AS published_at,
    any_value(make_timestamp((message_id >> 22) * 1000 + 1767225600000000)) AS delivered_at,
    any_value(((message_id >> 22) * 1000 + 1767225600000000 - epoch_us(published_at)) / 1e6) AS delay_seconds
FROM queue_messages
GROUP BY message_id
HAVING any_value(((message_id >> 22) * 1000 + 1767225600000000 - epoch_us(published_at)) / 1e6) > 600
