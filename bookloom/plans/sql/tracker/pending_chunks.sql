SELECT chapter_id, chunk_index, arg_max(book_id, message_id) AS book_id
FROM ev WHERE operation IN ('add_chunk', 'remove_chunk')
GROUP BY chapter_id, chunk_index HAVING arg_max(operation, message_id) = 'add_chunk'
