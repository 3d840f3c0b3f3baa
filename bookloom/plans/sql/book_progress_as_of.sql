WITH raw AS (
    SELECT message_id, queue, published_at, CASE WHEN json_valid(body) THEN body END AS j
    FROM queue_messages
    WHERE make_timestamp((message_id >> 22) * 1000 + 1767225600000000) <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
), typed AS (
    SELECT *,
        j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND coalesce(json_type(j, '$.operation') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(j, '$.book_uuid') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(j, '$.chapter_uuid') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(j, '$.chapter_title') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(j, '$.status') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(j, '$.chunk_index') = 'NULL'
                     OR (json_type(j, '$.chunk_index') IN ('BIGINT', 'UBIGINT')
                         AND TRY_CAST(json_extract_string(j, '$.chunk_index') AS INTEGER) IS NOT NULL),
                     true) AS ok
    FROM raw
), fields AS (
    SELECT message_id, queue, published_at, ok,
        CASE WHEN ok THEN json_extract_string(j, '$.operation') END AS operation,
        CASE WHEN ok THEN json_extract_string(j, '$.book_uuid') END AS book_id,
        CASE WHEN ok THEN json_extract_string(j, '$.chapter_uuid') END AS chapter_id,
        CASE WHEN ok THEN json_extract_string(j, '$.chapter_title') END AS chapter_title,
        CASE WHEN ok THEN json_extract_string(j, '$.status') END AS status,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.chunk_index') AS INTEGER) END AS chunk_index,
        CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.book_uuid') = 'VARCHAR'
             THEN json_extract_string(j, '$.book_uuid') END AS body_book_id
    FROM typed
), checked AS (
    SELECT *,
        CASE
        WHEN NOT ok THEN 'malformed_json'
        WHEN queue = 'tracker' THEN CASE
            WHEN operation IS NULL OR operation NOT IN ('add_book', 'add_chapter', 'add_chunk',
                 'update_book_status', 'update_chapter_status', 'update_chunk_status',
                 'remove_chapter', 'remove_chunk') THEN 'unknown_operation'
            WHEN coalesce(book_id, '') = ''
              OR (operation IN ('add_chapter', 'add_chunk', 'update_chapter_status', 'update_chunk_status',
                                'remove_chapter', 'remove_chunk') AND coalesce(chapter_id, '') = '')
              OR (operation = 'add_chapter' AND coalesce(chapter_title, '') = '')
              OR (operation IN ('add_chunk', 'update_chunk_status', 'remove_chunk') AND coalesce(chunk_index, 0) = 0)
              OR (operation IN ('update_book_status', 'update_chapter_status', 'update_chunk_status')
                  AND coalesce(status, '') = '') THEN 'missing_field'
            WHEN operation IN ('update_book_status', 'update_chapter_status')
                 AND status NOT IN ('uploaded', 'in_progress', 'completed', 'failed') THEN 'bad_status'
            WHEN operation = 'update_chunk_status'
                 AND status NOT IN ('queued', 'in_progress', 'completed', 'failed') THEN 'bad_status'
            END
        WHEN queue = 'split' THEN CASE WHEN coalesce(book_id, '') = '' THEN 'missing_field' END
        WHEN queue = 'chunk' THEN CASE WHEN coalesce(book_id, '') = '' OR coalesce(chapter_id, '') = ''
                                       THEN 'missing_field' END
        WHEN queue = 'speech' THEN CASE WHEN coalesce(book_id, '') = '' OR coalesce(chapter_id, '') = ''
                                             OR coalesce(chunk_index, 0) = 0 THEN 'missing_field' END
        ELSE 'unknown_queue'
        END AS reject_reason
    FROM fields
), ev AS (
    SELECT message_id, published_at, operation, book_id, chapter_id, chapter_title, chunk_index, status,
        row_number() OVER (ORDER BY message_id) AS rid
    FROM checked WHERE queue = 'tracker' AND reject_reason IS NULL
), chapter_ev AS (
    SELECT *,
        CASE operation WHEN 'add_chapter' THEN 1 WHEN 'remove_chapter' THEN 0 END AS flag
    FROM ev WHERE operation IN ('add_chapter', 'remove_chapter', 'update_chapter_status')
), chapter_member AS (
    SELECT *,
        coalesce(last_value(flag IGNORE NULLS) OVER (PARTITION BY book_id, chapter_id ORDER BY message_id, rid
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS member
    FROM chapter_ev
), chapter_delta AS (
    SELECT *, member - coalesce(lag(member) OVER (PARTITION BY book_id, chapter_id ORDER BY message_id, rid), 0) AS d_size
    FROM chapter_member
), chapter_scan AS (
    SELECT *,
        sum(CASE WHEN operation = 'add_chapter' THEN 1 ELSE 0 END) OVER w AS total,
        sum(CASE WHEN operation = 'update_chapter_status' AND status = 'completed' THEN 1 ELSE 0 END) OVER w AS completed,
        sum(d_size) OVER w AS size
    FROM chapter_delta
    WINDOW w AS (PARTITION BY book_id ORDER BY message_id, rid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), completions AS (
    SELECT message_id, book_id, 'count' AS cause, total AS total_chapters, completed AS completed_chapters, published_at
    FROM chapter_scan WHERE operation = 'update_chapter_status' AND status = 'completed' AND completed = total
    UNION ALL
    SELECT message_id, book_id, 'empty_set', total, completed, published_at
    FROM chapter_scan WHERE operation = 'remove_chapter' AND size = 0
), writes AS (
    SELECT CASE WHEN operation IN ('add_book', 'update_book_status') THEN 'book'
                WHEN operation IN ('add_chapter', 'update_chapter_status', 'remove_chapter') THEN 'chapter'
                ELSE 'chunk' END AS entity_type,
           CASE WHEN operation IN ('add_book', 'update_book_status') THEN book_id
                WHEN operation IN ('add_chapter', 'update_chapter_status', 'remove_chapter') THEN chapter_id
                ELSE chapter_id || ':chunk_' || CAST(chunk_index AS VARCHAR) END AS entity_id,
           CASE WHEN operation IN ('add_book', 'add_chapter') THEN 'uploaded'
                WHEN operation = 'add_chunk' THEN 'queued'
                WHEN operation IN ('remove_chapter', 'remove_chunk') THEN 'completed'
                ELSE status END AS status,
           message_id, book_id, published_at
    FROM ev
    UNION ALL
    SELECT 'book', book_id, 'completed', message_id, book_id, published_at FROM completions
), statuses AS (
    SELECT entity_type, entity_id, arg_max(status, message_id) AS status, max(message_id) AS last_message_id,
           arg_max(book_id, message_id) AS book_id, arg_max(published_at, message_id) AS published_at
    FROM writes GROUP BY entity_type, entity_id
), members AS (
    SELECT book_id, chapter_id FROM ev WHERE operation IN ('add_chapter', 'remove_chapter')
    GROUP BY book_id, chapter_id HAVING arg_max(operation, message_id) = 'add_chapter'
), counters AS (
    SELECT book_id,
        count(*) FILTER (WHERE operation = 'add_chapter') AS total_chapters,
        count(*) FILTER (WHERE operation = 'update_chapter_status' AND status = 'completed') AS completed_chapters,
        count(DISTINCT chapter_id) FILTER (WHERE operation = 'add_chapter') AS distinct_total,
        count(DISTINCT chapter_id) FILTER (WHERE operation = 'update_chapter_status' AND status = 'completed') AS distinct_completed
    FROM ev WHERE operation = 'add_chapter' OR (operation = 'update_chapter_status' AND status = 'completed')
    GROUP BY book_id
)
SELECT TIMESTAMPTZ '2026-03-16 00:00:00+00' AS as_of, s.entity_id AS book_id, s.status,
    coalesce(c.total_chapters, 0) AS total_chapters, coalesce(c.completed_chapters, 0) AS completed_chapters,
    coalesce((SELECT list({'chapter_id': m.chapter_id, 'status': cs.status} ORDER BY m.chapter_id)
              FROM members m LEFT JOIN statuses cs ON cs.entity_type = 'chapter' AND cs.entity_id = m.chapter_id
              WHERE m.book_id = s.entity_id), []) AS chapters,
    CASE WHEN coalesce(c.total_chapters, 0) > 0
         THEN 100.0 * c.completed_chapters / c.total_chapters END AS percent_done
FROM statuses s LEFT JOIN counters c ON c.book_id = s.entity_id
WHERE s.entity_type = 'book'
