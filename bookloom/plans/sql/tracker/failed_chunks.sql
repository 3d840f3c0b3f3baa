SELECT regexp_extract(s.entity_id, '^(.*):chunk_(-?[0-9]+)$', 1) AS chapter_id,
    CAST(regexp_extract(s.entity_id, '^(.*):chunk_(-?[0-9]+)$', 2) AS INTEGER) AS chunk_index,
    s.book_id, s.published_at AS failed_at,
    EXISTS (SELECT 1 FROM audio_objects a WHERE a.size > 0 AND a.path = s.book_id || '/chunks/'
            || regexp_extract(s.entity_id, '^(.*):chunk_(-?[0-9]+)$', 1) || '/audio/chunk_'
            || CAST(CAST(regexp_extract(s.entity_id, '^(.*):chunk_(-?[0-9]+)$', 2) AS INTEGER) AS VARCHAR)
            || '.mp3') AS has_audio
FROM statuses s WHERE s.entity_type = 'chunk' AND s.status = 'failed'
