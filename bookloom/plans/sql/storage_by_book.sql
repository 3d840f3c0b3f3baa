SELECT book_id, kind, count(*) AS n_objects, sum(n) AS n_bytes FROM (
    SELECT book_id, 'upload' AS kind, coalesce(length, 0) AS n FROM book_uploads
    UNION ALL
    SELECT split_part(path, '/', 1),
        CASE WHEN regexp_matches(path, '^[^/]*/chapters/') THEN 'chapter_text'
             WHEN regexp_matches(path, '^[^/]*/chunks/') THEN 'chunk_text' ELSE 'other' END,
        coalesce(size, 0)
    FROM text_objects
    UNION ALL
    SELECT split_part(path, '/', 1),
        CASE WHEN regexp_matches(path, '^[^/]*/chunks/') THEN 'chunk_audio'
             WHEN regexp_matches(path, '^[^/]*/audio/') THEN 'chapter_audio' ELSE 'other' END,
        coalesce(size, 0)
    FROM audio_objects
) GROUP BY book_id, kind
