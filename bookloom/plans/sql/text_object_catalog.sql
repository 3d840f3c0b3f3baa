SELECT path,
    CASE WHEN regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$') THEN 'chapter' ELSE 'chunk' END AS level,
    CASE WHEN regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$') THEN regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 1) ELSE regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) END AS book_id,
    CASE WHEN regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$') THEN regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 2) ELSE regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) END AS chapter_id,
    CASE WHEN regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$') THEN TRY_CAST(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS INTEGER) END AS chunk_index,
    replace(replace(try(decode(content)), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text,
    try(decode(content)) IS NOT NULL AS valid_utf8,
    size AS n_bytes
FROM text_objects
WHERE regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$') OR regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
