WITH chunk_text AS (
    SELECT DISTINCT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
        TRY_CAST(regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS INTEGER) AS idx
    FROM text_objects WHERE regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
), chapter_text AS (
    SELECT DISTINCT regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 2) AS chapter_id
    FROM text_objects WHERE regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$')
    UNION
    SELECT book_id, chapter_id FROM chunk_text
), classified AS (
    SELECT path, size,
        regexp_matches(path, '^([^/]+)/chunks/([^/]+)/audio/chunk_([0-9]+)\.mp3$') AS is_segment,
        regexp_matches(path, '^([^/]+)/audio/([^/]+)\.mp3$') AS is_chapter,
        regexp_matches(path, '^([^/]+)/chunks/([^/]+)/audio/([^/]+)$') AS in_audio_folder
    FROM audio_objects
)
SELECT path, reason, size AS n_bytes FROM (
    SELECT path, size,
        CASE WHEN ends_with(path, '/') THEN 'folder'
             WHEN NOT ends_with(path, '.mp3') THEN 'not_audio'
             WHEN in_audio_folder AND NOT is_segment THEN 'bad_name'
             WHEN is_segment AND NOT EXISTS (SELECT 1 FROM chunk_text t WHERE
                  t.book_id = regexp_extract(c.path, '^([^/]+)/chunks/([^/]+)/audio/chunk_([0-9]+)\.mp3$', 1)
              AND t.chapter_id = regexp_extract(c.path, '^([^/]+)/chunks/([^/]+)/audio/chunk_([0-9]+)\.mp3$', 2)
              AND t.idx = TRY_CAST(regexp_extract(c.path, '^([^/]+)/chunks/([^/]+)/audio/chunk_([0-9]+)\.mp3$', 3) AS INTEGER))
                  THEN 'no_text'
             WHEN is_chapter AND NOT EXISTS (SELECT 1 FROM chapter_text t WHERE
                  t.book_id = regexp_extract(c.path, '^([^/]+)/audio/([^/]+)\.mp3$', 1)
              AND t.chapter_id = regexp_extract(c.path, '^([^/]+)/audio/([^/]+)\.mp3$', 2)) THEN 'no_text'
        END AS reason
    FROM classified c
) WHERE reason IS NOT NULL
