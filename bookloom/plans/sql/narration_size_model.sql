WITH texts AS (
    SELECT regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 1) AS book_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 2) AS chapter_id,
        regexp_extract(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$', 3) AS digits, size AS x
    FROM text_objects WHERE size > 0 AND regexp_matches(path, '^([^/]+)/chunks/([^/]+)/chunk_([0-9]+)\.txt$')
), pairs AS (
    SELECT CAST(t.x AS DOUBLE) AS x, CAST(a.size AS DOUBLE) AS y FROM texts t JOIN audio_objects a
      ON a.size > 0 AND a.path = t.book_id || '/chunks/' || t.chapter_id || '/audio/chunk_' || t.digits || '.mp3'
)
SELECT count(*) AS n_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2
FROM pairs
