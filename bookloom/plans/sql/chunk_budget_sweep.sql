WITH RECURSIVE chapters AS (
    SELECT regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 1) AS book_id, regexp_extract(path, '^([^/]+)/chapters/([^/]+)\.txt$', 2) AS chapter_id,
        replace(replace(try(decode(content)), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text,
        budget.max_bytes
    FROM text_objects, (VALUES (1000), (2500), (5000), (10000)) AS budget(max_bytes)
    WHERE regexp_matches(path, '^([^/]+)/chapters/([^/]+)\.txt$') AND try(decode(content)) IS NOT NULL
), paras AS (
    SELECT c.*, p.para, p.pi
    FROM chapters c, LATERAL (SELECT unnest(string_split(c.text, chr(10) || chr(10))) AS para,
                                     generate_subscripts(string_split(c.text, chr(10) || chr(10)), 1) AS pi) p
), pieces AS (
    SELECT p.*, s.s, s.si, len(string_split(p.para, '. ')) AS ns
    FROM paras p, LATERAL (SELECT unnest(string_split(p.para, '. ')) AS s,
                                  generate_subscripts(string_split(p.para, '. '), 1) AS si) s
), units AS (
    SELECT book_id, chapter_id, max_bytes,
        row_number() OVER (PARTITION BY book_id, chapter_id, max_bytes ORDER BY pi, si) AS k,
        s || '. ' AS piece, strlen(s) + 2 AS b, si = ns AS last
    FROM pieces
), fold AS (
    SELECT book_id, chapter_id, max_bytes, k, CASE WHEN b < max_bytes THEN 1 ELSE 2 END AS chunk_no,
        b + CASE WHEN last THEN 2 ELSE 0 END AS cb
    FROM units WHERE k = 1
    UNION ALL
    SELECT u.book_id, u.chapter_id, u.max_bytes, u.k,
        CASE WHEN f.cb + u.b < u.max_bytes THEN f.chunk_no ELSE f.chunk_no + 1 END,
        CASE WHEN f.cb + u.b < u.max_bytes THEN f.cb + u.b ELSE u.b END + CASE WHEN u.last THEN 2 ELSE 0 END
    FROM fold f JOIN units u
      ON u.book_id = f.book_id AND u.chapter_id = f.chapter_id AND u.max_bytes = f.max_bytes AND u.k = f.k + 1
), assembled AS (
    SELECT f.book_id, f.chapter_id, f.max_bytes, f.chunk_no,
        string_agg(u.piece || CASE WHEN u.last THEN chr(10) || chr(10) ELSE '' END, '' ORDER BY u.k) AS raw
    FROM fold f JOIN units u USING (book_id, chapter_id, max_bytes, k)
    GROUP BY f.book_id, f.chapter_id, f.max_bytes, f.chunk_no
), numbers AS (
    SELECT book_id, chapter_id, max_bytes, unnest(range(1, max(chunk_no) + 1)) AS chunk_no
    FROM fold GROUP BY book_id, chapter_id, max_bytes
), chunks AS (
    SELECT n.book_id, n.chapter_id, n.max_bytes, CAST(n.chunk_no AS INTEGER) AS chunk_index,
        CAST(count(*) OVER (PARTITION BY n.book_id, n.chapter_id, n.max_bytes) AS INTEGER) AS chunk_count,
        trim(coalesce(a.raw, ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text
    FROM numbers n LEFT JOIN assembled a USING (book_id, chapter_id, max_bytes, chunk_no)
)
SELECT CAST(max_bytes AS INTEGER) AS max_bytes, count(DISTINCT (book_id, chapter_id)) AS n_chapters, count(*) AS n_chunks,
    count(*) FILTER (WHERE text = '') AS n_empty, count(*) FILTER (WHERE strlen(text) >= max_bytes) AS n_oversized,
    sum(strlen(text)) AS total_bytes
FROM chunks GROUP BY max_bytes
