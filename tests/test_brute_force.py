"""Content jobs against a plain-Python rendering of the same steps on the stored uploads.

The archive and paragraph helpers are shared, and which documents are dropped is taken from
the filter report, whose rules have worked examples of their own. Checks, titles, numbering
and sums are recomputed here with Python's own string semantics.
"""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from bookloom.functions.chunking import narration_chunks
from bookloom.functions.epub import audit, documents
from bookloom.functions.markup import clean_paragraph_text, paragraphs_of
from bookloom.plans import content

MAX_BYTES = 10 * 1024 * 1024


def _uploads(root):
    con = duckdb.connect()
    path = os.path.join(root, "book_uploads.parquet")
    return con.execute(f"SELECT book_id, filename, content_type, length, content FROM read_parquet('{path}')"
                       ).fetchall()


def _precheck(filename, content_type, length, content):
    if content is None:
        return "no_file"
    if filename == "":
        return "no_name"
    if content_type != "application/epub+zip":
        return "not_epub"
    if length is not None and length > MAX_BYTES:
        return "too_large"
    return None


def _title(href):
    stem = os.path.splitext(os.path.basename(href))[0]
    return re.sub(r"[^\w\s-]", "_", stem)


@pytest.fixture(scope="module")
def expected(spark, medium):
    outcomes, report, chapters, estimate = {}, [], [], {}
    dropped = {(r.book_id, r.item_index): r.drop_reason for r in content.content_filter_report(spark, medium).collect()}
    for book_id, filename, content_type, length, data in _uploads(medium):
        check = _precheck(filename, content_type, length, data)
        if check is None and audit(data):
            check = "invalid_epub"
        outcomes[book_id] = check
        if check is not None:
            continue
        kept = 0
        texts = []
        for doc in documents(data):
            text = clean_paragraph_text(paragraphs_of(doc["html"]))
            title = _title(doc["href"])
            reason = dropped[book_id, doc["item_index"]]
            report.append((book_id, doc["item_index"], title, reason))
            if reason is None:
                kept += 1
                chapters.append((book_id, kept, title, text, len(text.encode())))
                texts.append((text,))
        packed = spark.createDataFrame(texts, "t string").select(narration_chunks(F.col("t"), 5000)).collect()
        chunks = [c for row in packed for c in row[0]]
        sizes = [len(c.encode()) for c in chunks]
        estimate[book_id] = (kept, len(chunks), sum(sizes), sum(len(c) for c in chunks),
                             max(sizes) if sizes else None, sum(s > 5000 for s in sizes),
                             sum(c == "" for c in chunks))
    return outcomes, report, chapters, estimate


def test_admission_outcomes(spark, medium, expected):
    got = {r.book_id: r.reject_check for r in content.admit_uploads(spark, medium).collect()}
    assert got == expected[0]


def test_content_filter_report(spark, medium, expected):
    rows = content.content_filter_report(spark, medium).collect()
    assert sorted((r.book_id, r.item_index, r.title) for r in rows) == sorted(r[:3] for r in expected[1])


def test_split_books(spark, medium, expected):
    rows = content.split_books(spark, medium).collect()
    got = sorted((r.book_id, r.chapter_index, r.title, r.text, r.n_bytes) for r in rows)
    assert got == sorted(expected[2])


def test_narration_estimate(spark, medium, expected):
    rows = content.narration_estimate(spark, medium).collect()
    got = {r.book_id: (r.n_chapters, r.n_chunks, r.n_bytes, r.n_chars, r.max_chunk_bytes, r.n_oversized,
                       r.n_empty) for r in rows}
    assert got == expected[3]


def test_drop_reason_summary(spark, medium, expected):
    outcomes, report = expected[0], expected[1]
    want = {b: [0, 0, 0, 0, 0, 0] for b, check in outcomes.items() if check is None}
    order = [None, "empty", "title_keyword", "symbol_ratio", "link_count"]
    for book_id, _, _, reason in report:
        want[book_id][0] += 1
        want[book_id][1 + order.index(reason)] += 1
    rows = content.drop_reason_summary(spark, medium).collect()
    got = {r.book_id: [r.n_documents, r.n_kept, r.n_empty, r.n_title_keyword, r.n_symbol_ratio,
                       r.n_link_count] for r in rows}
    assert got == want


def test_upload_rejections_daily(spark, medium, expected):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(medium, "book_uploads.parquet")
    uploads = con.execute(f"SELECT book_id, CAST(received_at AS DATE), length, content "
                          f"FROM read_parquet('{path}')").fetchall()
    groups = {}
    for book_id, day, length, data in uploads:
        key = (day, expected[0][book_id] or "accepted")
        n, total, files = groups.get(key, (0, 0, set()))
        if data is not None:
            files = files | {bytes(data)}
        groups[key] = (n + 1, total + (length or 0), files)
    want = {k: (n, total, len(files)) for k, (n, total, files) in groups.items()}
    rows = content.upload_rejections_daily(spark, medium).collect()
    assert {(r.day, r.outcome): (r.n_uploads, r.n_bytes, r.n_distinct_files) for r in rows} == want
