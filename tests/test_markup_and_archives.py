"""Paragraph extraction, archive reading and admission on archives built by the tests."""

from __future__ import annotations

import io
import zipfile

from bookloom.functions.epub import audit, documents
from bookloom.functions.markup import ParagraphOptions, paragraphs_of
from bookloom.operators import epub
from bookloom.plans import content


def test_paragraph_rules():
    assert paragraphs_of("<body><h1>T</h1><p>One.</p><p>Two.</p></body>") == ["One.", "Two."]
    assert paragraphs_of("<body><div><p>Lost.</p></div></body>") == []
    assert paragraphs_of('<body><p><span class="dropcap">O</span>nce</p></body>') == ["nce"]
    assert paragraphs_of('<body><p><span class="dropcap">O</span>nce</p></body>',
                         ParagraphOptions(keep_drop_caps=True)) == ["Once"]
    assert paragraphs_of("<body><p>Hello <i>big</i> world</p></body>") == ["Hellobigworld"]
    assert paragraphs_of("<body><p>Hello <i>big</i> world</p></body>",
                         ParagraphOptions(keep_spaces=True)) == ["Hello big world"]
    assert paragraphs_of("<body><p>a&#160;b &amp;lt;</p></body>") == ["a b &lt;"]
    assert paragraphs_of("<body><p></p><p></p></body>") == ["", ""]
    assert paragraphs_of("<body><p>one<p>two</body>") == ["one", "two"]
    assert paragraphs_of("<body><script>var x = '</p>';</script><p>kept</p></body>") == ["kept"]
    assert paragraphs_of("<head><p>no</p></head><body><p>yes</p></body>") == ["yes"]


CONTAINER = (b'<?xml version="1.0"?><container version="1.0" '
             b'xmlns="urn:oasis:names:tc:opendocument:xmlns:container"><rootfiles>'
             b'<rootfile full-path="OEBPS/content.opf" media-type="application/oebps-package+xml"/>'
             b'</rootfiles></container>')


def _doc(body: str) -> bytes:
    return (f'<?xml version="1.0" encoding="utf-8"?><html xmlns="http://www.w3.org/1999/xhtml">'
            f"<head><title>t</title></head><body>{body}</body></html>").encode()


def make_epub(items, spine=None, mimetype=b"application/epub+zip", container=CONTAINER,
              skip=(), metadata="") -> bytes:
    """A small EPUB: items are (id, href, media_type, bytes)."""
    manifest = "".join(f'<item id="{i}" href="{h}" media-type="{m}"/>' for i, h, m, _ in items)
    spine = [i for i, _, m, _ in items if m == "application/xhtml+xml"] if spine is None else spine
    refs = "".join(f'<itemref idref="{i}"/>' for i in spine)
    opf = (f'<?xml version="1.0"?><package xmlns="http://www.idpf.org/2007/opf" version="3.0" unique-identifier="main">'
           f"{metadata}<manifest>{manifest}</manifest><spine>{refs}</spine></package>").encode()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        if mimetype is not None:
            z.writestr("mimetype", mimetype)
        if container is not None:
            z.writestr("META-INF/container.xml", container)
        z.writestr("OEBPS/content.opf", opf)
        for _, href, _, data in items:
            if href not in skip:
                z.writestr(f"OEBPS/{href}", data)
    return out.getvalue()


# A small book made up for these tests.
SAMPLE = [
    ("lamp", "lamp.xhtml", "application/xhtml+xml", _doc("<h2>Lamp</h2><p>The lamp went out at nine.</p>")),
    ("list", "contents.xhtml", "application/xhtml+xml", _doc("<ul><li>Lamp</li></ul><p>Lamp, Harbour</p>")),
    ("look", "look.css", "text/css", b"p { margin: 0 }"),
    ("harbour", "sea/harbour.xhtml", "application/xhtml+xml",
     _doc('<script src="a.js"/><p>Two boats <![CDATA[& a raft]]> were gone.</p><script>1</script>')),
    ("map", "index.xhtml", "application/xhtml+xml", _doc("<p>Harbour 2</p>")),
]


def test_audit_rules():
    assert audit(make_epub(SAMPLE)) == []
    assert audit(b"") and audit(b"no archive at all")
    assert any("mimetype" in m for m in audit(make_epub(SAMPLE, mimetype=b"application/zip")))
    assert any("container" in m for m in audit(make_epub(SAMPLE, container=None)))
    assert any("missing" in m for m in audit(make_epub(SAMPLE, skip=("contents.xhtml",))))
    assert any("spine" in m for m in audit(make_epub(SAMPLE, spine=["lamp", "ghost"])))
    broken = SAMPLE + [("bad", "bad.xhtml", "application/xhtml+xml", b"<html><body><p>x</body>")]
    assert any("well-formed" in m for m in audit(make_epub(broken)))
    entity = SAMPLE + [("e", "e.xhtml", "application/xhtml+xml", _doc("<p>&eacute;t&eacute;</p>"))]
    assert audit(make_epub(entity)) == []
    full = make_epub(SAMPLE)
    assert audit(full[: len(full) // 2])


def test_documents_in_manifest_order_with_spine_positions():
    rows = documents(make_epub(SAMPLE, spine=["harbour", "lamp"]))
    assert [(r["item_index"], r["spine_index"], r["href"]) for r in rows] == [
        (1, 2, "OEBPS/lamp.xhtml"), (2, None, "OEBPS/contents.xhtml"),
        (3, 1, "OEBPS/sea/harbour.xhtml"), (4, None, "OEBPS/index.xhtml")]
    bad = documents(b"not a zip")
    assert len(bad) == 1 and bad[0]["item_index"] is None and bad[0]["error"]


def _uploads(spark, rows):
    schema = ("book_id string, path string, filename string, content_type string, length long, "
              "content binary, received_at timestamp")
    return spark.createDataFrame(
        [(b, f"incoming/{b}/{f}", f, t, None if c is None else len(c), c, None) for b, f, t, c in rows],
        schema)


def test_explode_reports_unreadable_archives(spark):
    uploads = _uploads(spark, [("ok", "a.epub", "application/epub+zip", make_epub(SAMPLE)),
                               ("bad", "b.epub", "text/plain", b"PK\x03\x04 truncated")])
    rows = epub.explode_book_documents(uploads).collect()
    assert sorted(r.item_index for r in rows if r.book_id == "ok") == [1, 2, 3, 4]
    bad = [r for r in rows if r.book_id == "bad"]
    assert len(bad) == 1 and bad[0].item_index is None and bad[0].error


def _damaged(name: str, **changes) -> bytes:
    """The sample book with one entry's stored bytes or flags deliberately spoilt."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_epub(SAMPLE))) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for entry in old.namelist():
            new.writestr(entry, old.read(entry))
        at = new.getinfo(f"OEBPS/{name}").header_offset + 30 + len(f"OEBPS/{name}")
    data = bytearray(out.getvalue())
    if changes.get("encrypted"):
        place = data.rindex(f"OEBPS/{name}".encode()) - 46
        data[place + 8] |= 1
    else:
        data[at:at + 12] = b"\xff" * 12
    return bytes(data)


def test_one_bad_archive_gives_one_bad_row(spark, tmp_path):
    strange = [*SAMPLE, ("odd", "odd.xhtml", "application/xhtml+xml", b'<?xml version="1.0" encoding="klingon"?><html/>')]
    two = [*SAMPLE, *((n, f"{n}.xhtml", "application/xhtml+xml", b"<html><p></html>") for n in ("b1", "b2"))]
    content_type = "application/epub+zip"
    rows = [("good", "a.epub", content_type, make_epub(SAMPLE)), ("damaged", "a.epub", content_type, _damaged("lamp.xhtml")),
            ("locked", "a.epub", content_type, _damaged("lamp.xhtml", encrypted=True)),
            ("strange", "a.epub", content_type, make_epub(strange)), ("two", "a.epub", content_type, make_epub(two))]
    _uploads(spark, rows).write.parquet(f"{tmp_path}/book_uploads.parquet")
    admitted = {r.book_id: r.reject_check for r in content.admit_uploads(spark, str(tmp_path)).collect()}
    assert admitted == {"good": None, **dict.fromkeys(("damaged", "locked", "strange", "two"), "invalid_epub")}
    faults = {r.book_id: r.messages for r in content.audit_book_structure(spark, str(tmp_path)).collect()}
    assert {b: len(m) for b, m in faults.items()} == {"good": 0, "damaged": 1, "locked": 1, "strange": 1, "two": 1}
    documents_of = content.explode_book_documents(spark, str(tmp_path)).collect()
    assert sorted(r.book_id for r in documents_of if r.error) == ["damaged", "locked"]
    texts = content.extract_paragraphs(spark, str(tmp_path)).collect()
    assert {r.book_id for r in texts} == {"good"} and len(texts) == 4
