"""Reading an EPUB archive: its package, XHTML documents and structural faults.

Plain Python over the standard library (``zipfile``, ``xml.etree``), applied to
one archive at a time inside Spark tasks by :mod:`bookloom.operators.epub`.

Well-formedness follows XHTML as e-books use it: ``script`` and ``style`` hold raw
text (a ``</p>`` inside a script is not a tag), and the HTML named character
references (``&eacute;``, ``&nbsp;``...) are known entities. Everything else must
be well-formed XML.
"""

from __future__ import annotations

import html.entities
import io
import lzma
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from dataclasses import dataclass
from urllib.parse import unquote

EPUB_MIMETYPE = b"application/epub+zip"
XHTML_MEDIA_TYPE = "application/xhtml+xml"
CONTAINER_PATH = "META-INF/container.xml"
DUBLIN_CORE = "{http://purl.org/dc/elements/1.1/}"

# A self-closed element (``<script src="a.js"/>``) holds no raw text.
_RAW_TEXT = re.compile(rb"(<(script|style)\b(?:[^>]*[^>/])?>)(.*?)(</\2\s*>)", re.S | re.I)
# What a damaged or encrypted entry, or an unknown encoding, can raise.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, KeyError, ValueError, LookupError, OSError, EOFError,
               RuntimeError, NotImplementedError)
_NAMED_REF = re.compile(rb"&([A-Za-z][A-Za-z0-9]*);")
_XML_NAMED = {b"amp", b"lt", b"gt", b"quot", b"apos"}


class ArchiveError(Exception):
    """The archive, its container or its package file cannot be read."""


@dataclass
class Item:
    item_id: str
    href: str
    media_type: str
    path: str


@dataclass
class Package:
    archive: zipfile.ZipFile
    names: set
    package_path: str
    items: list
    spine: list
    root: ET.Element


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _numeric_ref(match: re.Match) -> bytes:
    name = match.group(1)
    if name in _XML_NAMED:
        return match.group(0)
    text = html.entities.html5.get(name.decode("ascii") + ";")
    if text is None:
        return match.group(0)
    return "".join(f"&#{ord(ch)};" for ch in text).encode("ascii")


def parse_xhtml(data: bytes) -> ET.Element:
    """Parse XHTML bytes; raises ``ET.ParseError`` when not well-formed."""
    data = _RAW_TEXT.sub(lambda m: m.group(1) + m.group(4), data)
    return parse_xml(_NAMED_REF.sub(_numeric_ref, data))


def parse_xml(data: bytes) -> ET.Element:
    """Parse XML bytes; an encoding that is unknown or not supported counts as not well-formed."""
    try:
        return ET.fromstring(data)
    except (LookupError, ValueError) as exc:
        raise ET.ParseError(str(exc)) from None


def open_archive(content: bytes) -> zipfile.ZipFile:
    if not content:
        raise ArchiveError("not a readable ZIP archive: empty file")
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except _UNREADABLE as exc:
        raise ArchiveError(f"not a readable ZIP archive: {exc}") from None


def read_entry(archive: zipfile.ZipFile, name: str) -> bytes:
    try:
        return archive.read(name)
    except _UNREADABLE as exc:
        raise ArchiveError(f"cannot read {name}: {exc}") from None


def _resolve(base_dir: str, href: str, names: set) -> str:
    href = href.split("#", 1)[0]
    path = posixpath.normpath(posixpath.join(base_dir, href)) if base_dir else posixpath.normpath(href)
    if path not in names:
        decoded = posixpath.normpath(posixpath.join(base_dir, unquote(href)))
        if decoded in names:
            return decoded
    return path


def open_package(content: bytes) -> Package:
    """Open the archive, follow its container to the package file and read it."""
    archive = open_archive(content)
    names = set(archive.namelist())
    if CONTAINER_PATH not in names:
        raise ArchiveError("META-INF/container.xml is missing")
    try:
        container = parse_xml(read_entry(archive, CONTAINER_PATH))
    except ET.ParseError as exc:
        raise ArchiveError(f"META-INF/container.xml is not well-formed: {exc}") from None
    rootfile = next((el for el in container.iter() if _local(el.tag) == "rootfile"
                     and el.get("full-path")), None)
    if rootfile is None:
        raise ArchiveError("META-INF/container.xml names no package file")
    package_path = rootfile.get("full-path")
    if package_path not in names:
        raise ArchiveError(f"package file {package_path} is missing")
    try:
        opf = parse_xml(read_entry(archive, package_path))
    except ET.ParseError as exc:
        raise ArchiveError(f"package file {package_path} is not well-formed: {exc}") from None
    base_dir = posixpath.dirname(package_path)
    items, spine = [], []
    for el in opf.iter():
        tag = _local(el.tag)
        if tag == "item" and el.get("href") is not None:
            items.append(Item(el.get("id") or "", el.get("href"),
                              (el.get("media-type") or "").strip(),
                              _resolve(base_dir, el.get("href"), names)))
        elif tag == "itemref":
            spine.append(el.get("idref") or "")
    return Package(archive, names, package_path, items, spine, opf)


def describe(content: bytes) -> dict:
    """What a book says about itself in the Dublin Core elements of its package file.

    ``title`` and ``language`` are the first of their kind, ``creators`` all in order, and
    ``identifier`` the one that the package calls unique. Elements without text don't count.
    """
    root = open_package(content).root
    found: dict[str, list] = {"title": [], "language": [], "creator": [], "identifier": []}
    for metadata in (el for el in root if _local(el.tag) == "metadata"):
        for el in metadata.iter():
            name = el.tag.removeprefix(DUBLIN_CORE) if isinstance(el.tag, str) else ""
            text = " ".join("".join(el.itertext()).split())
            if name != el.tag and name in found and text:
                found[name].append((el.get("id"), text))
    unique = root.get("unique-identifier")
    return {"title": next((text for _, text in found["title"]), None),
            "creators": [text for _, text in found["creator"]],
            "language": next((text for _, text in found["language"]), None),
            "identifier": next((text for key, text in found["identifier"] if unique and key == unique), None)}


def audit(content: bytes | None) -> list[str]:
    """Structural faults of an archive, one message per failed rule; empty when valid."""
    try:
        archive = open_archive(content or b"")
    except ArchiveError as exc:
        return [str(exc)]
    messages = []
    names = set(archive.namelist())
    if "mimetype" not in names:
        messages.append("mimetype entry is missing")
    else:
        try:
            if read_entry(archive, "mimetype") != EPUB_MIMETYPE:
                messages.append("mimetype entry is not application/epub+zip")
        except ArchiveError as exc:
            messages.append(str(exc))
    try:
        package = open_package(content)
    except ArchiveError as exc:
        messages.append(str(exc))
        return messages
    missing, unreadable, malformed = [], [], []
    for item in package.items:
        if item.path not in names:
            missing.append(item.href)
        elif item.media_type == XHTML_MEDIA_TYPE:
            try:
                parse_xhtml(read_entry(archive, item.path))
            except ArchiveError as exc:
                unreadable.append(str(exc))
            except ET.ParseError as exc:
                malformed.append(f"{item.href} ({exc})")
    ids = {item.item_id for item in package.items}
    unknown = [idref for idref in package.spine if idref not in ids]
    for rule, found in (("manifest items missing from the archive", missing), ("documents that cannot be read", unreadable),
                        ("documents not well-formed", malformed), ("spine items not in the manifest", unknown)):
        if found:
            messages.append(f"{rule}: {', '.join(found)}")
    return messages


def documents(content: bytes) -> list[dict]:
    """XHTML documents in manifest order, or one error row for an unreadable archive."""
    try:
        package = open_package(content)
    except ArchiveError as exc:
        return [{"item_index": None, "spine_index": None, "href": None, "html": None,
                 "error": str(exc)}]
    spine_pos = {}
    for pos, idref in enumerate(package.spine, start=1):
        spine_pos.setdefault(idref, pos)
    rows = []
    index = 0
    for item in package.items:
        if item.media_type != XHTML_MEDIA_TYPE:
            continue
        index += 1
        row = {"item_index": index, "spine_index": spine_pos.get(item.item_id),
               "href": item.path, "html": None, "error": None}
        if item.path not in package.names:
            row["error"] = f"{item.href} is missing from the archive"
        else:
            try:
                row["html"] = read_entry(package.archive, item.path).decode("utf-8", "replace")
            except ArchiveError as exc:
                row["error"] = str(exc)
        rows.append(row)
    return rows
