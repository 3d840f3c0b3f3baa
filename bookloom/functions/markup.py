"""Paragraph text of an XHTML chapter, as narration reads it.

A small event-driven pass over the markup with the standard library's
``html.parser`` (it treats ``script`` and ``style`` content as raw text, so a
``</p>`` inside a script does not end a paragraph):

* only the ``body`` counts (the whole document when it has no ``body`` tag);
* ``script``, ``style``, ``span`` and ``div`` elements are dropped with everything
  inside them (``drop_tags``);
* each ``p`` gives one paragraph: its text nodes, each stripped of white space,
  joined with nothing between them (``keep_spaces`` joins with one space);
  character references are decoded once; empty paragraphs are kept;
* a new ``p`` start tag closes a ``p`` that is still open.

``keep_drop_caps`` keeps the text of ``span class="dropcap"`` in its paragraph.
"""

from __future__ import annotations

import html
from dataclasses import dataclass, field
from html.parser import HTMLParser

DEFAULT_DROP_TAGS = ("script", "style", "span", "div")


@dataclass(frozen=True)
class ParagraphOptions:
    drop_tags: tuple[str, ...] = field(default=DEFAULT_DROP_TAGS)
    keep_drop_caps: bool = False
    keep_spaces: bool = False


class _ParagraphParser(HTMLParser):
    def __init__(self, options: ParagraphOptions, has_body: bool):
        super().__init__(convert_charrefs=True)
        self.options = options
        self.in_body = not has_body
        self.dropped: list[str] = []
        self.current: list[str] | None = None
        self.paragraphs: list[str] = []

    def _close_paragraph(self):
        if self.current is not None:
            sep = " " if self.options.keep_spaces else ""
            self.paragraphs.append(sep.join(self.current))
            self.current = None

    def _drops(self, tag, attrs) -> bool:
        if tag not in self.options.drop_tags:
            return False
        if self.options.keep_drop_caps and tag == "span":
            classes = (dict(attrs).get("class") or "").split()
            return "dropcap" not in classes
        return True

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.in_body = True
            return
        if not self.in_body:
            return
        if self.dropped:
            if tag in self.options.drop_tags:
                self.dropped.append(tag)
            return
        if self._drops(tag, attrs):
            self.dropped.append(tag)
            return
        if tag == "p":
            self._close_paragraph()
            self.current = []

    def handle_startendtag(self, tag, attrs):
        if tag == "p" and self.in_body and not self.dropped:
            self._close_paragraph()
            self.paragraphs.append("")

    def handle_endtag(self, tag):
        if tag == "body":
            self._close_paragraph()
            self.in_body = False
            return
        if self.dropped:
            if tag in self.dropped:
                while self.dropped:
                    if self.dropped.pop() == tag:
                        break
            return
        if tag == "p":
            self._close_paragraph()

    def handle_data(self, data):
        if self.in_body and not self.dropped and self.current is not None:
            piece = data.strip()
            if piece:
                self.current.append(piece)

    def unknown_decl(self, data):
        """The text of a CDATA section, which is taken as it stands."""
        if data.startswith("CDATA["):
            self.handle_data(data.removeprefix("CDATA["))

    def close(self):
        super().close()
        self._close_paragraph()


def paragraphs_of(html: str | None, options: ParagraphOptions = ParagraphOptions()) -> list[str] | None:
    """The paragraph list of one XHTML document (None for None)."""
    if html is None:
        return None
    has_body = "<body" in html.lower()
    parser = _ParagraphParser(options, has_body)
    parser.feed(html)
    parser.close()
    return parser.paragraphs


def clean_paragraph_text(paragraphs: list[str] | None) -> str | None:
    """Chapter text from paragraphs: blank-line join, hyphen line ends merged,
    character references decoded again, no-break spaces made spaces.

    The same rule as :func:`bookloom.functions.text.clean_text`, for use inside a
    Python pass that already holds the paragraphs.
    """
    if paragraphs is None:
        return None
    joined = "\n\n".join(paragraphs).replace("-\n", "")
    return html.unescape(joined).replace("\xa0", " ")
