"""String rules of the narration pipeline as JVM-side column expressions.

Java's regex classes differ from Python's: ``\\w`` and ``\\s`` are ASCII-only and
``trim`` removes only spaces. The rules below spell out the Unicode classes the
text rules need, so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from bookloom.runtime import ship_package

# The characters Python's str.strip() and str.isspace() treat as white space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
              "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# The same set as a Java regex character class body.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# Letters and digits: Python's str.isalnum().
ALNUM_CLASS = r"\p{L}\p{N}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_newlines(col: Column) -> Column:
    """CRLF, then a lone CR, become LF (text-mode reading)."""
    return F.replace(F.replace(col, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def decode_utf8(content: Column) -> Column:
    """Bytes as a UTF-8 string, or null when they are not valid UTF-8."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def decode_utf8_lenient(content: Column) -> Column:
    """Bytes as UTF-8, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def code_points(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


@pandas_udf(StringType())
def unescape_entities(texts: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal and hex), as ``html.unescape``."""
    return texts.map(lambda t: html.unescape(t) if isinstance(t, str) and "&" in t else t)


def clean_text(paragraphs: Column) -> Column:
    """Chapter text from its paragraphs.

    Paragraphs are joined by a blank line, every hyphen before a line end is deleted
    together with that line end, character references are decoded (a second time,
    as the narration rule asks), and no-break spaces become spaces.
    """
    ship_package()
    joined = F.array_join(paragraphs, "\n\n")
    dehyphened = F.replace(joined, F.lit("-\n"), F.lit(""))
    return F.replace(unescape_entities(dehyphened), F.lit("\u00a0"), F.lit(" "))


def file_stem(href: Column) -> Column:
    """File name without folder and without its last extension.

    As ``os.path.splitext``: a dot that only follows leading dots does not start
    an extension.
    """
    name = F.substring_index(href, "/", -1)
    return F.regexp_replace(name, r"(?s)^(\.*[^.]+.*?)\.[^.]*$", "$1")


def title_from_href(href: Column) -> Column:
    """Chapter title from an item's file name.

    Each character that is not a word character (letter, digit or ``_``), white
    space or ``-`` becomes ``_``.
    """
    return F.regexp_replace(file_stem(href), f"[^{ALNUM_CLASS}_{WHITESPACE_CLASS}-]", "_")


def export_base_name(title: Column) -> Column:
    """Safe file name base for a chapter title: letters, digits, space, ``_``, ``-``."""
    return F.regexp_replace(title, f"[^{ALNUM_CLASS} _-]", "_")


def symbol_ratio(text: Column) -> Column:
    """Share of characters of the lower-cased text that are not letters or digits.

    Symbols are counted as the length left after deleting every letter and digit,
    one regex pass producing one string (no array of matches).
    """
    lowered = F.lower(text)
    n = F.char_length(lowered)
    symbols = F.char_length(F.regexp_replace(lowered, f"[{ALNUM_CLASS}]+", ""))
    return F.when(n > 0, symbols.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def count_literal(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` (as ``str.count``), by plain replacement."""
    removed = F.char_length(text) - F.char_length(F.replace(text, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("int")
