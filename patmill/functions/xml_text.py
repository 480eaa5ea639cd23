"""Checks of XML documents with the standard parser, for use inside tasks."""

from __future__ import annotations

import codecs
import re
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

_DECLARED = re.compile(rb"""(?:\xef\xbb\xbf)?<\?xml[^>]*?\sencoding\s*=\s*["']([\w.-]+)["']""")


def as_utf8(data: bytes) -> bytes:
    """A document in UTF-8, read by its byte order mark or the encoding it declares.

    One whose encoding is unknown or doesn't fit its bytes comes back empty, which is not well-formed.
    """
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    elif data[:4] in (b"<\0?\0", b"\0<\0?"):
        encoding = "utf-16-le" if data[0] else "utf-16-be"
    else:
        declared = _DECLARED.match(data)
        encoding = declared[1].decode() if declared else "utf-8"
    try:
        return data if codecs.lookup(encoding).name == "utf-8" else data.decode(encoding).encode()
    except (LookupError, UnicodeError):
        return b""


def xml_problem(data: bytes) -> str | None:
    """What keeps UTF-8 text from being well-formed XML 1.0 with namespaces, and where; None if nothing."""
    parser = expat.ParserCreate("utf-8", " ")
    try:
        parser.Parse(data, True)
    except expat.ExpatError as error:
        return f"{expat.ErrorString(error.code)} (line {error.lineno}, column {error.offset + 1})"
    return None


def families_of(data: bytes) -> list[str]:
    """The text of each ``Family`` element directly inside the root of a well-formed document."""
    parser = expat.ParserCreate("utf-8")
    depth, start, spans = 0, 0, []

    def opened(name: str, _: dict) -> None:
        nonlocal depth, start
        if depth == 1 and name == "Family":
            start = parser.CurrentByteIndex
        depth += 1

    def closed(name: str) -> None:
        nonlocal depth
        depth -= 1
        if depth == 1 and name == "Family":
            spans.append((start, parser.CurrentByteIndex))

    parser.StartElementHandler, parser.EndElementHandler = opened, closed
    parser.Parse(data, True)
    # An element without an end tag ends where it starts, or just behind; it holds no patent.
    return [data[a:data.index(b">", b) + 1].decode() if data[b:b + 2] == b"</" else "<Family/>" for a, b in spans]


def expanded_families_of(data: bytes) -> list[str]:
    """Like ``families_of``, for a document with entities of its own: each family is written anew with their text."""
    parser = expat.ParserCreate("utf-8")
    depth, families = 0, []

    def opened(name: str, attributes: dict) -> None:
        nonlocal depth
        if depth == 1:
            families.append([] if name == "Family" else None)
        if depth and families[-1] is not None:
            families[-1].append("<" + " ".join([name, *(f"{key}={quoteattr(value)}" for key, value in attributes.items())]) + ">")
        depth += 1

    def closed(name: str) -> None:
        nonlocal depth
        depth -= 1
        if depth and families[-1] is not None:
            families[-1].append(f"</{name}>")

    def text(characters: str) -> None:
        if depth > 1 and families[-1] is not None:
            families[-1].append(escape(characters, {"\r": "&#13;"}))

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = opened, closed, text
    parser.Parse(data, True)
    return ["".join(family) for family in families if family is not None]
