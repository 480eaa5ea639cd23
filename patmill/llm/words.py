"""Words of long texts in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def pieces(data: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """Cut ``data`` before a white-space byte, so that no word is split, every ``size`` bytes or so."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + size)
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def word_lists(data: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lower-cased, list by list; nothing for a null or empty text.

    Words are runs of bytes other than space and the control characters 9 to 13.
    """
    for piece in pieces(data or b""):
        yield piece.lower().split()
