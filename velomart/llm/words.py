"""Words of whole texts as bytes, read in pieces so that a very long text needs bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes of text whose words are held at once.
PIECE = 4_000_000


def word_lists(text: bytes | None, piece: int = PIECE) -> Iterator[list[bytes]]:
    """Words of a UTF-8 text in order, one list per piece: runs of digits, letters (A-Z lower-cased) and characters beyond ASCII."""
    start, size = 0, len(text or b"")
    while start < size:
        cut = SEPARATOR.search(text, start + piece)
        end = cut.start() if cut else size
        yield WORD.findall(text[start:end].lower())
        start = end
