"""Splitting whole texts into words inside tasks, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split into a list of words at a time.
SLICE_BYTES = 4 << 20

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Lower-cases A-Z, keeps 0-9, a-z and all non-ASCII bytes, and turns the rest into blanks.
LOWER_ALPHANUMERIC = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in (LOWER[b] for b in range(256))
)


def word_slices(text: str | None, table: bytes = LOWER) -> Iterator[list[bytes]]:
    """The UTF-8 words of ``text`` after translation by ``table``, in order, as lists of words.

    Words are separated by blanks and the control characters 0x09 to 0x0D. A text is cut only
    between words, so a very long one never exists as one list. None and empty texts give nothing.
    """
    if not text:
        return
    data = text.encode("utf-8").translate(table)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        if words:
            yield words
        at = end
