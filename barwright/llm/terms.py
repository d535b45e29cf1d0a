"""Terms: the runs of letters and digits of a text, with A-Z in lower case.

Every character beyond ASCII belongs to a term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Row

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
TERM_AS_WRITTEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BETWEEN_TERMS = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes of a long text that are taken apart at a time.
HELD_BYTES = 1 << 20


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, some at a time."""
    at = 0
    while at < len(text):
        end = len(text)
        if end - at > HELD_BYTES and (gap := BETWEEN_TERMS.search(text, at + HELD_BYTES)):
            end = gap.start()
        yield TERM.findall(text[at:end].translate(LOWER))
        at = end


def numbers(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of each term of ``text`` in ``vocabulary``; -1 for others."""
    parts = [np.fromiter(map(vocabulary.get, some, repeat(-1)), np.int64, len(some)) for some in terms(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def blocks(rows: DataFrame, text: str, most_bytes: int) -> Iterator[list[Row]]:
    """All ``rows`` in lists whose texts have about ``most_bytes`` bytes together.

    Only one list is held at a time.  A row with a longer text is in a list of its own.
    """
    held, size = [], 0
    for row in rows.toLocalIterator():
        here = len((row[text] or "").encode())
        if held and size + here > most_bytes:
            yield held
            held, size = [], 0
        held.append(row)
        size += here
    if held:
        yield held
