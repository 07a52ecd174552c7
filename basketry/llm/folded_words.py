"""Words of UTF-8 texts by one byte table: A-Z lower-cased, every other ASCII byte but digits and letters a blank."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from basketry.llm.wordscan import one_array, raw_bytes

FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: A text is split in pieces of this many bytes, so a long one never becomes one list of words.
PIECE_BYTES = 1 << 20


def _pieces(data: np.ndarray) -> Iterator[list[bytes]]:
    start, size = 0, PIECE_BYTES
    while start < len(data):
        piece = data[start : start + size].tobytes().translate(FOLD)
        if start + size < len(data):
            end = piece.rfind(b" ") + 1
            if not end:  # inside a word that is longer than the piece
                size *= 2
                continue
            piece = piece[:end]
        yield piece.split()
        start, size = start + len(piece), PIECE_BYTES


def words_of_texts(column) -> Iterator[Iterator[list[bytes]]]:
    """For each text of an Arrow string column, its words in order in lists of bounded size; null has none."""
    data, offsets = raw_bytes(one_array(column))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield _pieces(data[start:end])
