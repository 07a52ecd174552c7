"""Removal of lines that an earlier document already has.

Two Bloom filters, one for line fingerprints seen once and one for those seen again, name the
suspected repeats.  Only the lines under suspicion are shuffled as text, to confirm them exactly and
to find the first document that holds each.  The filters are cut by key range, so their size follows
the number of lines and no task holds a whole one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm import blocks as B
from basketry.llm.wordscan import mix64

TRIMMED = b" \t\n\x0b\x0c\r"
BITS_PER_KEY = 16
PROBES = 4


class BloomFilter:
    """A Bloom filter over arrays of 64-bit fingerprints; it never misses a key it was given.

    A key sets up to PROBES bits of one 64-bit word, so a filter takes BITS_PER_KEY bits a key.
    """

    def __init__(self, n_keys: int):
        self.words = np.zeros(1 + n_keys * BITS_PER_KEY // 64, dtype=np.uint64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's word and its bits there."""
        mixed = mix64(keys)
        word = (mixed % np.uint64(len(self.words))).astype(np.int64)
        mixed = mix64(mixed)
        bits = np.zeros(len(keys), dtype=np.uint64)
        for i in range(PROBES):
            bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
        return word, bits

    def add(self, keys: np.ndarray) -> None:
        if not len(keys):
            return
        word, bits = self._places(keys)
        order = np.argsort(word)
        word = word[order]
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        self.words[word[starts]] |= np.bitwise_or.reduceat(bits[order], starts)

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], dtype=np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        word, bits = self._places(keys)
        return self.words[word] & bits == bits


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line trimmed and with A-Z lower-cased, or None if that is under ``min_chars`` code points."""
    key = line.strip(TRIMMED).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key


def suspected_repeats(sent: DataFrame) -> DataFrame:
    """For each block, its line fingerprints that the twice-seen filter of their range holds."""

    def suspects(group: pa.Table) -> pa.Table:
        rows = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
        total = sum(map(len, rows))
        once, twice = BloomFilter(total), BloomFilter(total)
        for keys, several in zip(rows, group["several"].to_pylist()):
            repeated = np.unpackbits(np.frombuffer(several, np.uint8), count=len(keys)).astype(bool)
            twice.add(keys[repeated | once.holds(keys)])
            once.add(keys)
        found = [keys[twice.holds(keys)].tobytes() for keys in rows]
        return pa.table({"block": group["block"], "keys": pa.array(found, pa.binary())})

    return sent.groupBy("slice").applyInArrow(suspects, "block int, keys binary")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Drop each line that a document of a smaller id also has.

    Lines are compared trimmed of ASCII white space and with A-Z lower-cased; those under
    ``min_chars`` code points always stay, as does every copy of a line in its first document.
    Returns the rows and columns of ``docs`` with the remaining lines as text, plus ``n_lines`` (before
    dropping) and ``n_dropped`` (which replace columns of these names).  A null text stays null and,
    like an empty one, counts as one empty line; a null id counts as the largest id.
    """
    dealt, n_ranges = B.in_blocks(docs, id_col, text_col)

    def keyed_lines(table: pa.Table):
        """Per document: id, lines and their keys."""
        texts = table["text"].cast(pa.large_binary())
        for doc, text in zip(B.id_array(table["id"]).tolist(), (x.as_py() or b"" for x in texts)):
            lines = text.split(b"\n")
            yield doc, lines, [line_key(line, min_chars) for line in lines]

    def send_prints(table: pa.Table) -> pa.Table:
        prints, ids = [], []
        for doc, _, keys in keyed_lines(table):
            new = {xxhash.xxh3_64_intdigest(k) for k in keys if k is not None}
            prints += new
            ids += [doc] * len(new)
        found = B.smallest_and_largest(np.array(prints, dtype=np.uint64), np.array(ids, dtype=np.int64))
        return B.packed_keys(table["block"][0].as_py(), n_ranges, *found, with_firsts=False)

    def send_lines(table: pa.Table, suspected: pa.Table) -> pa.Table:
        suspects = set(B.joined(suspected["keys"], np.uint64).tolist())
        held: dict[bytes, tuple[int, int]] = {}
        for doc, _, keys in keyed_lines(table) if suspects else ():
            for key in keys:
                if key is not None and xxhash.xxh3_64_intdigest(key) in suspects:
                    first, last = held.get(key, (doc, doc))
                    held[key] = min(first, doc), max(last, doc)
        block = table["block"][0].as_py() if table.num_rows else 0
        return pa.table({
            "block": pa.array([block] * len(held), pa.int32()),
            "line": pa.array(list(held), pa.binary()),
            "first": pa.array([a for a, _ in held.values()], pa.int64()),
            "last": pa.array([b for _, b in held.values()], pa.int64()),
        })

    def drop(table: pa.Table, repeats: pa.Table) -> pa.Table:
        first = dict(zip(repeats["line"].to_pylist(), repeats["first"].to_pylist()))
        kept, n_lines, n_dropped = [], [], []
        for doc, lines, keys in keyed_lines(table):
            stay = [line for line, key in zip(lines, keys) if key is None or first.get(key, doc) >= doc]
            kept.append(b"\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        text = pa.array(kept, pa.binary(), mask=table["text"].is_null().to_numpy()).cast(pa.string())
        return pa.table({"text": text, "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()), "rest": table["rest"]})

    by_block = dealt.groupBy("block")
    suspects = suspected_repeats(by_block.applyInArrow(send_prints, B.KEYS_SCHEMA))
    lines = by_block.cogroup(suspects.groupBy("block")).applyInArrow(send_lines, "block int, line binary, first long, last long")
    holders = Window.partitionBy("line")
    repeats = lines.select("block", "line", "last", F.min("first").over(holders).alias("first")).where("first < last").drop("last")
    result = by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        drop, f"text string, n_lines long, n_dropped long, rest {B.rest_type(dealt)}"
    )
    return B.out_of_blocks(result, docs, text_col, ["n_lines", "n_dropped"])
