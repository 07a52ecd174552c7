"""Hash-dealt blocks of documents that exchange fingerprints instead of texts.

Documents are dealt into blocks of a few megabytes by a hash of their id.  A block sends its
distinct keys (fingerprints of lines, anchors or word windows), packed in sorted arrays and cut by
key range; a range learns which keys several documents hold and answers the blocks that need to
know.  A key that millions of documents share is sent once by each block, so no task receives
more of a hot key than there are blocks.  Texts are shuffled once: all steps read the same exchange.

A range takes the keys of about BLOCKS_PER_RANGE blocks.  A block sends one row to each range for which it
has keys, so there are never more rows than keys; up to that, rows grow with the square of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Id that stands for a null document id: it sorts after all others.
NULL_ID = np.iinfo(np.int64).max

#: Blocks' worth of keys that one range compares: fewer and longer rows, at some 20 MB a task for word anchors.
BLOCKS_PER_RANGE = 4

KEYS_SCHEMA = "slice int, block int, keys binary, firsts binary, several binary"
ANSWER_SCHEMA = "block int, keys binary, firsts binary"


def block_count(docs: DataFrame, text_col: str, block_bytes: int = 8 << 20) -> int:
    """How many blocks of about ``block_bytes`` the texts fill."""
    return 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // block_bytes


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` as (block, id, text, rest) and the number of key ranges; both grow with the text."""
    n = block_count(docs, text_col)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID))
    return docs.select(
        F.pmod(F.xxhash64(ids), F.lit(n)).cast("int").alias("block"),
        ids.alias("id"),
        F.col(text_col).alias("text"),
        rest.alias("rest"),
    ), -(-n // BLOCKS_PER_RANGE)


def out_of_blocks(result: DataFrame, docs: DataFrame, text_col: str, measures: list[str]) -> DataFrame:
    """The columns of ``docs`` with the new text, then ``measures``, which win over equal names."""
    taken = {m.lower() for m in measures}
    own = [
        F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`").alias(c)
        for c in docs.columns
        if c.lower() not in taken
    ]
    return result.select(*own, *measures)


def rest_type(blocks: DataFrame) -> str:
    return blocks.schema["rest"].dataType.simpleString()


def smallest_and_largest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest and the largest id that holds each."""
    if not len(keys):
        return keys, ids, ids
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)


def packed_keys(block: int, n_slices: int, keys: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, with_firsts: bool) -> pa.Table:
    """One row for each key range of a block's sorted distinct keys."""
    edges = np.searchsorted(keys, np.arange(1, n_slices, dtype=np.uint64) * np.uint64(2**64 // n_slices)) if n_slices > 1 else []
    cuts = [0, *edges, len(keys)]
    rows = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    several = firsts < lasts
    return pa.table(
        {
            "slice": pa.array([s for s, _, _ in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
            "firsts": pa.array([firsts[a:b].tobytes() if with_firsts else b"" for _, a, b in rows], pa.binary()),
            "several": pa.array([np.packbits(several[a:b]).tobytes() for _, a, b in rows], pa.binary()),
        }
    )


def joined(column, dtype) -> np.ndarray:
    """Packed arrays of a binary column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def shared_keys(sent: DataFrame) -> DataFrame:
    """For each block, the keys of it that two or more documents hold, with the smallest such id.

    ``sent`` has rows of ``packed_keys``.  Documents of one id always share a block, so a key sent
    by two blocks is in two documents.
    """

    def answer(group: pa.Table) -> pa.Table:
        sizes = np.array([len(k) // 8 for k in group["keys"].to_pylist()])
        keys = joined(group["keys"], np.uint64)
        firsts = joined(group["firsts"], np.int64)
        several = np.concatenate([
            np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(group["several"].to_pylist(), sizes)
        ]).astype(bool)
        order = np.argsort(keys)
        runs = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        lengths = np.diff(np.append(runs, len(keys)))
        shared = np.empty(len(keys), dtype=bool)
        shared[order] = np.repeat((lengths > 1) | np.logical_or.reduceat(several[order], runs), lengths)
        if len(firsts):
            least = np.empty(len(keys), dtype=np.int64)
            least[order] = np.repeat(np.minimum.reduceat(firsts[order], runs), lengths)
            shared &= several | (least < firsts)
        rows, at = [], 0
        for block, n in zip(group["block"].to_pylist(), sizes):
            hit = np.flatnonzero(shared[at : at + n]) + at
            if len(hit):
                rows.append((block, keys[hit].tobytes(), least[hit].tobytes() if len(firsts) else b""))
            at += n
        return pa.table(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
            names=["block", "keys", "firsts"],
        )

    return sent.groupBy("slice").applyInArrow(answer, ANSWER_SCHEMA)


def answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's answered keys in order, and the smallest id for each (empty if none was asked)."""
    keys, firsts = joined(table["keys"], np.uint64), joined(table["firsts"], np.int64)
    order = np.argsort(keys)
    return keys[order], firsts[order] if len(firsts) else firsts


def found_in(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is among ``sorted_keys``, and its place there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[place] == keys, place


def id_array(column) -> np.ndarray:
    return column.to_numpy().astype(np.int64, copy=False)
