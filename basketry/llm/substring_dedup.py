"""Removal of word passages that an earlier document already has.

Seed and extend: the smallest of the five-word fingerprints inside a window of ``min_words`` words is
the window's anchor, so two documents that share such a window always share an anchor.  Anchors are
exchanged first; only around anchors that several documents hold are the matches extended to whole
windows, left and right, and overlapping windows form the maximal repeats that are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from basketry.llm import blocks as B
from basketry.llm.wordscan import Words, inside, mix64, ngram_hashes, one_array, scan_words, text_slices

SEED_WORDS = 5


def _anchors(words: Words, min_words: int, seed_words: int) -> np.ndarray:
    """The anchor of every window: the least seed fingerprint in it."""
    if len(words.hashes) < min_words:
        return np.zeros(0, dtype=np.uint64)
    seeds = ngram_hashes(words.hashes, seed_words)
    span, need = 1, min_words - seed_words + 1
    while span < need:
        step = min(span, need - span)
        seeds = np.minimum(seeds[: len(seeds) - step], seeds[step:])
        span += step
    return mix64(seeds)


def _cut(words: Words, row: int, repeated: np.ndarray, text: bytes) -> bytes:
    """``text`` without its repeated words and the white space after each."""
    a, b = words.first[row], words.first[row + 1]
    gone = repeated[a:b]
    starts = words.starts[a:b] - words.offsets[row]
    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
    edges = np.append(starts, len(text))[turns]
    kept, at = [], 0
    for lo, hi in zip(edges[::2], edges[1::2]):
        kept.append(text[at:lo])
        at = hi
    return b"".join([*kept, text[at:]])


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 13, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Cut every passage of ``min_words`` or more words that also stands in a document of a smaller id.

    Windows are judged on the texts as given.  Returns the rows and columns of ``docs`` with the
    passages cut from the text, plus ``n_words`` and ``n_removed`` (which replace columns of these
    names).  A null text stays null with 0 words; documents of one id, and all those with a null id
    (which counts as the largest), don't repeat each other; texts shorter than a window stay whole.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    dealt, n_ranges = B.in_blocks(docs, id_col, text_col)

    def windows(table: pa.Table):
        """Per slice of a block: first row, texts, words, valid windows, their anchors and texts' ids."""
        ids = B.id_array(table["id"])
        for row, texts in text_slices(one_array(table["text"])):
            words = scan_words(texts)
            valid = np.flatnonzero(inside(words, min_words))
            yield row, texts, words, valid, _anchors(words, min_words, seed_words)[valid], ids[row + words.text_of_word()[valid]]

    def send_anchors(table: pa.Table) -> pa.Table:
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, _, anchors, owners in windows(table):
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1]))[: len(anchors)]
            keys.append(anchors[new])
            ids.append(owners[new])
        found = B.smallest_and_largest(np.concatenate(keys), np.concatenate(ids))
        return B.packed_keys(table["block"][0].as_py(), n_ranges, *found, with_firsts=False)

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        seeds, _ = B.answers(shared)
        if not table.num_rows or not len(seeds):
            return B.packed_keys(0, 1, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), True)
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, words, valid, anchors, owners in windows(table):
            seeded, _ = B.found_in(anchors, seeds)
            keys.append(ngram_hashes(words.hashes, min_words)[valid[seeded]])
            ids.append(owners[seeded])
        found = B.smallest_and_largest(np.concatenate(keys), np.concatenate(ids))
        return B.packed_keys(table["block"][0].as_py(), n_ranges, *found, with_firsts=True)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        keys, firsts = B.answers(repeats)
        texts_out, n_words, n_removed = [], [], []
        known = table["text"].is_valid().to_pylist()
        for row, texts, words, valid, _, owners in windows(table):
            repeated = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            if len(keys):
                hit, place = B.found_in(ngram_hashes(words.hashes, min_words)[valid], keys)
                starts = valid[hit & (firsts[place] < owners)]
                np.add.at(repeated, starts, 1)
                np.subtract.at(repeated, starts + min_words, 1)
            covered = np.cumsum(repeated)[:-1] > 0
            gone = np.diff(np.append(0, np.cumsum(covered))[words.first])
            n_words += words.counts.tolist()
            n_removed += gone.tolist()
            if not gone.any():
                texts_out.append(texts)
                continue
            raw = texts.cast(pa.large_binary()).to_pylist()
            for i in np.flatnonzero(gone):
                raw[i] = _cut(words, i, covered, raw[i])
            texts_out.append(pa.array(raw, pa.large_binary()).cast(pa.large_string()))
        text = pa.concat_arrays(texts_out) if texts_out else pa.array([], pa.large_string())
        text = pc.if_else(pa.array(known, pa.bool_()), text, None).cast(pa.string())
        return pa.table({"text": text, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "rest": table["rest"]})

    by_block = dealt.groupBy("block")
    seeds = B.shared_keys(by_block.applyInArrow(send_anchors, B.KEYS_SCHEMA))
    repeats = B.shared_keys(by_block.cogroup(seeds.groupBy("block")).applyInArrow(send_windows, B.KEYS_SCHEMA))
    result = by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        cut, f"text string, n_words long, n_removed long, rest {B.rest_type(dealt)}"
    )
    return B.out_of_blocks(result, docs, text_col, ["n_words", "n_removed"])
