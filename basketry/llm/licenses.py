"""License scans with a positional rare-token index.

Templates are word sequences with a key phrase.  The index has postings (template, position) for the rarest words of
each key phrase, by document frequency over the corpus.  All words of a slice of texts are looked up in it at once; a
place counts for a template if all its indexed words point to the same start, its key phrase stands there in full and
enough of its other words are in place.  The time hardly depends on the number of templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.wordscan import Words, one_array, scan_words, text_slices

#: So many of the rarest words of each key phrase are indexed.
RARE_WORDS = 2

#: Words are runs of digits, letters and non-ASCII bytes.
BREAKS = np.ones(256, dtype=bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass(frozen=True)
class Template:
    """A license's words, its label, and the part of them that must be found word for word."""

    label: str
    words: str
    key_phrase: str


#: Names of licenses, which must stand in full.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences of license texts and notices.  A few of their words may differ outside the key phrase.
TEMPLATES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it", "you can redistribute it"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
]


def templates_of_text(label: str, text: str, words_each: int = 24, key_words: int = 4) -> list[Template]:
    """Templates for a whole license text: its consecutive stretches of words, each with its middle as key phrase."""
    found = scan_words(one_array(pa.array([text])), fold_case=True, breaks=BREAKS)
    words = [found.data[a:b].tobytes().lower().decode() for a, b in zip(found.starts, found.ends)]
    stretches = [words[i : i + words_each] for i in range(0, len(words), words_each)]
    middles = [s[max(0, (len(s) - key_words) // 2) :][:key_words] for s in stretches]
    return [Template(label, " ".join(s), " ".join(m)) for s, m in zip(stretches, middles)]


def _prints(words: list[str]) -> np.ndarray:
    return scan_words(one_array(pa.array([" ".join(words)])), fold_case=True, breaks=BREAKS).hashes


def document_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many texts each of a few words stands."""
    prints = _prints(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(prints)
        totals = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(one_array(batch.column(0))):
                found = scan_words(texts, fold_case=True, breaks=BREAKS)
                place = np.minimum(np.searchsorted(prints[order], found.hashes), len(words) - 1)
                hit = prints[order][place] == found.hashes
                pairs = np.unique(found.text_of_word()[hit] * len(words) + order[place[hit]])
                totals += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(totals)], names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counted.collect()}


def _ramps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class PositionalIndex:
    """Postings of indexed words, and the fingerprints of all words of the templates.

    Word i has postings ``first[i]`` to ``first[i + 1]``; template t has words ``begins[t]`` to ``begins[t + 1]``.
    """

    words: np.ndarray
    first: np.ndarray
    template: np.ndarray
    position: np.ndarray
    indexed: np.ndarray
    prints: np.ndarray
    begins: np.ndarray
    keys: list[tuple[int, list[bytes]]]

    @classmethod
    def of(cls, templates: list[Template], frequency: dict[str, int]) -> PositionalIndex:
        """Index the ``RARE_WORDS`` rarest words of each key phrase with their positions in the template."""
        postings, prints, keys = [], [], []
        for t, template in enumerate(templates):
            words, key = template.words.split(), template.key_phrase.split()
            key_at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            prints.append(_prints(words))
            keys.append((key_at, [w.encode() for w in key]))
            rarest = sorted(range(key_at, key_at + len(key)), key=lambda i: (frequency.get(words[i], 0), i))[:RARE_WORDS]
            postings += [(int(prints[t][i]), t, i) for i in rarest]
        word, template, position = (np.array(c, dtype=d) for c, d in zip(zip(*sorted(postings)), (np.uint64, np.int64, np.int64)))
        words, first = np.unique(word, return_index=True)
        begins = np.cumsum([0, *map(len, prints)])
        return cls(words, np.append(first, len(word)), template, position, np.bincount(template), np.concatenate(prints), begins, keys)

    def places(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(template, first word, text, share of the template's words in place) wherever a key phrase stands in full."""
        place = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        at = np.flatnonzero(self.words[place] == found.hashes)
        size = np.diff(self.first)[place[at]]
        posting = np.repeat(self.first[place[at]], size) + _ramps(size)
        pointed = np.stack([self.template[posting], np.repeat(at, size) - self.position[posting]], axis=1)
        # Indexed words that point to the same start of the same template are in the right places to each other.
        order = np.lexsort(pointed.T)
        runs = np.flatnonzero(np.append(True, (np.diff(pointed[order], axis=0) != 0).any(axis=1))[: len(order)])
        template, start = pointed[order[runs]].T
        agreed = np.diff(np.append(runs, len(order))) == self.indexed[template]
        template, start = template[agreed], start[agreed]

        key_at = np.array([at for at, _ in self.keys])[template]
        home = np.searchsorted(found.first, start + key_at, side="right") - 1
        exact = np.array([self._has_key(found, t, s, h) for t, s, h in zip(template.tolist(), start.tolist(), home.tolist())], dtype=bool)
        template, start, home = template[exact], start[exact], home[exact]
        length = np.diff(self.begins)[template]
        step = _ramps(length)
        word = np.repeat(start, length) + step
        inside = (word >= np.repeat(found.first[home], length)) & (word < np.repeat(found.first[home + 1], length))
        same = inside & (found.hashes[np.where(inside, word, 0)] == self.prints[np.repeat(self.begins[template], length) + step]) if len(word) else inside
        share = np.add.reduceat(same, np.cumsum(length) - length, dtype=np.int64) / length if len(length) else np.zeros(0)
        return template, start, home, share

    def _has_key(self, found: Words, template: int, start: int, home: int) -> bool:
        """Whether the key phrase of a template that starts at word ``start`` stands in full inside text ``home``."""
        key_at, key = self.keys[template]
        at = start + key_at
        return found.first[home] <= at and at + len(key) <= found.first[home + 1] and all(
            found.data[found.starts[at + j] : found.ends[at + j]].tobytes().lower() == word for j, word in enumerate(key))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[Template] = TEMPLATES, least_share: float = 0.8) -> DataFrame:
    """Find license names and license sentences in whole texts, A-Z lower-cased.

    Returns for each row ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (the smallest and largest start of one, null if none), ``base_labels`` and ``labels`` (those
    of the templates too; sorted, comma-joined, empty if none) and ``score``, the largest share of a
    template's words found in place (1 for a phrase).  A template counts from ``least_share``.  A null text is empty.
    """
    entries = [Template(label, p, p) for p, label in phrases.items()] + list(templates)
    vocabulary = sorted({w for t in entries for w in t.key_phrase.split()})
    index = PositionalIndex.of(entries, document_frequencies(docs, vocabulary, text_col))
    base_of = np.arange(len(entries)) < len(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(one_array(batch.column(1))):
                found = scan_words(texts, fold_case=True, breaks=BREAKS)
                n = len(texts)
                n_base, score = np.zeros(n, dtype=np.int64), np.zeros(n)
                first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                base_labels, labels = [set() for _ in range(n)], [set() for _ in range(n)]
                template, start, home, share = index.places(found)
                enough = share >= least_share
                template, start, home, share = template[enough], start[enough], home[enough], share[enough]
                np.maximum.at(score, home, share)
                for t, i in set(zip(template.tolist(), home.tolist())):
                    labels[i].add(entries[t].label)
                    if base_of[t]:
                        base_labels[i].add(entries[t].label)
                own, word = home[base_of[template]], (start - found.first[home])[base_of[template]]
                np.add.at(n_base, own, 1)
                np.minimum.at(first, own, word)
                np.maximum.at(last, own, word)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(found.counts), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
                     *(pa.array([",".join(sorted(x)) for x in some], pa.string()) for some in (base_labels, labels)), pa.array(score)],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
