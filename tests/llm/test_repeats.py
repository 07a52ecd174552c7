"""Passage and line de-duplication against plain Python over small built documents."""

import re

import pytest

from basketry.llm import blocks
from basketry.llm.blocks import packed_keys
from basketry.llm.line_dedup import BloomFilter, drop_repeated_lines
from basketry.llm.substring_dedup import cut_repeated_passages

PASSAGE = " ".join(f"word{i}" for i in range(20))
DOCS = [
    (3, f"a start\n{PASSAGE} and\tan end", "a"),
    (1, f"{PASSAGE}", "b"),
    (2, f"other words before {PASSAGE}", None),
    (2, f"other words before {PASSAGE}", None),
    (4, None, "c"),
    (5, "", None),
    (None, f"no id {PASSAGE}", "d"),
    (6, "x " * 3000, "long"),
    (7, "x " * 30, "ties"),
    (8, f"ÉTÉ  {PASSAGE.upper()}\n\n", "e"),
    (9, "one common line here\nA Common Line Here \nshort", "f"),
    (10, "a common line here\nshort\n one common line here\t\nlast", "g"),
    (11, "é" * 9 + "\n" + "é" * 10, None),
    (12, "é" * 9 + "\n" + "é" * 10 + "\n" + "é" * 10, None),
]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(blocks.block_count, "__defaults__", (500,))
    return spark.createDataFrame(DOCS, "doc_id long, text string, N_words string")


def order(doc_id):
    return float("inf") if doc_id is None else doc_id


def test_cut_passages_equal_brute_force(docs):
    words = [(order(i), re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in DOCS]
    first = {}
    for doc, w in sorted(words, key=lambda x: x[0]):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), doc)
    expected = []
    for doc, w in words:
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < doc for k in range(j, j + 13)}
        expected.append((doc, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    result = cut_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = [(order(r.doc_id), r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in result.collect()]
    assert sorted(got) == sorted(expected)
    texts = {r.doc_id: r.text for r in result.collect()}
    assert texts[4] is None and texts[1] == PASSAGE and texts[3] == "a start\nand\tan end"


@pytest.mark.parametrize("n", [1, 5, 10, 12])
def test_fewer_words_than_a_window_stay(spark, n):
    text = PASSAGE.rsplit(" ", 20 - n)[0]
    got = cut_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, text, n, 0)]


def test_dropped_lines_equal_brute_force(docs):
    def key(line):
        k = re.sub(r"[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
        return k if len(k) >= 10 else None

    first = {}
    for doc, text, _ in DOCS:
        for line in (text or "").split("\n"):
            first[key(line)] = min(order(doc), first.get(key(line), float("inf")))
    expected = []
    for doc, text, _ in DOCS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or first[key(x)] >= order(doc)]
        expected.append((order(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = [(order(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(docs).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("operator", [cut_repeated_passages, drop_repeated_lines])
def test_empty_table(docs, operator):
    assert operator(docs.where("false")).count() == 0


def test_bloom_filter_holds_what_it_was_given():
    seen = BloomFilter(1000)
    assert 7 not in seen
    import numpy as np

    keys = np.arange(1000, dtype=np.uint64) * np.uint64(977)
    seen.add(keys)
    assert seen.holds(keys).all() and seen.holds(keys + np.uint64(1)).mean() < 0.05


@pytest.mark.parametrize("n_ranges", [1, 2, 3, 7])
def test_keys_are_cut_by_range(n_ranges):
    import numpy as np

    keys = np.array([0, 5, 2**62, 2**63 - 1, 2**63, 2**64 - 1], dtype=np.uint64)
    ids = np.arange(6)
    rows = packed_keys(3, n_ranges, keys, ids, ids, with_firsts=True).to_pylist()
    got = [(r["slice"], int(k)) for r in rows for k in np.frombuffer(r["keys"], np.uint64)]
    assert got == [(min(int(k) // (2**64 // n_ranges), n_ranges - 1), int(k)) for k in keys]
