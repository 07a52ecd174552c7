"""Importance sampling, ranked search and source mixtures against plain Python over built rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from basketry.llm import folded_words, jobs, ranked_search
from basketry.llm.importance_sampling import draw_towards, rank_by_importance
from basketry.llm.ranked_search import search_ranked
from basketry.llm.source_mix import mix_sources, shared_targets, words_to_take

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def made_texts(n, seed=3):
    """Texts of made-up words, some short, null, empty or odd, with copies."""
    rng = np.random.default_rng(seed)
    names = ["Größe", "the", "of", "x1", "Été", "b", "İstanbul", "cat", "dog", "0", "deep", "sea", "ß"]
    odd = [None, "", "  \n", "one", "a\u00a0b\u2003c \x1c d\x85e", "sea " * 300, "q" * 500 + " Sea-of_cat", "the of the of"]
    return odd + [" ,".join(rng.choice(names, rng.integers(1, 60), p=np.arange(1, 14) / 91)) for _ in range(n)] + ["Deep sea, the CAT"] * 5


@pytest.fixture(autouse=True)
def short_pieces(monkeypatch):
    monkeypatch.setattr(folded_words, "PIECE_BYTES", 40)


def expected_ranks(docs, target):
    def features(text):
        w = words(text)
        return [crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = s.total(), t.total()
    rows = []
    for i, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in features(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((r for r, (_, text) in zip(rows, docs) if len(words(text)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(long[: 25 * len(long) // 100], 1):
        r[4] = rank
    return sorted(map(tuple, rows))


def test_importance_ranks_equal_brute_force(spark):
    docs = list(enumerate(made_texts(150)))
    target = ["the deep sea", None, "Deep Sea cat", ""]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, rank string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(tuple(r) for r in rank_by_importance(table, wanted).collect()) == expected_ranks(docs, target)
    drawn = draw_towards(table, wanted)
    assert drawn.columns == table.columns and drawn.count() == sum(r[4] is not None for r in expected_ranks(docs, target))
    assert rank_by_importance(table.where("false"), wanted.where("false")).count() == 0
    assert rank_by_importance(table, wanted.where("false")).count() == len(docs)


def expected_matches(docs, items, k=10):
    counts = {i: Counter(words(text)) for i, text in docs}
    counts = {i: c for i, c in counts.items() if c}
    n, total, df = len(counts), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_words", [200_000, 5])
def test_ranked_search_equals_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(ranked_search, "SUMS_BYTES", 1000)
    docs = [(7 * i % 1009, t) for i, t in enumerate(made_texts(150))]
    items = [(1, "the deep sea"), (2, "Deep sea cat sea"), (3, None), (4, ""), (5, "unknown words"), (6, "deep sea the"), (9, "ß b Größe x1 the the")]
    table = spark.createDataFrame([(*d, 1) for d in [*docs, (None, "deep sea")]], "doc_id long, text string, rank int")
    asked = spark.createDataFrame([(*i, 1) for i in [*items, items[0], (None, "sea")]], "item_id long, text string, score int")
    assert sorted(tuple(r) for r in search_ranked(table, asked).collect()) == expected_matches(docs, items)
    assert search_ranked(table.where("false"), asked).count() == 0
    assert search_ranked(table, asked.where("false")).count() == 0


def test_shared_sums_reuse_common_terms():
    queries = [Counter({0: 1, 1: 1, 2: 1}), Counter({0: 1, 1: 1, 3: 2}), Counter({0: 1, 1: 1}), Counter({0: 1, 1: 1})]
    sums = ranked_search.share_sums(queries, 4)
    assert sums.n_sets == 3 and sums.sets[0] == sums.sets[1]
    assert len(sums.depth) == 3 and [2, 3] in sums.queries


def test_targets_stop_at_twice_the_size():
    assert shared_targets([100, 10, 1000], [3, 1, 2], 1.5 * 1110, 2) == pytest.approx([200, 20, 1445])
    assert shared_targets([0, 0], [3, 1], 0, 2) == [0, 0] and shared_targets([], [], 0, 2) == []


def test_flow_repeats_as_little_as_possible():
    # The shared pattern serves the source that has nothing else; the other source takes its own words first.
    assert words_to_take([100, 50], [[0], [0, 1]], [100, 50], 2) == [100, 50]
    assert words_to_take([100, 50], [[0], [0, 1]], [100, 100], 2) == [100, 100]
    assert words_to_take([10, 10, 10], [[0, 1], [1, 2], [0, 2]], [20, 20, 20], 2) == [20, 20, 20]
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(0, 30, 12).tolist()
        members = [sorted(set(rng.integers(0, 5, 2).tolist())) for _ in sizes]
        quotas = rng.integers(0, 60, 5).tolist()
        taken = words_to_take(sizes, members, quotas, 2)
        assert all(t <= 2 * s for t, s in zip(taken, sizes)) and sum(taken) <= sum(quotas)
        # By Hall's condition over all sets of sources, as much is met as can be.
        most = min(sum(q for s, q in enumerate(quotas) if not chosen >> s & 1)
                   + sum(2 * size for size, m in zip(sizes, members) if any(chosen >> s & 1 for s in m)) for chosen in range(32))
        assert sum(taken) == most


def test_mixture_meets_targets(spark):
    rng = np.random.default_rng(5)
    sources = ["b", "a", None, "é", "Z"]
    docs = [(i, "w\u00a0x\t" * int(rng.integers(0, 50)) + "end\x1c!", [sources[i % 5]]) for i in range(300)]
    docs += [(1000, None, ["a"]), (1001, "", ["a"]), (1002, " \n", [None]), (1003, "x y", []), (1004, "x y", None), (1005, "x y z", ["a", "b"]), (None, "one two", ["b"]), (0, docs[0][1], ["b"])]
    table = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, sources array<string>, size string")
    got = mix_sources(table).collect()
    assert len(got) == len(docs) and sorted(map(str, got)) == sorted(map(str, mix_sources(table.repartition(7)).collect()))
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        for s in r.sources:
            taken[s.source] += r.taken / len(r.sources)
            target[s.source] = s.target
    sizes = {r.doc_id: r.size for r in got}
    assert all(sizes[i] == len(re.findall("[^\\x20\\x09-\\x0D]+", t or "")) for i, t, _ in docs)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 4 for s, t in target.items())
    assert mix_sources(table.where("false")).count() == 0


def test_jobs_return_their_columns(spark, small_dir):
    assert jobs.benchmark_like_sample(spark, small_dir).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert jobs.benchmark_matches(spark, small_dir).columns == ["item_id", "rank", "doc_id", "score"]
    rows = jobs.source_mixture(spark, small_dir).collect()
    assert rows[0].__fields__ == ["doc_id", "size", "source_size", "target", "taken"]
    taken = defaultdict(int)
    for r in rows:
        taken[r.target, r.source_size] += r.taken
    assert all(abs(words - target) <= 1 for (target, _), words in taken.items())
