"""Vector links and search, license scans and URL verdicts against plain Python over built rows."""

import math
from collections import Counter

import numpy as np
import pytest

from basketry.llm import embedding_links, vector_search
from basketry.llm.embedding_links import linked, near_duplicate_vectors
from basketry.llm.licenses import Template, scan_licenses, templates_of_text
from basketry.llm.small_world import SmallWorldGraph
from basketry.llm.url_filter import filter_urls
from basketry.llm.vector_search import top_matches


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def test_graph_finds_nearest_among_tight_groups():
    rng = np.random.default_rng(2)
    vectors = unit(np.concatenate([rng.normal(size=(1200, 32)), rng.normal(size=32) + rng.normal(size=(300, 32)) * 0.01]))
    graph = SmallWorldGraph(vectors)
    nodes, _ = SmallWorldGraph(vectors, graph.parts()).search(vectors, 32)
    assert np.mean([i in near for i, near in enumerate(nodes)]) > 0.98


def test_search_that_misses_rare_links_is_noticed():
    vectors = unit(np.random.default_rng(5).normal(size=(600, 32)))
    vectors[301] = vectors[7]

    class FindsOnlyItself:
        beam = 16

        def __init__(self):
            self.vectors = vectors

        def search(self, queries, beam):
            sims = queries @ vectors.T
            nodes = np.concatenate([sims.argmax(axis=1)[:, None], np.argsort(sims, axis=1)[:, : beam - 1]], axis=1)
            return nodes, np.take_along_axis(sims, nodes, axis=1)

    query, node = linked(FindsOnlyItself(), vectors[:500], 0.98)
    assert {(7, 301), (301, 7)} <= set(zip(query.tolist(), node.tolist()))
    query, node = linked(FindsOnlyItself(), vectors[:500], 0.98, np.arange(500))
    assert {(7, 301), (301, 7)} <= set(zip(query.tolist(), node.tolist()))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "SHARD_ROWS", 60)
    rng = np.random.default_rng(4)
    vectors = unit(np.concatenate([rng.normal(size=(150, 8)), np.ones((60, 8)) + rng.normal(size=(60, 8)) * 0.05]))
    labels = [i % 2 for i in range(len(vectors))]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0] * 8, None), (905, [1.0] * 3, 1), (906, [], 1), (None, [1.0] * 8, 1)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, label int")
    near = (vectors @ vectors.T >= 0.98) & (np.array(labels)[:, None] == labels)
    least = np.arange(len(vectors))
    for _ in range(50):
        least = np.where(near, least[None], len(least)).min(axis=1)
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(rows) + 1 + len(odd)
    for r in got:
        if r.vec_id is None or r.vec_id >= 900:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum() - 1, least[r.vec_id])
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_vectors_with_ids_at_the_ends_of_the_range(spark):
    top, low = 2**63 - 1, -(2**63)
    table = spark.createDataFrame([(i, [1.0, 2.0], 1) for i in (top, top - 1, top - 2, low)], "vec_id long, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()} == {(3, low)}


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_PACK", 50)
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(170)] + [(500, [3, 1]), (501, [0] * 6)]
    table = spark.createDataFrame([*rows, rows[3], (None, [9] * 6), (600, None)], "id long, weights array<long>")
    got = sorted(tuple(r) for r in top_matches(table, table.where("id % 50 = 0"), k=7).collect())
    expected = []
    for q, w in rows:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(w, x)), i) for i, x in rows if i != q)[:7]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)
    assert top_matches(table.where("false"), table.where("false")).count() == 0


@pytest.mark.parametrize("largest", [3, 5_000, 1 << 25, 1 << 29])
def test_frequent_and_rare_terms_add_up_exactly(monkeypatch, largest):
    monkeypatch.setattr(vector_search, "TERMS_AT_ONCE", 7)
    rng = np.random.default_rng(7)
    sides = [rng.integers(-largest, largest + 1, (n, 20)) * (rng.random((n, 20)) < np.linspace(0, 1, 20)) for n in (30, 90)]
    postings = [vector_search._postings(*np.nonzero(side), side[np.nonzero(side)]) for side in sides]
    assert (vector_search._scores(postings[0], 30, postings[1], 90) == sides[0] @ sides[1].T).all()


def test_license_places_and_labels(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program"
    rows = [
        (1, "Under the MIT License; see apache  LICENSE\nmit license", 3, 2), (2, mit, 0, 16), (3, None, 0, 0), (4, "", 0, 0),
        (5, "mit", 0, 1), (6, "CC BY-NC 4.0", 1, 5), (7, "submit license gnu general public licensé", 0, 6), (8, "x " * 50_000 + "cc by", 1, 50_002), (None, "GNU General Public License", 1, 4),
    ]
    table = spark.createDataFrame([r[:2] + ("x",) for r in rows], "doc_id long, text string, Labels string")
    got = {r.doc_id: r for r in scan_licenses(table).collect()}
    assert {i: r.n_base for i, r in got.items()} == {r[0]: r[2] for r in rows}
    assert (got[1].first_word, got[1].last_word, got[1].base_labels, got[1].n_words) == (2, 7, "apache,mit", 9)
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "mit", None) and 0.9 < got[2].score < 1
    assert (got[6].base_labels, got[6].labels) == ("cc-by", "cc-by,cc-by-nc") and got[8].first_word == 50_000
    assert got[3].n_words == 0 and got[None].labels == "gpl"
    assert scan_licenses(table.where("false")).count() == 0


def test_license_scan_equals_brute_force(spark):
    rng = np.random.default_rng(12)
    letters = list("abcdefgh")
    forms = [rng.choice(letters, n).tolist() for n in rng.integers(3, 9, 30)]
    templates = [Template(f"t{i}", " ".join(w), " ".join(w[i % (len(w) - 2) :][:3])) for i, w in enumerate(forms)]
    phrases = {"a b": "ab", "c": "c", "a b a": "aba", "h h": "hh"}
    texts = [" ".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(80)] + [templates[0].words.upper(), "h h h"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(table, phrases=phrases, templates=templates, least_share=0.7).collect():
        words, places, labels, best = texts[r.doc_id].lower().split(), [], set(), 0
        for label, form, key, base in [(lb, p, p, True) for p, lb in phrases.items()] + [(t.label, t.words, t.key_phrase, False) for t in templates]:
            form, key = form.split(), key.split()
            at = next(i for i in range(len(form)) if form[i : i + len(key)] == key)
            for s in range(-len(form), len(words)):
                if s + at >= 0 and words[s + at : s + at + len(key)] == key:
                    share = sum(0 <= s + j < len(words) and words[s + j] == w for j, w in enumerate(form)) / len(form)
                    if share >= 0.7:
                        labels.add(label)
                        best = max(best, share)
                        places += [s] * base
        assert (r.n_base, r.first_word, r.last_word) == (len(places), min(places, default=None), max(places, default=None))
        assert r.labels == ",".join(sorted(labels)) and r.score == pytest.approx(best)


def test_whole_license_text_becomes_templates(spark):
    text = " ".join(f"clause{i} of this License," for i in range(40))  # made up for the test
    templates = templates_of_text("made-up", text)
    assert " ".join(t.words for t in templates) == text.lower().replace(",", "")
    table = spark.createDataFrame([(1, "x " + text[300:700]), (2, "this license of")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(table, templates=templates).collect()} == {1: "made-up", 2: ""}


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("https://example.net", "example.net", "", None, None),
    ("ftp://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("http://www.example.com/de/1#top", "www.example.com", "/de/1", "example.com/de/", "block"),
    ("x://é.org/fr/://y/", "é.org", "/fr/://y/", "org/fr/", "allow"),
    ("no scheme.net/", "", "", None, None), (None, "", "", None, "block"), ("", "", "", None, "block"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    r = filter_urls(spark.createDataFrame([(1, url, "z")], "page_id long, url string, verdict string")).first()
    assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})


def test_url_scores_equal_counts_of_sequences(spark):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    rng = np.random.default_rng(8)

    def path():
        return "".join(rng.choice(list(letters), 60))

    allowed, blocked, asked = ([f"http://{host}{path()}" for _ in range(800)] for host in ("a.org/fr/", "b.net/", "c.com/"))
    counts = {v: Counter(("\x02" * 3 + u)[i - k : i] for u in urls for i in range(4, len(u) + 4) for k in range(1, 5)) for v, urls in (("allow", allowed), ("block", blocked))}
    contexts = {v: Counter() for v in counts}
    for v, seen in counts.items():
        for s, n in seen.items():
            contexts[v][len(s), s[:-1]] += n

    def chance(v, s):
        return (counts[v][s] + 4 * (chance(v, s[1:]) if len(s) > 1 else 1 / 256)) / (contexts[v][len(s), s[:-1]] + 4)

    def ratio(s):
        while s and not any(seen[s] for seen in counts.values()):
            s = s[1:]
        return math.log(chance("allow", s) / chance("block", s)) if s else 0.0

    table = spark.createDataFrame([(1, u) for u in allowed + blocked + asked], "page_id long, url string")
    got = {r.host + r.path: r.score for r in filter_urls(table).where("rule IS NULL").collect()}
    for u in asked[:50]:
        assert got[u[7:]] == pytest.approx(np.mean([ratio(("\x02" * 3 + u)[i - 4 : i]) for i in range(4, len(u) + 4)]), abs=1e-9)


def test_url_models_follow_the_decided_urls(spark):
    rows = [(f"http://good.site{i}.org/fr/reading/{i}",) for i in range(60)] + [(f"http://zzqx{i}.net/qqzz/{i}",) for i in range(60)]
    asked = [(f"http://good.site{i}.com/reading/{i}",) for i in range(60, 80)] + [(f"http://zzqx{i}.com/qqzz/{i}",) for i in range(60, 80)]
    got = filter_urls(spark.createDataFrame(rows + asked, "url string").selectExpr("1L AS page_id", "url")).where("rule IS NULL").collect()
    right = sum((r.verdict == "allow") == r.host.startswith("good") for r in got)
    assert right >= 36 and all(math.isfinite(r.score) for r in got)
