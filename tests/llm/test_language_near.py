"""Language identification and near-duplicates over built documents."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import components, language, wordscan
from basketry.llm.components import connected_components
from basketry.llm.language import ByteConvNet, fit_language_model, identify_language, language_votes
from basketry.llm.near_duplicates import near_duplicates
from basketry.llm.wordscan import scan_words
from basketry.sources.tables import checkpoint

#: Made-up sentences for the test, from common words of two languages.
ENGLISH = "the of and to in that was his with which from they had this are not but were have all".split()
GERMAN = "der die und das nicht mit auf ist ein sich für werden auch haben über einer schon größer wäre".split()


def sentences(words, n, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, 40)) for _ in range(n)]


def test_held_out_languages_and_odd_rows(spark):
    rows = [(i, t, lang) for k, (lang, words) in enumerate({"en": ENGLISH, "de": GERMAN}.items())
            for i, t in enumerate(sentences(words, 60, k), 1000 * k)]
    table = spark.createDataFrame(rows + [(7, None, "en"), (None, "x", "en"), (8, "no label", None)], "doc_id long, text string, lang string")
    model = fit_language_model(table)
    fresh = [(i, t, lang, "old") for lang, words in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(sentences(words, 30, lang == "en"))]
    odd = [(90, None, "und", None), (91, "", "und", None), (92, "12 + 3!\n", "und", None), (None, "the and " * 9000, "en", None)]
    result = identify_language(spark.createDataFrame(fresh + odd, "doc_id long, text string, expected string, Score string"), model)
    assert result.columns == ["doc_id", "text", "expected", "lang_pred", "score"]
    got = result.collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in got) and len(got) == 64


def test_model_learns_from_all_parts_of_long_texts(spark):
    rows = [(1000 * k + i, "0123456789" * 200 + " ".join(sentences(words, 40, 100 * k + i)), lang)
            for k, (lang, words) in enumerate({"en": ENGLISH, "de": GERMAN}.items()) for i in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for t in sentences(words, 30, 5)]
    got = identify_language(spark.createDataFrame(fresh, "text string, expected string"), model).collect()
    assert all(r.lang_pred == r.expected for r in got)


def test_no_labels_means_undetermined(spark):
    table = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = fit_language_model(table)
    assert model is None
    assert identify_language(table, model).first()["lang_pred"] == "und"


def test_network_gradients_equal_differences():
    net = ByteConvNet.fresh(["a", "b"])
    windows = np.random.default_rng(1).integers(1, 255, (5, 256)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def loss():
        return -net.log_probabilities(windows)[np.arange(5), labels].mean()

    for p, g in zip(net.parameters(), net.gradients(windows, labels)):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = p[place], 1e-2
        p[place] = old + step
        up = loss()
        p[place] = old - step
        down = loss()
        p[place] = old
        assert (up - down) / (2 * step) == pytest.approx(g[place], rel=0.1)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_few_links_make_few_files(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(components, "checkpoint", lambda df: parts.append((stored := checkpoint(df)).rdd.getNumPartitions()) or stored)
    merging, links = "spark.sql.adaptive.coalescePartitions.enabled", spark.range(1, 9).selectExpr("id AS a", "id - 1 AS b")
    spark.conf.set(merging, "false")
    try:
        assert {r.component for r in connected_components(links).collect()} == {0}
    finally:
        spark.conf.unset(merging)
    assert len(parts) > 2 and set(parts[1:]) == {1}


def test_ids_at_the_ends_of_the_range(spark):
    top, low = 2**63 - 1, -(2**63)
    text = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(i, text + end) for i, end in ((top, ""), (top - 1, " x"), (low, " y"), (low + 1, " x y"))] + [(0, "other")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    assert got == {top: low, top - 1: low, low: low, low + 1: low, 0: 0}
    links = spark.createDataFrame([(top - i, top - i - 1) for i in range(9)] + [(low, low + 1)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {top - 9, low}


@pytest.mark.parametrize("fold", [False, True])
def test_words_found_in_pieces_equal_those_found_at_once(monkeypatch, fold):
    rng = np.random.default_rng(2)
    texts = pa.array(["".join(rng.choice(list("ab B é\n"), n)) for n in (0, 1, 300, 7, 0, 64, 900)] + ["", "x" * 200, " ", "a b"], pa.large_string())
    whole = scan_words(texts, fold)
    for size in (1, 16, 100):
        monkeypatch.setattr(wordscan, "SCAN_BYTES", size)
        for field in ("hashes", "starts", "ends", "first"):
            assert np.array_equal(getattr(scan_words(texts, fold), field), getattr(whole, field))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts.to_pylist()]
    assert whole.counts.tolist() == list(map(len, expected))
    assert [whole.data[a:b].tobytes().decode() for a, b in zip(whole.starts, whole.ends)] == [w for ws in expected for w in ws]


def test_long_texts_are_judged_like_their_windows(monkeypatch):
    net, texts = ByteConvNet.fresh(["a", "b", "c"]), pa.array(["é x " * 300, "", "short", "y" * 2000, "é" * 128], pa.large_string())
    at_once = language_votes(net, texts)
    monkeypatch.setattr(language, "VOTE_BYTES", 512)
    assert np.allclose(language_votes(net, texts), at_once, atol=1e-5) and not at_once[1].any()


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 10**6, 120)]
    texts = []
    for k in range(40):  # a drifting chain: neighbours are close, the ends are not
        base = [*base[:k * 3 % 110], f"new{k}", *base[k * 3 % 110 + 1:]]
        texts.append(" ".join(base))
    texts += [texts[0].upper(), texts[5], None, "", " \n", "one two", "One  TWO", "one two three", "long " * 20_000, "long " * 9]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (3, texts[3], "x")], "doc_id long, text string, component_id string")
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    near = defaultdict(set)
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                near[a].add(b)

    def least(i):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    got = near_duplicates(table).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least(r.doc_id), least(r.doc_id) == r.doc_id)
    assert near_duplicates(table.where("false")).count() == 0
