"""Ranked lexical search of a whole query set at once, sharing work among queries with common terms.

Terms that the same queries hold form one set, whose score over a block of documents is added up once.  Queries are
lists of such sets, the most shared first; queries that begin alike share the partial sums of their common sets, so
the sums form a graph in which every node is its parent's sum plus one set.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.folded_words import words_of_texts
from basketry.sources.tables import checkpoint

#: Queries are taken in blocks of about this many words; each block reads the documents once.
BLOCK_WORDS = 200_000

#: Documents are scored in blocks whose partial sums take about this many bytes.
SUMS_BYTES = 64 << 20

#: An even share of the candidates of one query, so that no task ranks all of them.
CANDIDATE_PARTS = 64


@dataclass
class SharedSums:
    """Partial sums of a block of queries: ``sets[t]`` is the set of term t; nodes stand in depth-first order."""

    sets: np.ndarray
    n_sets: int
    depth: list[int] = field(default_factory=list)
    term_set: list[int] = field(default_factory=list)
    times: list[int] = field(default_factory=list)
    queries: list[list[int]] = field(default_factory=list)


def share_sums(queries: list[Counter[int]], n_terms: int) -> SharedSums:
    """Find the sets of terms that queries share, and the graph of partial sums.

    A query holds term t ``queries[q][t]`` times.  Terms are in one set if every query holds them equally often.
    """
    holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for q, terms in enumerate(queries):
        for term, times in terms.items():
            holders[term].append((q, times))
    sets: dict[tuple, int] = {}
    set_of = np.zeros(n_terms, dtype=np.int64)
    for holding in sorted(set(map(tuple, holders.values())), key=lambda h: (-len(h), h)):
        sets[holding] = len(sets)
    for term, holding in holders.items():
        set_of[term] = sets[tuple(holding)]
    lists: list[list[tuple[int, int]]] = [[] for _ in queries]
    for holding, number in sets.items():
        for q, times in holding:
            lists[q].append((number, times))
    sums, previous = SharedSums(set_of, len(sets)), []
    for q in sorted((q for q in range(len(queries)) if lists[q]), key=lists.__getitem__):
        common = 0
        while common < min(len(previous), len(lists[q])) and previous[common] == lists[q][common]:
            common += 1
        for depth, (number, times) in enumerate(lists[q][common:], common):
            sums.depth.append(depth)
            sums.term_set.append(number)
            sums.times.append(times)
            sums.queries.append([])
        sums.queries[-1].append(q)
        previous = lists[q]
    return sums


class BestMatches:
    """The ``k`` highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, dtype=np.int64)] * queries
        self.scores = [np.zeros(0, dtype=np.int64)] * queries

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = self.scores[query]
        found = np.flatnonzero(scores >= (kept[-1] if len(kept) == self.k else 1))
        if len(found):
            ids = np.concatenate([self.ids[query], ids[found]])
            scores = np.concatenate([kept, scores[found]])
            first = np.lexsort((ids, -scores))[: self.k]
            self.ids[query], self.scores[query] = ids[first], scores[first]


def term_counts(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms of all kinds, and the ``terms`` of ``number_of`` in each document with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for pieces in words_of_texts(batch.column("text")):
                found: Counter[int | None] = Counter()
                for words in pieces:
                    found.update(map(number_of.get, words))
                sizes.append(found.total())
                del found[None]
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int], list[Counter[bytes]]]]:
    """Ids and term counts of the queries, in blocks of about ``BLOCK_WORDS`` words."""
    ids, terms, words = [], [], 0
    for row in queries.toLocalIterator():
        counted: Counter[bytes] = Counter()
        for piece in next(words_of_texts(pa.array([row.text], pa.string()))):
            counted.update(piece)
        if words and words + counted.total() > BLOCK_WORDS:
            yield ids, terms
            ids, terms, words = [], [], 0
        ids.append(row.item_id)
        terms.append(counted)
        words += counted.total()
    yield ids, terms


def _ranked_block(docs: DataFrame, ids: list[int], queries: list[Counter[bytes]], k: int, length_pct: int) -> DataFrame:
    """Best matches of one block of queries, at most ``k`` for each query and task."""
    number_of = {term: i for i, term in enumerate(dict.fromkeys(term for terms in queries for term in terms))}
    counted = checkpoint(term_counts(docs, number_of))
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number_of), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    sums = share_sums([Counter({number_of[t]: times for t, times in terms.items()}) for terms in queries], len(number_of))
    levels = max(sums.depth, default=0) + 1
    block = max(16, SUMS_BYTES // (8 * (sums.n_sets + levels)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, none = BestMatches(len(ids), k), np.zeros(0, dtype=np.int64)
        for batch in (part.slice(at, block) for part in batches for at in range(0, part.num_rows, block)):
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            lengths = np.array([100 - length_pct + length_pct * n * n_docs // n_terms for n in batch.column("n").to_pylist()], dtype=np.int64)
            lists = batch.column("terms")
            doc = np.repeat(np.arange(len(doc_ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
            term, times = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            parts = np.zeros((sums.n_sets, len(doc_ids)), dtype=np.int64)
            np.add.at(parts, (sums.sets[term], doc), weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[doc])))
            totals = np.zeros((levels + 1, len(doc_ids)), dtype=np.int64)
            for depth, term_set, repeated, asked in zip(sums.depth, sums.term_set, sums.times, sums.queries):
                np.multiply(parts[term_set], repeated, out=totals[depth + 1])
                totals[depth + 1] += totals[depth]
                for q in asked:
                    best.add(q, doc_ids, totals[depth + 1])
        columns = [np.repeat(np.array(ids, dtype=np.int64), [len(s) for s in best.scores]), np.concatenate([none, *best.ids]), np.concatenate([none, *best.scores])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(score, "item_id long, doc_id long, score long")


def search_ranked(docs: DataFrame, queries: DataFrame, k: int = 10, length_pct: int = 75) -> DataFrame:
    """The ``k`` documents that match each query's words best, by rarity and frequency of the words in whole texts.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``queries`` (ids long); other columns
    don't matter.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores above 0, ties to the
    smaller id.  ``length_pct`` is how much a long text counts against a document.  Repeated words of a query count
    each time.  Rows with a null id take no part; null and empty texts match nothing.  Repeated documents are
    ranked each, and repeated queries are answered once, the least text counting.

    The queries go through the driver in blocks of bounded size, the documents never do.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    found = None
    for ids, terms in _query_blocks(queries):
        part = _ranked_block(docs, ids, terms, k, length_pct)
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), "doc_id"]
    place = F.row_number().over(Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(CANDIDATE_PARTS))).orderBy(*order))
    near = found.withColumn("rank", place).where(F.col("rank") <= k)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
