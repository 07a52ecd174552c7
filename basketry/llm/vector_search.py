"""Exact top-k search by inner product, one term at a time.

Vectors are rows of integer weights; a dimension is a term with postings (vector, weight).  For a pack of
queries and a pack of candidates, every query term adds its weighted postings to dense score arrays, terms with long
postings many at once; the best of each pack are selected by partition and merged over all packs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_PACK = 512
CANDIDATE_PACK = 8192
TERMS_AT_ONCE = 256


def _packs(vectors: DataFrame, rows_each: int) -> tuple[DataFrame, int]:
    """Vectors as rows (pack, ids, vector_no, term, weight) of packed arrays, in order of their ids."""
    n = 1 + vectors.count() // rows_each

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        lists = table["weights"].combine_chunks()
        sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        term = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        used = flat != 0
        columns = [table["id"].to_numpy().astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)[used].astype(np.int32), term[used].astype(np.int32), flat[used]]
        return pa.table([pa.array([table["pack"][0].as_py()], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                        names=["pack", "ids", "vector_no", "term", "weight"])

    dealt = vectors.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return dealt.groupBy("pack").applyInArrow(pack, "pack int, ids binary, vector_no binary, term binary, weight binary"), n


def _postings(vector_no: np.ndarray, term: np.ndarray, weight: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(term, kind="stable")
    names, starts = np.unique(term[order], return_index=True)
    return dict(zip(names.tolist(), zip(np.split(vector_no[order], starts[1:]), np.split(weight[order], starts[1:]))))


def _scores(queries: dict, n_queries: int, vectors: dict, n_vectors: int) -> np.ndarray:
    """Inner products of all queries with all vectors from the postings of both."""
    scores = np.zeros((n_queries, n_vectors), dtype=np.int64)
    frequent = []
    for term in queries.keys() & vectors.keys():
        (query, query_weight), (found, weight) = queries[term], vectors[term]
        if 16 * len(query) * len(found) > scores.size:
            frequent.append(term)
        else:
            for q, w in zip(query, query_weight):
                scores[q, found] += w * weight
    for at in range(0, len(frequent), TERMS_AT_ONCE):
        terms = frequent[at : at + TERMS_AT_ONCE]
        largest = len(terms)
        for postings in (queries, vectors):
            largest *= max(max(int(postings[t][1].max()), -int(postings[t][1].min())) for t in terms)
        # Floats add up whole numbers exactly, and much faster, as long as no sum exceeds their precision.
        kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
        sides = []
        for postings, n in ((queries, n_queries), (vectors, n_vectors)):
            sides.append(np.zeros((len(terms), n), dtype=kind))
            for i, term in enumerate(terms):
                held, weight = postings[term]
                sides[-1][i, held] = weight
        scores += (sides[0].T @ sides[1]).astype(np.int64)
    return scores


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id.

    Both inputs have ``id`` (long) and ``weights`` (array of long without nulls; lengths may differ, missing
    terms count as 0).  A query's own id is no match.  Rows with a null id or null weights take no part; of
    several rows with one id, the smallest weights count.  Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.where("id IS NOT NULL AND weights IS NOT NULL").groupBy("id").agg(F.min("weights").alias("weights"))

    candidates, n = _packs(clean(vectors), CANDIDATE_PACK)
    asked, _ = _packs(clean(queries), QUERY_PACK)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (q_ids, *q_terms), (ids, *terms) = (
                    [np.frombuffer(row[side + c], t) for c, t in (("ids", np.int64), ("vector_no", np.int32), ("term", np.int32), ("weight", np.int64))]
                    for side in ("q_", "")
                )
                scores = _scores(_postings(*q_terms), len(q_ids), _postings(*terms), len(ids))
                out = []
                for q, own in zip(q_ids.tolist(), scores):
                    others = np.flatnonzero(ids != q)
                    own = own[others]
                    if len(own) > k:
                        chosen = np.flatnonzero(own >= np.partition(own, len(own) - k)[len(own) - k])
                        own, others = own[chosen], others[chosen]
                    first = np.argsort(-own, kind="stable")[:k]
                    out.append((np.full(len(first), q), ids[others[first]], own[first]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "id", "score"])

    columns = ["ids", "vector_no", "term", "weight"]
    tasks = asked.select(*[F.col(c).alias("q_" + c) for c in columns], F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("pack"))
    found = tasks.join(candidates, "pack").select(*["q_" + c for c in columns], *columns).mapInArrow(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
