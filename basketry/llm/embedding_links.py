"""Near-duplicate vectors by sharded small-world graphs.

Vectors of one label are dealt into shards of bounded size, each with a graph of its own.  Every shard is
asked for every vector of the label.  A sample of the questions is answered exactly as well, and beams are
widened until the links and nearest vectors found pass this audit; a beam full of links is widened until some
of it is not.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.small_world import DEGREE, SmallWorldGraph
from basketry.sources.tables import checkpoint

SHARD_ROWS = 4096
ASKED_AT_ONCE = 512
AUDITED = 32
RECALL = 0.99
#: Most vectors link with nothing, so an audit also asks for this many nearest others, which always exist.
NEAREST = 4


def _finds_nearest(graph: SmallWorldGraph, queries: np.ndarray, own: np.ndarray, nodes: np.ndarray, sims: np.ndarray, threshold: float) -> bool:
    """Whether ``nodes`` hold enough of the links and of the NEAREST other vectors of these queries."""
    truth = queries @ graph.vectors.T
    inside = np.flatnonzero(own >= 0)
    truth[inside, own[inside]] = -np.inf
    least = np.minimum(np.partition(truth, -NEAREST, axis=1)[:, -NEAREST], threshold)
    expected = np.maximum((truth >= threshold).sum(axis=1), NEAREST)
    found = ((nodes >= 0) & (nodes != own[:, None]) & (sims >= least[:, None] - 1e-12)).sum(axis=1)
    return np.minimum(found, expected).sum() >= RECALL * expected.sum()


def linked(graph: SmallWorldGraph, queries: np.ndarray, threshold: float, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with similarity of ``threshold`` or more, after recall audits.

    ``own`` is the node of each query that is itself in the graph, and -1 for others.  The search starts with the
    beam that passed the graph's last audit, so only its first questions try narrower ones.
    """
    n, beam, passed = len(graph.vectors), graph.beam, None
    own = np.full(len(queries), -1) if own is None else own
    waiting, pairs = np.arange(len(queries)), []
    while len(waiting):
        if beam * 2 * DEGREE >= n:  # as many comparisons as reading the shard, which misses nothing
            q, v = np.nonzero(queries[waiting] @ graph.vectors.T >= threshold)
            pairs.append((waiting[q], v))
            passed = passed or beam
            break
        nodes, sims = graph.search(queries[waiting], beam)
        links = sims >= threshold
        done = ~links.all(axis=1)
        ready = np.flatnonzero(done)
        audit = ready[np.linspace(0, len(ready) - 1, min(AUDITED, len(ready))).astype(int)]
        asked = waiting[audit]
        if not _finds_nearest(graph, queries[asked], own[asked], nodes[audit], sims[audit], threshold):
            done[:] = False
        elif len(ready):
            passed = passed or beam
        q, place = np.nonzero(links & done[:, None])
        pairs.append((waiting[q], nodes[q, place]))
        waiting, beam = waiting[~done], beam * 2
    graph.beam = passed or graph.beam
    return tuple(np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2


def _star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As many links as nodes that join the same components: each node with the least one it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, x, least[y])
        np.minimum.at(least, y, least[x])
        least = least[least]
        if (before == least).all():
            other = least < np.arange(len(nodes))
            return nodes[other], nodes[least[other]]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label with a cosine of ``threshold`` or more, in double precision.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id`` (the smallest
    id reachable by links) and ``kept`` (whether that is its own).  Vectors that are null, empty, zero or hold
    null or non-finite values, rows with a null label or id, and vectors of different lengths link with nothing.
    Rows of one id count as one vector: the smallest that can link.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).cast("string").alias("label"))
    good = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("v", lambda x: x != 0)
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL").where(good).groupBy("id").agg(F.min(F.struct("v", "label")).alias("r"))
    usable = usable.select("id", "r.v", F.concat_ws(":", F.size("r.v"), "r.label").alias("label"))
    sizes = usable.groupBy("label").agg((F.floor(F.count("*") / SHARD_ROWS) + 1).alias("shards"))
    dealt = usable.join(sizes, "label").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        v = np.array(table["v"].to_pylist(), dtype=np.float64)
        v /= np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        graph = pickle.dumps(SmallWorldGraph(v).parts())
        first = table.slice(0, 1)
        return pa.table({"label": first["label"], "shards": first["shards"], "shard": first["shard"],
                         "ids": pa.array([table["id"].to_numpy().astype(np.int64).tobytes()], pa.binary()), "v": pa.array([v.tobytes()], pa.binary()), "graph": pa.array([graph], pa.binary())})

    packs = checkpoint(dealt.groupBy("label", "shard").applyInArrow(pack, "label string, shards long, shard long, ids binary, v binary, graph binary"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), row["questions"]
                graph = SmallWorldGraph(np.frombuffer(row["v"], np.float64).reshape(len(ids), -1), pickle.loads(row["graph"]))
                for q in asked:
                    names = np.frombuffer(q["ids"], np.int64)
                    queries = np.frombuffer(q["v"], np.float64).reshape(len(names), -1)
                    for at in range(0, len(names), ASKED_AT_ONCE):
                        own = names[at : at + ASKED_AT_ONCE]
                        place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                        query, node = linked(graph, queries[at : at + ASKED_AT_ONCE], threshold, np.where(ids[place] == own, place, -1))
                        other = own[query] != ids[node]
                        query, node = query[other], node[other]
                        count = np.bincount(query, minlength=len(own))
                        a, b = _star_links(own[query], ids[node])
                        n = np.concatenate([count[count > 0], np.zeros(len(a), np.int64)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate([own[count > 0], a])), pa.array(np.concatenate([own[count > 0], b])), pa.array(n)], names=["a", "b", "n"]
                        )

    questions = packs.select("label", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.array(F.struct("ids", "v")).alias("questions"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = questions.join(packs.select("label", "shard", "ids", "v", "graph"), ["label", "shard"]).repartition(tasks)
    found = checkpoint(asked.select("ids", "v", "graph", "questions").mapInArrow(ask, "a long, b long, n long"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(found.where("n = 0").select("a", "b")).withColumnRenamed("node", "id")
    result = rows.select("id").join(counts, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
