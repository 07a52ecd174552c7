"""Mixing sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form one pattern.  A minimum-cost flow routes the words of the patterns to
the sources' targets, where each further copy of a pattern costs more than the one before; the words that leave a
pattern are then taken from its documents in a seeded order.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import rank_rows
from basketry.sources.tables import checkpoint


def word_count(text: Column) -> Column:
    """Number of runs of characters outside ``[\\x20\\x09-\\x0D]``; null has none."""
    marks = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, copies: int) -> list[float]:
    """Shares of ``total`` by weight; none exceeds ``copies`` times its size, the excess goes to the others by weight."""
    targets: dict[int, float] = {}
    while len(targets) < len(sizes):
        left = [i for i in range(len(sizes)) if i not in targets]
        unit = (total - sum(targets.values())) / sum(weights[i] for i in left)
        full = {i: float(copies * sizes[i]) for i in left if unit * weights[i] > copies * sizes[i]}
        targets.update(full or {i: unit * weights[i] for i in left})
    return [targets[i] for i in range(len(sizes))]


class FlowNetwork:
    """Integer flows of least cost.  Arc 2i is the i-th one added, arc 2i + 1 its way back."""

    def __init__(self, nodes: int):
        self.arcs: list[list[int]] = [[] for _ in range(nodes)]
        self.ends: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, start: int, end: int, room: int, cost: int = 0) -> int:
        for at, to, free, price in ((start, end, room, cost), (end, start, 0, -cost)):
            self.arcs[at].append(len(self.ends))
            self.ends.append(to)
            self.room.append(free)
            self.cost.append(price)
        return len(self.ends) - 2

    def _least_costs(self, start: int) -> list[float]:
        costs = [float("inf")] * len(self.arcs)
        costs[start], waiting = 0, deque([start])
        while waiting:
            node = waiting.popleft()
            for arc in self.arcs[node]:
                if self.room[arc] and costs[node] + self.cost[arc] < costs[self.ends[arc]]:
                    costs[self.ends[arc]] = costs[node] + self.cost[arc]
                    waiting.append(self.ends[arc])
        return costs

    def fill(self, start: int, end: int) -> None:
        """Send as much as possible from ``start`` to ``end``, along all the cheapest ways before any dearer one."""
        while True:
            costs = self._least_costs(start)
            if costs[end] == float("inf"):
                return
            while self._fill_level(start, end, costs):
                pass

    def _fill_level(self, start: int, end: int, costs: list[float]) -> bool:
        """Send along cheapest ways of the fewest arcs until each of them is full; whether there was any."""
        def cheapest(arc: int, node: int) -> bool:
            return self.room[arc] > 0 and costs[node] + self.cost[arc] == costs[self.ends[arc]]

        steps, waiting = {start: 0}, deque([start])
        while waiting:
            node = waiting.popleft()
            for arc in self.arcs[node]:
                if self.ends[arc] not in steps and cheapest(arc, node):
                    steps[self.ends[arc]] = steps[node] + 1
                    waiting.append(self.ends[arc])
        if end not in steps:
            return False
        untried = {node: iter(self.arcs[node]) for node in steps}
        arc_of: dict[int, int | None] = {node: next(untried[node], None) for node in steps}
        way: list[int] = []
        node = start
        while True:
            if node == end:
                sent = min(self.room[arc] for arc in way)
                for arc in way:
                    self.room[arc] -= sent
                    self.room[arc ^ 1] += sent
                way, node = [], start
                continue
            arc = arc_of[node]
            if arc is None:
                if not way:
                    return True
                node = self.ends[way.pop() ^ 1]
                arc_of[node] = next(untried[node], None)
            elif steps.get(self.ends[arc]) == steps[node] + 1 and cheapest(arc, node):
                way.append(arc)
                node = self.ends[arc]
            else:
                arc_of[node] = next(untried[node], None)


def words_to_take(sizes: Sequence[int], members: Sequence[Sequence[int]], targets: Sequence[int], copies: int) -> list[int]:
    """Words to take of each pattern (its size, the numbers of its sources) so that all targets are met if they can be.

    The first copy of a pattern's words costs nothing, each further one more than the one before.
    """
    net = FlowNetwork(2 + len(sizes) + len(targets))
    taken = []
    for i, (size, sources) in enumerate(zip(sizes, members)):
        taken.append([net.add(0, 2 + i, size, copy) for copy in range(copies)])
        for s in sources:
            net.add(2 + i, 2 + len(sizes) + s, copies * size)
    for s, target in enumerate(targets):
        net.add(2 + len(sizes) + s, 1, target)
    net.fill(0, 1)
    return [sum(net.room[arc + 1] for arc in arcs) for arcs in taken]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, copies: int = 2, seed: int = 0) -> DataFrame:
    """Words to take of every document so that the mixture has ``share`` times the corpus's words in stated proportions.

    Reads ``doc_id``, ``text`` and ``sources`` (array of string; a null element is a source, a null or empty array
    means none); other columns don't matter.  Sources get ``weights`` in turn, by code point, null last.  No source's
    target exceeds ``copies`` times its size, nor does any document's share.  Returns one row for each row of ``docs``:
    ``doc_id``, ``size`` in words, ``sources`` (array of structs ``source``, ``size``, ``target``) and ``taken`` in
    words.  ``taken`` is a multiple of the size except for one document of each pattern, which is cut to meet the
    target.  Null and empty texts have size 0.  Repeated rows count each.  Results depend on the seed and the rows only.

    One row for each distinct set of sources reaches the driver.
    """
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))))
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), pattern.alias("pattern"), F.xxhash64("doc_id", F.lit(seed)).alias("__order"))
    sized = checkpoint(sized)
    patterns = [(r.pattern, r.size, json.loads(r.pattern)) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()]
    names = sorted({s for *_, sources in patterns for s in sources}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for _, size, sources in patterns:
        for s in sources:
            sizes[number[s]] += size
    targets = shared_targets(sizes, [w for w, _ in zip(cycle(weights), names)], share * sum(size for _, size, _ in patterns), copies)
    take = words_to_take([size for _, size, _ in patterns], [[number[s] for s in sources] for *_, sources in patterns], [round(t) for t in targets], copies)
    plan, start = [], 0
    for (key, size, sources), words in zip(patterns, take):
        whole, rest = divmod(words, size) if size else (0, 0)
        plan.append((key, start, whole, rest, [(s, sizes[number[s]], targets[number[s]]) for s in sources]))
        start += size
    schema = "pattern string, start long, whole long, rest long, sources array<struct<source string, size long, target double>>"
    placed = rank_rows(sized, ["pattern", "__order", "doc_id", "size"], "__at", weight="size")
    planned = placed.join(F.broadcast(docs.sparkSession.createDataFrame(plan, schema)), "pattern")
    before = F.col("__at") - 1 - F.col("start")
    part = F.least("size", F.greatest(F.col("rest") - before, F.lit(0)))
    return planned.select("doc_id", "size", "sources", (F.col("whole") * F.col("size") + part).alias("taken"))
