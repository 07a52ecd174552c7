"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys are computed for each document, and every half of the first is
paired with every half of the second: s + s halves give s * s table keys, so the number of minhashes
is about the square root of what separate keys would need.  Each document is first compared with the
pivot that it meets in most tables; others of a table are compared only if they are still in different
components.  All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.wordscan import inside, mix64, ngram_hashes, one_array, scan_words, text_slices
from basketry.llm.worker_memory import releasing
from basketry.sources.tables import checkpoint

HALVES = 8
HASHES_A_HALF = 2
TABLES = HALVES * HALVES

#: Four bits of each of 256 minhashes tell most pairs apart without reading their texts.
SKETCH_HASHES = 256
SKETCH_BITS = 4
SKETCH_WORDS = SKETCH_BITS * SKETCH_HASHES // 64

#: Documents around one pivot are compared in blocks of about this many, so a text moves once for a block of partners.
BLOCK_DOCS = 64


def most_different(threshold_pct: int) -> int:
    """The number of sketch values in which a pair at the threshold differs more often once in 2000 times."""
    differs = (1 - threshold_pct / 100) * 15 / 16
    return math.ceil(SKETCH_HASHES * differs + 3.3 * math.sqrt(SKETCH_HASHES * differs * (1 - differs)))


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of each text's shingles, end to end, and their number for each text.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    words = scan_words(texts, fold_case=True)
    grams = ngram_hashes(words.hashes, words_each)
    grams = grams[inside(words, words_each)]
    counts = np.maximum(words.counts - words_each + 1, 0)
    at = np.append(0, np.cumsum(counts))
    sets = []
    for i, n in enumerate(words.counts.tolist()):
        if n >= words_each:
            sets.append(np.unique(grams[at[i] : at[i + 1]]))
        else:
            sets.append(ngram_hashes(words.hashes[words.first[i] : words.first[i + 1]], n) if n else grams[:0])
    return np.concatenate([grams[:0], *sets]), np.array([len(s) for s in sets], dtype=np.int64)


def _signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each non-empty set: two values that stand for the whole set, then the half keys."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    columns = [np.add.reduceat(mix64(shingles + np.uint64(k)), starts) for k in (1, 2)]
    seeds = mix64(np.arange(1, 4 * HALVES * HASHES_A_HALF + 1, dtype=np.uint64)).reshape(-1, 2)
    for half in range(2 * HALVES):
        value = np.zeros(len(starts), dtype=np.uint64)
        for mask, factor in seeds[half * HASHES_A_HALF : (half + 1) * HASHES_A_HALF]:
            hashed = shingles ^ mask
            hashed *= factor | np.uint64(1)
            value = mix64(value + np.minimum.reduceat(hashed, starts))
        columns.append(value)
    return np.stack(columns, axis=1).astype(np.int64)


def _sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each non-empty set, the lowest bit of all minhashes, then the next one, packed in 64-bit words."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    words = np.zeros((len(starts), SKETCH_WORDS), dtype=np.uint64)
    seeds = mix64(np.arange(10_001, 10_001 + 2 * SKETCH_HASHES, dtype=np.uint64)).reshape(-1, 2)
    for i, (mask, factor) in enumerate(seeds):
        hashed = shingles ^ mask
        hashed *= factor | np.uint64(1)
        value = mix64(np.minimum.reduceat(hashed, starts))
        for bit in range(SKETCH_BITS):
            words[:, (bit * SKETCH_HASHES + i) // 64] |= (value >> np.uint64(bit) & np.uint64(1)) << np.uint64(i % 64)
    return words.view(np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold_pct: int = 75, shingle_words: int = 5) -> DataFrame:
    """Components of documents whose sets of word shingles overlap by ``threshold_pct`` percent or more.

    Words are compared with A-Z lower-cased.  Returns, for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is the row's own).
    Texts without words link with nothing.  Rows with a null id take no part: their component is null and
    they are kept.  Rows of one id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(one_array(batch.column(1))):
                shingles, sizes = shingle_sets(texts, shingle_words)
                signed = np.zeros((len(texts), 2 + 2 * HALVES), dtype=np.int64)
                if len(shingles):
                    signed[sizes > 0] = _signatures(shingles, sizes)
                sketch = np.zeros((len(texts), SKETCH_WORDS), dtype=np.int64)
                if len(shingles):
                    sketch[sizes > 0] = _sketches(shingles, sizes)
                ends = np.arange(len(texts) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(sizes), pa.array(signed[:, 0]), pa.array(signed[:, 1]),
                     pa.ListArray.from_arrays(ends * 2 * HALVES, signed[:, 2:].reshape(-1)),
                     pa.ListArray.from_arrays(ends * SKETCH_WORDS, sketch.reshape(-1))],
                    names=["id", "n", "set1", "set2", "halves", "sketch"],
                )

    signed = checkpoint(rows.mapInArrow(releasing(sign), "id long, n long, set1 long, set2 long, halves array<long>, sketch array<long>"))
    same = ["n", "set1", "set2"]
    sets = signed.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min(F.struct("id", "halves", "sketch")).alias("least"))
    sets = checkpoint(sets.select(*same, "least.id", "least.halves", "least.sketch"))
    # The lowest bits of a key are the number of its table.
    keys = sets.select("id", F.explode(F.expr(
        f"flatten(transform(sequence(0, {HALVES - 1}), i -> transform(sequence(0, {HALVES - 1}), j -> "
        f"xxhash64(i, j, halves[i], halves[{HALVES} + j]) & -{TABLES} | (i * {HALVES} + j))))"
    )).alias("key")).repartition("key")
    # Counting ids, not rows, lets both sides of the join read the same exchange.
    crowds = keys.groupBy("key").agg(F.count("id").alias("crowd")).where("crowd > 1")
    shared = checkpoint(keys.join(crowds, "key"))
    # The original of many copies meets more of them than any copy does, so it becomes the pivot.
    central = shared.groupBy("id").agg(F.sum("crowd").alias("met"))
    ranked = shared.join(central, "id").groupBy("key").agg(F.max(F.struct("met", F.bitwise_not("id").alias("falling"))).alias("top"))
    pivots = ranked.select("key", F.bitwise_not("top.falling").alias("pivot"))
    met = shared.join(pivots, "key").where("id <> pivot").groupBy("id", "pivot").agg(F.count("*").alias("tables"), F.max("crowd").alias("crowd"))
    tried = met.groupBy(F.col("id").alias("b")).agg(F.max_by(F.struct("pivot", "crowd"), F.struct("tables", F.bitwise_not("pivot"))).alias("top"))
    # The number of blocks is a power of two, so that documents around one pivot mostly agree on it.
    tried = tried.selectExpr("top.pivot AS a", "b", f"CAST(pow(2, ceil(log2(1 + top.crowd div {BLOCK_DOCS}))) AS long) AS parts")
    tried = checkpoint(tried.selectExpr("a", "b", "xxhash64(a, parts, pmod(xxhash64(b), parts)) AS block"))
    links = _confirmed(tried, rows, threshold_pct, shingle_words)
    components = connected_components(links)

    size_fits = f"100 * least(na, nb) >= {threshold_pct} * greatest(na, nb)"
    member = shared.select("key", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
    member = member.select("key", "id", F.coalesce("component", "id").alias("c"))
    split = member.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi").select("key")
    half = [F.coalesce(F.col("halves")[i], F.lit(0)).alias(f"half{i}_") for i in range(2 * HALVES)]
    word = [F.coalesce(F.col("sketch")[i], F.lit(0)).alias(f"word{i}_") for i in range(SKETCH_WORDS)]
    blocks = tried.select(F.col("b").alias("id"), "block")
    sketched = sets.join(blocks, "id", "left").select("id", "n", F.coalesce("block", F.xxhash64("id", F.lit(0))).alias("block"), *half, *word)
    member = checkpoint(member.join(split, "key").join(sketched, "id"))
    # Both sides have the same columns, so they read one exchange.
    left, right = (member.select(*[F.col(c).alias(c + s) for c in member.columns]) for s in "ab")
    # A pair meets in the tables of all halves that it shares; it is compared in the first of them only.
    first = [f"(half{i}_a <> half{i}_b OR pmod(keya, {TABLES}) div {HALVES} <= {i})" for i in range(HALVES)]
    first += [f"(half{HALVES + j}_a <> half{HALVES + j}_b OR pmod(keya, {HALVES}) <= {j})" for j in range(HALVES)]
    words_a_bit = SKETCH_HASHES // 64
    xor = [" | ".join(f"(word{i}_a ^ word{i}_b)" for i in range(w, SKETCH_WORDS, words_a_bit)) for w in range(words_a_bit)]
    different = " + ".join(f"bit_count({x})" for x in xor)
    alike = " AND ".join(["keya = keyb", "ida < idb", "ca <> cb", size_fits, *first, f"{different} <= {most_different(threshold_pct)}"])
    rest = left.join(right, F.expr(alike))
    rest = rest.selectExpr("ida AS a", "idb AS b", "xxhash64(least(blocka, blockb), greatest(blocka, blockb)) AS block").distinct()
    rest = checkpoint(rest.join(tried, ["a", "b"], "left_anti"))
    more = checkpoint(_confirmed(rest, rows, threshold_pct, shingle_words))
    if not more.isEmpty():
        components = connected_components(components.selectExpr("node AS a", "component AS b").unionByName(more))

    named = sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = signed.select("id", *same).join(named, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _overlap(x: np.ndarray, y: np.ndarray, threshold_pct: int) -> bool:
    both = np.concatenate((x, y))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= threshold_pct * (len(both) - common)


def _confirmed(pairs: DataFrame, rows: DataFrame, threshold_pct: int, shingle_words: int) -> DataFrame:
    """Those of the candidate pairs (a, b, block) whose full shingle sets overlap enough.

    A block's texts are sorted before its pairs, so a task holds the shingle sets of one block at a time.
    """
    sides = pairs.selectExpr("a AS id", "block").unionByName(pairs.selectExpr("b AS id", "block")).distinct()
    texts = rows.join(sides, "id").selectExpr("block", "id AS a", "CAST(null AS long) AS b", "text")
    blocks = texts.unionByName(pairs.selectExpr("block", "a", "b", "CAST(null AS string) AS text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets = None, defaultdict(list)
        for batch in batches:
            links = []
            for row, texts in text_slices(one_array(batch.column(3))):
                shingles, sizes = shingle_sets(texts, shingle_words)
                ends = np.cumsum(sizes)
                columns = (batch.column(c).slice(row, len(texts)).to_pylist() for c in range(3))
                for at, a, b, size, end in zip(*columns, sizes, ends):
                    if at != block:
                        block, sets = at, defaultdict(list)
                    if b is None:
                        sets[a].append(shingles[end - size : end].copy())
                    elif any(_overlap(x, y, threshold_pct) for x in sets[a] for y in sets[b]):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in links], pa.int64()) for side in (0, 1)], names=["a", "b"])

    return blocks.repartition("block").sortWithinPartitions("block", F.col("b").asc_nulls_first()).mapInArrow(releasing(confirm), "a long, b long")
