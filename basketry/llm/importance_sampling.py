"""Resampling of a corpus towards the word statistics of a target collection.

Every run of one to ``max_words`` words is a feature, hashed into buckets.  A bucket's gain is the log ratio of its
smoothed shares in the target and in the corpus; a document's weight is the mean gain of its features.  Seeded
Gumbel noise added to the weights makes the highest scores a sample without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.folded_words import words_of_texts
from basketry.operators.ranking import rank_rows
from basketry.sources.tables import checkpoint


def feature_hashes(pieces: Iterable[list[bytes]], max_words: int) -> Iterator[list[int]]:
    """CRC-32 of every run of 1 to ``max_words`` words joined by a space, also of runs across pieces.

    A run's checksum goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for piece in pieces:
        words = before + piece
        hashes = list(map(crc32, words))
        yield hashes[len(before) :]
        for longer in range(1, max_words):
            hashes = list(map(crc32, words[longer:], map(crc32, repeat(b" "), hashes)))
            yield hashes[max(0, len(before) - longer) :]
        before = words[len(words) - min(len(words), max_words - 1) :]


def bucket_counts(texts: DataFrame, buckets: int, max_words: int) -> dict[int, int]:
    """Features of all texts (column ``text``) in each bucket; at most ``buckets`` numbers reach the driver."""
    bucket_of = buckets.__rmod__

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for pieces in words_of_texts(batch.column("text")):
                for hashes in feature_hashes(pieces, max_words):
                    counts.update(map(bucket_of, hashes))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [
        math.floor(1000 * math.log(float(target.get(b, 0) + 1) * all_corpus / (float(corpus.get(b, 0) + 1) * all_target)))
        for b in range(buckets)
    ]


def rank_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_words: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Rank the documents that a sample of ``percent`` of ``docs`` towards ``target`` draws.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other columns don't matter.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the highest score,
    ties to the smaller id; null if not drawn).  Documents with fewer than ``min_words`` words, and so null and empty
    texts, are never drawn, nor counted for the percentage.  Repeated rows are ranked as rows of their own; a null id
    counts as an empty one.  An empty target leaves all weights to the corpus's own counts.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs, buckets, max_words), bucket_counts(target, buckets, max_words), buckets)
    bucket_of = buckets.__rmod__

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for pieces in words_of_texts(batch.column("text")):
                n_words = n = total = 0
                for i, hashes in enumerate(feature_hashes(pieces, max_words)):
                    n_words += 0 if i % max_words else len(hashes)
                    n += len(hashes)
                    total += sum(map(gains.__getitem__, map(bucket_of, hashes)))
                words.append(n_words)
                features.append(n)
                weights.append(total // n if n else 0)
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, features, weights))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")
    uniform = (F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    short = F.col("n_words") < min_words
    scored = checkpoint(scored.withColumns({"__short": short, "__falling": -F.col("score")}))
    drawn = scored.where(~F.col("__short")).count() * percent // 100
    placed = rank_rows(scored, ["__short", "__falling", "doc_id"], "__at")
    rank = F.when(F.col("__at") <= drawn, F.col("__at"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def draw_towards(docs: DataFrame, target: DataFrame, percent: int = 25, **options) -> DataFrame:
    """The documents of such a sample with all their columns; ids should be unique, null ids are left out."""
    drawn = rank_by_importance(docs, target, percent, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")
