"""Byte-level BPE encoding and decoding by recursive SQL.

Each task keeps a private in-memory DuckDB.  The words it has not met yet become token-position rows,
one for each byte; a recursive query joins neighbouring tokens with the merge table and contracts every
word's leftmost pair of minimum rank until no pair is left.  All ids of the texts are looked up in the
vocabulary again to decode them.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.wordmemo import Memo, WordMemo
from basketry.llm.wordscan import one_array, text_slices

#: Word split of the public 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words up to this many bytes are merged by SQL.  A round contracts one pair of a word, so longer ones,
#: whose rounds would cost the square of their length, are merged one by one with a heap.
MAX_SQL_BYTES = 100
WORDS_A_QUERY = 40_000

#: Chunks and words that a task remembers, twice as many at most.  The same words come with ever new punctuation.
CHUNKS_KEPT = 100_000
WORDS_KEPT = 150_000

#: A state row is a token with its successor and ``pair``: the merged token of the two, then the position,
#: so that the least pair of a word is the leftmost of minimum rank.  ``spot`` is where that pair starts and
#: ``gone`` the row that it swallows.  Words without a pair come out once more, closed.
ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT word, pos, tok, next_pos, next_tok, (m.merged::BIGINT << 8) + pos AS pair, true AS open
    FROM bytes_of_words LEFT JOIN merges m ON m.left_tok = tok AND m.right_tok = next_tok
    UNION ALL
    SELECT c.word, c.pos, c.tok, c.next_pos, c.next_tok, (m.merged::BIGINT << 8) + c.pos, c.open
    FROM (
        SELECT s.word, s.pos,
               CASE WHEN s.pos = b.spot THEN b.merged ELSE s.tok END AS tok,
               CASE WHEN s.pos = b.spot THEN b.after_pos ELSE s.next_pos END AS next_pos,
               CASE WHEN s.pos = b.spot THEN b.after_tok WHEN s.next_pos = b.spot THEN b.merged ELSE s.next_tok END AS next_tok,
               b.merged IS NOT NULL AS open
        FROM state s
        JOIN (
            SELECT f.word, (f.best & 255)::INTEGER AS spot, (f.best >> 8)::INTEGER AS merged, f.gone,
                   g.next_pos AS after_pos, g.next_tok AS after_tok
            FROM (SELECT word, min(pair) AS best, arg_min(next_pos, pair) AS gone FROM state WHERE open GROUP BY word) f
            LEFT JOIN state g ON g.word = f.word AND g.pos = f.gone
        ) b ON b.word = s.word
        WHERE s.pos IS DISTINCT FROM b.gone
    ) c
    LEFT JOIN merges m ON m.left_tok = c.tok AND m.right_tok = c.next_tok
)
SELECT word, tok
FROM state
WHERE NOT open
ORDER BY (word::BIGINT << 8) + pos
"""


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.strip().splitlines())}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: contract the leftmost pair of least rank, with a heap of pairs."""
    import heapq

    ends = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word):
            end = ends[ends[i]]
            rank = ranks.get(word[i:end])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end))

    for i in range(len(word) - 1):
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if middle == 0 or middle >= len(word) or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, 0
        if end < len(word):
            before[end] = i
        offer(i)
        offer(before[i])
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i : ends[i]]])
        i = ends[i]
    return out


@functools.lru_cache(maxsize=2)
def _bpe_coder(rank_lines: str, pattern: str) -> tuple[WordMemo, pa.BinaryArray]:
    """Chunk encoder, whose values are the ids as unsigned 32-bit integers, and the bytes of every id."""
    import duckdb

    ranks = parse_ranks(rank_lines)
    split = regex.compile(pattern)
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    merges = np.array(
        [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks],
        dtype=np.int32,
    ).reshape(-1, 3)
    db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
    db.register("given", pa.table({"left_tok": merges[:, 0], "right_tok": merges[:, 1], "merged": merges[:, 2]}))
    db.execute("CREATE TABLE merges AS SELECT * FROM given")
    db.unregister("given")

    def by_query(words: list[bytes]) -> Iterator[bytes]:
        lengths = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        pos = (np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        last = np.append(pos[1:] == 0, True)
        db.register("bytes_of_words", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": pos,
            "tok": byte_ids[data],
            "next_pos": pa.array(pos + 1, pa.int32(), mask=last),
            "next_tok": pa.array(np.append(byte_ids[data[1:]], 0), pa.int32(), mask=last),
        }))
        result = db.sql(ENCODE_SQL).to_arrow_table()
        db.unregister("bytes_of_words")
        ids = result["tok"].to_numpy().astype("<u4").tobytes()
        edges = (4 * np.flatnonzero(np.diff(result["word"].to_numpy(), prepend=-1, append=-1))).tolist()
        return map(ids.__getitem__, map(slice, edges, edges[1:]))

    def encode_words(words: list[bytes]) -> Iterator[bytes]:
        short = [w for w in words if len(w) <= MAX_SQL_BYTES]
        merged = (ids for i in range(0, len(short), WORDS_A_QUERY) for ids in by_query(short[i : i + WORDS_A_QUERY]))
        for w in words:
            yield next(merged) if len(w) <= MAX_SQL_BYTES else np.array(merge_long_word(w, ranks), dtype="<u4").tobytes()

    memo = Memo(lambda words: encode_words([w.encode() for w in words]), WORDS_KEPT)

    def encode(chunks: list[str]) -> list[bytes]:
        cut = [split.findall(chunk) for chunk in chunks]
        ids = memo.values(set().union(*cut))
        return [ids[c[0]] if len(c) == 1 else b"".join([ids[w] for w in c]) for c in cut]

    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return WordMemo(encode, CHUNKS_KEPT), pa.array(tokens, pa.binary())


def joined_runs(values: pa.BinaryArray, edges: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``values`` between each two ``edges`` as one value."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[edges] if len(values) else np.zeros(len(edges), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(ends), data])


def encode_and_decode(
    docs: DataFrame, rank_lines: str, text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode whole texts by BPE ranks and decode the ids again.

    ``rank_lines`` is the content of a ``.tiktoken`` file.  Returns the columns of ``docs`` without the text,
    plus ``ids`` (array of int) and ``decoded`` (binary), which replace columns of these names.  A null or
    empty text has no ids.  Special tokens' strings are ordinary text.
    """
    own = [c for c in docs.columns if c != text_col and c.lower() not in ("ids", "decoded")]
    columns = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0), *[F.col(f"`{c}`") for c in own]).alias("rest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, tokens = _bpe_coder(rank_lines, pattern)
        for batch in batches:
            for row, texts in text_slices(one_array(batch.column(0)), 8 << 20):
                values = [b"".join(doc) for doc in memo.lookup(texts.to_pylist())]
                sizes = np.cumsum([0, *(len(ids) // 4 for ids in values)]).astype(np.int32)
                flat = np.frombuffer(b"".join(values), dtype="<i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(sizes, flat), joined_runs(tokens.take(pa.array(flat)), sizes), batch.column(1).slice(row, len(texts))],
                    names=["ids", "decoded", "rest"],
                )

    kind = columns.schema["rest"].dataType.simpleString()
    coded = columns.mapInArrow(run, f"ids array<int>, decoded binary, rest {kind}")
    return coded.select(*[F.col(f"rest.`{c}`").alias(c) for c in own], "ids", "decoded")
