"""Packing of tokenized documents into training sequences with a controlled source mixture.

Every source is a queue of tokens.  Deficit round-robin fills each sequence: a source earns its share
of the sequence, spends what it has earned, and carries the rest into the next one.  Blocks of
documents report only how many tokens each source has in them; from running totals, every packing
group takes an equal stretch of each source, so shares hold across groups however the documents were
dealt, and no task follows a whole source.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm import blocks as B
from basketry.llm.bpe import SPLIT_PATTERN
from basketry.llm.wordmemo import UNSAFE_CUT
from basketry.llm.wordscan import one_array, text_slices
from basketry.llm.worker_memory import releasing

#: Distinct words are encoded in runs of this many.
WORDS_AT_ONCE = 10_000

#: Texts over twice this many characters are encoded in parts of about this size.
PART_CHARS = 4 << 20
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Ids of the tokens' bytes, if the model merges the pair with the smallest merged id first, as ``tiktoken`` does.

    None for a model that does anything else to a text than split it by the common pattern and merge bytes.
    """
    content = json.loads(tokenizer_json)
    model, splitter = content["model"], content.get("pre_tokenizer") or {}
    merged = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model.get("merges", [])]
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not merged or merged != sorted(merged) or not plain or content.get("normalizer") or any(model.get(o) for o in options):
        return None
    # Bytes that print stand for themselves; the others, in order, for the characters from 256 on.
    printed = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
    added = {t["content"] for t in content.get("added_tokens") or []}
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class ChunkTokenizer:
    """Encodes texts chunk by chunk, cut at spaces, each distinct chunk of a slice of texts once.

    Byte-level BPE never merges across a space that starts a new word, so a text's tokens are those of its chunks in
    order.  Chunks are numbered by Arrow and their tokens gathered by numpy; nothing is kept between slices.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer_json)
        self.model.encode_special_tokens = True
        vocabulary = self.model.get_vocab()
        self.kind = np.dtype(id_type(tokenizer_json))
        ranks = merge_ranks(tokenizer_json)
        self.fast = ranks and tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one letter stands for a byte

    def each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts end to end, each encoded for itself, and their number for each."""
        ids = [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), self.kind), np.fromiter(map(len, ids), np.int32, len(ids))

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``each`` for words with a space before them: encoded as one text, cut apart by the lengths of the tokens.

        Nearly all work is done here, so ``tiktoken``, which is several times faster, stands in where it gives the same.
        """
        tokens, counts = [np.zeros(0, self.kind)], [np.zeros(0, np.int32)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            run = words.slice(at, WORDS_AT_ONCE)
            text = " " + " ".join(run.to_pylist())
            ids = np.array(self.fast.encode_ordinary(text), self.kind) if self.fast else self.each([text])[0]
            ends = np.cumsum(pc.binary_length(run).to_numpy() + 1)
            cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
            tokens.append(ids)
            counts.append(np.diff(cuts, prepend=0).astype(np.int32))
        return np.concatenate(tokens), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts end to end, and their number for each text."""
        lists = pc.split_pattern(texts, " ")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        numbered = lists.flatten().dictionary_encode()
        chunk, names = numbered.indices.to_numpy().copy(), numbered.dictionary
        initial = pc.utf8_slice_codeunits(names, 0, 1)
        blank = pc.or_(pc.utf8_is_space(initial), pc.less_equal(initial, " "))  # empty, white space or a control character first
        odd = blank.to_numpy(zero_copy_only=False)
        # Only where a space stands inside white space do a chunk's tokens depend on its neighbours.
        suspect = np.unique(np.searchsorted(starts, np.flatnonzero(odd[chunk]), side="right") - 1)
        whole = [i for i in suspect.tolist() if UNSAFE_CUT.search(texts[i].as_py())]

        firsts = names.take(pa.array(chunk[starts])).to_pylist()
        n, place = len(names), np.empty(len(names), dtype=np.int32)
        place[np.append(np.flatnonzero(~odd), np.flatnonzero(odd))] = np.arange(n)
        chunk = place[chunk]
        for i in whole:
            firsts[i] = texts[i].as_py()
            chunk[starts[i] : starts[i] + sizes[i]] = n + len(firsts)
        chunk[starts] = n + np.arange(len(firsts))
        parts = [self.words(names.filter(pc.invert(blank))), self.each([f" {w}" for w in names.filter(blank).to_pylist()]), self.each(firsts)]
        flat, counts = np.concatenate([ids for ids, _ in parts]), np.concatenate([*(c for _, c in parts), [0]]).astype(np.int32)
        first = np.cumsum(counts, dtype=np.int32) - counts
        of_chunk = counts[chunk]
        ends = np.cumsum(of_chunk, dtype=np.int32)
        at = np.repeat(first[chunk] - ends + of_chunk, of_chunk)
        at += np.arange(len(at), dtype=np.int32)
        return flat[at], np.add.reduceat(of_chunk, starts)


@functools.lru_cache(maxsize=1)
def _chunk_tokenizer(tokenizer_json: str) -> ChunkTokenizer:
    return ChunkTokenizer(tokenizer_json)


def _parts(text: str) -> list[str]:
    """A text in parts of about ``PART_CHARS``, cut before words so that their tokens are those of the text."""
    cuts = [0]
    while (cut := SAFE_CUT.search(text, cuts[-1] + PART_CHARS)) is not None:
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@functools.lru_cache(maxsize=2)
def id_type(tokenizer_json: str) -> str:
    """The narrowest of two integer types that holds all ids, to halve what is shuffled."""
    model = json.loads(tokenizer_json)
    largest = max([0, *model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens") or [])])
    return "<u2" if largest < 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(doc_id, text, source) as (doc_id, source, ids), each document with its end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _chunk_tokenizer(tokenizer_json)
        kind = tokenizer.kind
        for batch in batches:
            for row, texts in text_slices(one_array(batch.column(1))):
                if len(texts) == 1 and len(text := texts[0].as_py()) > 2 * PART_CHARS:
                    parts = [tokenizer.encode(pa.array([part], pa.large_string()))[0] for part in _parts(text)]
                    ids, counts = np.concatenate(parts), np.array([sum(map(len, parts))])
                else:
                    ids, counts = tokenizer.encode(texts)
                ends = np.cumsum(counts + 1)
                out = np.full(ends[-1], end_id, dtype=kind)
                out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), counts)] = ids
                edges = (np.append(0, ends) * kind.itemsize).astype(np.int32)
                doc, source = (batch.column(c).slice(row, len(texts)) for c in (0, 2))
                coded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(edges), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays([doc, source, coded], names=["doc_id", "source", "ids"])

    return docs.mapInArrow(releasing(run), "doc_id long, source string, ids binary")


def sequence_sizes(tokens: int, length: int) -> list[int]:
    """Full sequences, then the rest in falling powers of two, which need no padding."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def round_robin(backlog: np.ndarray, shares: np.ndarray, length: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every sequence its size and the tokens taken from each source, until all queues are empty.

    A source waits until it has earned ``least`` tokens, so that small sources come in useful pieces.
    When queues run dry, the sources with the largest deficit fill the sequence.
    """
    left = backlog.astype(np.int64)
    deficit = np.zeros(len(left))
    for size in sequence_sizes(int(left.sum()), length):
        deficit += size * shares
        take = np.where(deficit >= np.minimum(least, left), np.clip(np.floor(deficit), 0, left), 0).astype(np.int64)
        over = int(take.sum()) - size
        for s in np.argsort(deficit if over > 0 else -deficit, kind="stable") if over else ():
            change = min(over, int(take[s])) if over > 0 else -min(-over, int(left[s] - take[s]))
            take[s] -= change
            over -= change
            if not over:
                break
        deficit -= take
        left -= take
        yield size, take


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    length: int = 2048,
    end_id: int = 1,
    shares: dict[str, float] | None = None,
    least: int = 32,
) -> DataFrame:
    """Cut all documents into pieces of sequences of ``length`` tokens, mixed by source.

    ``tokenizer_json`` is the content of a ``tokenizers`` file; ``end_id`` ends each document.  ``shares``
    are the token proportions wanted in each sequence, by default those of the corpus.  Every token lies
    in exactly one piece.  Sequences are full, except for the last of a group, whose sizes are powers of two.

    Returns one row for each piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A null text is empty and gives its end token; null sources are a source of their own; a null id stays
    null.  Equal rows are packed each for itself.
    """
    columns = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source")
    )
    n_groups = B.block_count(columns, "text")
    kind = id_type(tokenizer_json)
    width = np.dtype(kind).itemsize
    by_block = (
        tokenized(columns, tokenizer_json, end_id)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)).cast("int"))
        .groupBy("block")
    )

    def sizes(table: pa.Table) -> pa.Table:
        totals: dict[str | None, int] = {}
        for source, size in zip(table["source"].to_pylist(), pc.binary_length(table["ids"]).to_pylist()):
            totals[source] = totals.get(source, 0) + size // width
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(totals), pa.int32()),
            "source": pa.array(list(totals), pa.string()),
            "tokens": pa.array(list(totals.values()), pa.int64()),
        })

    def plan(table: pa.Table) -> pa.Table:
        """Sequences of one group: which tokens of which block's source go where."""
        rows = sorted(table.to_pylist(), key=lambda r: (r["source"] is not None, r["source"] or "", r["block"]))
        names = list(dict.fromkeys(r["source"] for r in rows))
        queues = {s: [] for s in names}
        for r in rows:
            queues[r["source"]].append([r["block"], r["lo"], r["hi"]])
        backlog = np.array([sum(hi - lo for _, lo, hi in q) for q in queues.values()])
        wanted = np.array([shares.get(s, 0.0) for s in names]) if shares else backlog / backlog.sum()
        out, heads = [], [0] * len(names)
        for number, (_, take) in enumerate(round_robin(backlog, wanted, length, least)):
            offset = 0
            for s in np.flatnonzero(take):
                need = int(take[s])
                while need:
                    segment = queues[names[s]][heads[s]]
                    n = min(need, segment[2] - segment[1])
                    out.append((segment[0], names[s], segment[1], n, (rows[0]["group"] << 32) + number, offset))
                    segment[1] += n
                    offset += n
                    need -= n
                    heads[s] += segment[1] == segment[2]
        return pa.table(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.string(), *[pa.int64()] * 4))],
            names=["block", "source", "at", "n", "sequence_id", "offset"],
        )

    def pieces(table: pa.Table, places: pa.Table) -> pa.Table:
        """Where each source's stretch of tokens in this block is cut by documents and by sequences."""
        out = []
        for source in pc.unique(table["source"]).to_pylist():
            own, at = (t.filter(pc.is_null(t["source"]) if source is None else pc.equal(t["source"], source)) for t in (table, places))
            at = at.sort_by("at")
            first, n, sequence, offset = (at[c].to_numpy() for c in ("at", "n", "sequence_id", "offset"))
            sizes = pc.binary_length(own["ids"]).to_numpy().astype(np.int64) // width
            doc_ends, place_ends = np.cumsum(sizes), first + n
            cuts = np.union1d(doc_ends, place_ends)
            starts = np.append(0, cuts[:-1])
            doc, place = (np.searchsorted(ends, starts, side="right") for ends in (doc_ends, place_ends))
            ids = np.frombuffer(b"".join(own["ids"].to_pylist()), dtype=kind).astype("<u4")
            edges = (np.append(0, cuts) * 4).astype(np.int32)
            out.append(pa.table({
                "doc_id": own["doc_id"].take(pa.array(doc)),
                "start": starts - (doc_ends - sizes)[doc],
                "length": cuts - starts,
                "ids": pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(edges), pa.py_buffer(ids)]),
                "doc_tokens": sizes[doc],
                "sequence_id": sequence[place],
                "offset": offset[place] + starts - first[place],
            }))
        return pa.concat_tables(out)

    counted = by_block.applyInArrow(sizes, "block int, source string, tokens long")
    whole = Window.partitionBy("source")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    groups = f"{n_groups}BD"  # a decimal: tokens times groups may pass 64 bits
    stretches = (
        counted.withColumns({"first": F.coalesce(F.sum("tokens").over(before), F.lit(0)), "all": F.sum("tokens").over(whole)})
        .withColumn("group", F.explode(F.expr(f"sequence(first * {groups} div all, least({n_groups} - 1L, (first + tokens) * {groups} div all))")))
        .withColumn("lo", F.expr(f"greatest(0, (group * 1BD * all + {n_groups} - 1) div {groups} - first)"))
        .withColumn("hi", F.expr(f"least(tokens, ((group + 1) * 1BD * all + {n_groups} - 1) div {groups} - first)"))
        .where("lo < hi")
        .select("group", "block", "source", "lo", "hi")
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = stretches.repartition(tasks, "group").groupBy("group").applyInArrow(
        plan, "block int, source string, at long, n long, sequence_id long, offset long"
    )
    return by_block.cogroup(places.groupBy("block")).applyInArrow(pieces, PIECES_SCHEMA)
