"""Packing and BPE against the public tokenizer libraries, over built texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import blocks, bpe, packing
from basketry.llm.bpe import SPLIT_PATTERN, encode_and_decode, merge_long_word, parse_ranks
from basketry.llm.jobs import vocabulary_file
from basketry.llm.packing import pack_documents, round_robin, sequence_sizes

TEXTS = [
    "plain words, it's 2024!", "", None, " leading", "trailing ", "two  spaces", "three   spaces \n and\n\n lines\t \t",
    "\n", "   ", "été  日本語  x", "word " * 800, "x" * 1500, "ab" * 90 + " " + "=" * 300, "<|endoftext|> is text",
    "plain words, it's 2024!", "a \n b \n\nc  \n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, [None, "big", "small"][i % 3], i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, Ids int")


def test_packed_pieces_hold_every_token_once(docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(blocks.block_count, "__defaults__", (1000,))
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    rows = pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), length=64, least=4).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    for i, text in enumerate(TEXTS):
        parts = by_doc[i if i != 3 else None]
        ids = [t for start in sorted(parts) for t in parts[start]]
        assert ids == model.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in by_sequence.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == 64 or at & (at - 1) == 0


@pytest.mark.parametrize("fast", [True, False])
def test_chunks_are_encoded_like_whole_texts(monkeypatch, fast):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "PART_CHARS", 50)
    if not fast:
        monkeypatch.setattr(packing, "merge_ranks", lambda _: None)
    content = vocabulary_file("byte_bpe_50k.json")
    chunked, model = packing.ChunkTokenizer(content), Tokenizer.from_str(content)
    assert bool(chunked.fast) == fast
    model.encode_special_tokens = True
    rng = np.random.default_rng(1)
    pieces = [" ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85", "a", "it's", "don't", "Größe", "12", "!?", "日本", "'", "e\u0301", "<|endoftext|>"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(pieces, rng.integers(0, 40))) for _ in range(3000)]
    expected = [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]
    ids, counts = chunked.encode(pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    for text, wanted in zip(texts, expected):
        assert [i for part in packing._parts(text) for i in model.encode(part, add_special_tokens=False).ids] == wanted


def test_round_robin_keeps_shares_and_carries_deficits():
    backlog = np.array([60_000, 30_000, 9_900, 100])
    taken = np.zeros(4)
    sizes = []
    for k, (size, take) in enumerate(round_robin(backlog, backlog / backlog.sum(), 1000, 16)):
        taken += take
        sizes.append(size)
        assert take.sum() == size
        assert np.abs(taken - sum(sizes) * backlog / backlog.sum()).max() <= 17
    assert taken.tolist() == backlog.tolist()
    assert sequence_sizes(2 * 1000 + 13, 1000) == [1000, 1000, 8, 4, 1]


def test_bpe_equals_library_and_decodes(docs):
    import tiktoken

    lines = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(lines), special_tokens={})
    result = encode_and_decode(docs, lines)
    assert result.columns == ["doc_id", "source", "ids", "decoded"]
    got = sorted((r.ids, bytes(r.decoded)) for r in result.collect())
    assert got == sorted((library.encode_ordinary(t or ""), (t or "").encode()) for t in TEXTS)


def test_long_words_merge_like_short_ones():
    import tiktoken

    ranks = parse_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 300):
        word = "".join(rng.choice(list("thea nion".replace(" ", "")), n))
        assert merge_long_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_words_merge_once_whatever_follows_them(monkeypatch):
    merged = []
    monkeypatch.setattr(bpe, "MAX_SQL_BYTES", 0)
    monkeypatch.setattr(bpe, "merge_long_word", lambda word, ranks: merged.append(word) or merge_long_word(word, ranks))
    memo, _ = bpe._bpe_coder.__wrapped__(vocabulary_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)
    for text in ("some words, and words.", "more words! some words?"):
        assert all(memo.lookup([text]))
    assert merged.count(b" words") == 1 and len(merged) == len(set(merged))


def test_empty_tables(docs):
    none = docs.where("false")
    assert pack_documents(none, vocabulary_file("byte_bpe_50k.json")).count() == 0
    assert encode_and_decode(none, vocabulary_file("byte_bpe_50k.tiktoken")).count() == 0
    assert zlib.crc32(b"") == 0
