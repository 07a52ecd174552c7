"""Encoding of whole texts by remembered space-separated chunks.

Byte-level BPE never merges across a space that starts a new word, so a text's tokens are those of its
chunks in order, and most chunks of a corpus come again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: A space inside a run of white space, where a chunk's tokens depend on its neighbours.
UNSAFE_CUT = re.compile(r"\s (\s|\Z)")


class Memo:
    """Values of the keys seen last; frequent ones stay, memory is bounded.

    ``compute`` takes distinct keys and returns one value for each.
    """

    def __init__(self, compute: Callable[[list], Iterable[Any]], max_entries: int):
        self.compute = compute
        self.max_entries = max_entries
        self.recent: dict[Any, Any] = {}
        self.older: dict[Any, Any] = {}

    def values(self, keys: set) -> dict[Any, Any]:
        """A table with the value of each of ``keys``, and of others."""
        if len(self.recent) > self.max_entries:
            self.older, self.recent = self.recent, {}
        missing = keys - self.recent.keys()
        self.recent.update({k: self.older[k] for k in missing & self.older.keys()})
        missing = list(missing - self.older.keys())
        self.recent.update(zip(missing, self.compute(missing)))
        return self.recent


class WordMemo:
    """Encoded chunks of the texts seen last.

    ``encode`` takes distinct strings and returns one value for each.
    """

    def __init__(self, encode: Callable[[list[str]], list[Any]], max_entries: int = 300_000):
        self.encode = encode
        self.tails = Memo(lambda words: encode([f" {w}" for w in words]), max_entries)  # keys stand without the space before them

    def lookup(self, texts: list[str]) -> Iterator[list[Any]]:
        """For each text, the values of its chunks in order."""
        cut = [text.split(" ") for text in texts]
        tails = set().union(*(words[1:] for words in cut))
        whole = set()
        if any(not w or w[0].isspace() for w in tails):
            whole = {i for i, text in enumerate(texts) if UNSAFE_CUT.search(text)}
        first = list(dict.fromkeys([*(words[0] for words in cut), *(texts[i] for i in whole)]))
        known = dict(zip(first, self.encode(first)))
        values = self.tails.values(tails)
        for i, words in enumerate(cut):
            yield [known[texts[i]]] if i in whole else [known[words[0]], *map(values.__getitem__, words[1:])]
