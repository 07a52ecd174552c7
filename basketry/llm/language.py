"""Language identification with a byte convolutional network trained in numpy.

Bytes are embedded, filters of several widths slide over fixed-length windows, each filter keeps its
maximum, and a softmax over the maxima names the language.  A text's windows vote with their
log-probabilities, so every byte of it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.wordscan import one_array, raw_bytes, text_slices
from basketry.llm.worker_memory import releasing

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Windows are judged in runs of this many bytes, a multiple of ``WINDOW``.
VOTE_BYTES = 1 << 20
EMBEDDING = 8


@dataclass
class ByteConvNet:
    """Weights of the network and the languages that it tells apart."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        embedding = rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32)
        embedding[0] = 0
        n = FILTERS * len(WIDTHS)
        return cls(languages, embedding, [draw(w * EMBEDDING, FILTERS) for w in WIDTHS], draw(n, len(languages)), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.weights, self.bias]

    def _views(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the embedded bytes under every filter position: (windows, positions, values)."""
        embedded = self.embedding[windows]
        n, length, _ = embedded.shape
        s0, s1, s2 = embedded.strides
        for width in WIDTHS:
            yield np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * EMBEDDING), (s0, s1, s2))

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Maximum of each filter over each window, not below zero."""
        tops = []
        for view, filters in zip(self._views(windows), self.filters):
            flat = np.ascontiguousarray(view).reshape(-1, view.shape[2])
            tops.append((flat @ filters).reshape(len(windows), -1, FILTERS).max(axis=1))
        return np.maximum(np.concatenate(tops, axis=1), 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = np.concatenate([self.pooled(windows[i : i + 64]) for i in range(0, len(windows), 64)]) @ self.weights + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's best position passes one on."""
        tops, places, views = [], [], list(self._views(windows))
        for view, filters in zip(views, self.filters):
            out = (np.ascontiguousarray(view).reshape(-1, view.shape[2]) @ filters).reshape(len(windows), -1, FILTERS)
            places.append(out.argmax(axis=1))
            tops.append(np.take_along_axis(out, places[-1][:, None], axis=1)[:, 0])
        features = np.maximum(np.concatenate(tops, axis=1), 0)
        scores = features @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (features > 0)
        embedding, filter_grads, row = np.zeros_like(self.embedding), [], np.arange(len(windows))[:, None]
        for k, (width, view, place) in enumerate(zip(WIDTHS, views, places)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            filter_grads.append(np.einsum("nf,nfv->vf", own, view[row, place]))
            to_bytes = own[:, :, None] * self.filters[k].T[None]
            for offset in range(width):
                np.add.at(embedding, windows[row, place + offset], to_bytes[:, :, offset * EMBEDDING : (offset + 1) * EMBEDDING])
        embedding[0] = 0
        return [embedding, *filter_grads, features.T @ error, error.sum(axis=0)]


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW``, the last of a text filled up with zeros, and each row's text."""
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    windows = np.zeros((len(owner), WINDOW), dtype=np.uint8)
    first_row = np.cumsum(counts) - counts
    target = np.arange(len(data)) + np.repeat(first_row * WINDOW - offsets[:-1], sizes)
    windows.reshape(-1)[target] = data
    return windows, owner


def language_votes(model: ByteConvNet, texts: pa.Array) -> np.ndarray:
    """Mean log-probability of each language over the windows of each text; a part-filled window counts in part.

    Windows are judged in runs of bounded size, so a long text takes no more memory than others.
    """
    _, offsets = raw_bytes(texts)
    votes, windows_of = np.zeros((len(texts), len(model.languages))), -(-np.diff(offsets) // WINDOW)
    for row, part in text_slices(texts, VOTE_BYTES):
        data, ends = raw_bytes(part)
        # A run of several texts is judged at once, a longer text in runs that start where its windows do.
        runs = [part] if ends[-1] <= VOTE_BYTES else (pa.array([data[at : at + VOTE_BYTES].tobytes()], pa.large_binary()) for at in range(0, len(data), VOTE_BYTES))
        for run in runs:
            windows, owner = cut_windows(run)
            if len(windows):
                filled = (windows != 0).sum(axis=1, keepdims=True) / WINDOW
                np.add.at(votes, owner + row, model.log_probabilities(windows) * filled)
    return votes / np.maximum(windows_of, 1)[:, None]


def train_network(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network to labelled texts with Adam."""
    names = sorted(set(languages))
    net = ByteConvNet.fresh(names, seed)
    windows, owner = cut_windows(pa.array(texts, pa.large_string()))
    labels = np.array([names.index(x) for x in languages], dtype=np.int64)[owner]
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, steps = 0, epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            step += 1
            rows = order[at : at + batch]
            speed = rate * (1 - (step - 1) / steps)
            for p, g, (m, v) in zip(net.parameters(), net.gradients(windows[rows], labels[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       per_language: int = 400, chars: int = 2000) -> ByteConvNet | None:
    """Train on about ``per_language`` rows of each language, chosen by a hash of the id.

    Of each chosen row up to ``chars`` characters are used, from a place that also depends on the id, so that all
    parts of long texts are learnt from.  Rows without text, language or id take no part;
    without any rows there is no model.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("id IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    # All 64 bits of the hash count, so the sample stays this small on tables of any size.
    chosen = rows.where(F.xxhash64("id") / 2.0**64 + 0.5 < shares[F.col("lang")])
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = chosen.select("id", F.substring("text", start.cast("int"), F.lit(chars)).alias("text"), "lang").collect()
    sample.sort(key=lambda r: (str(r["id"]), r["text"], r["lang"]))
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: ByteConvNet | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if there is no model.
    The two columns replace columns of these names.
    """
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in own], F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = [], []
            for _, texts in text_slices(one_array(column)):
                votes = language_votes(model, texts)
                votes = np.exp(votes - votes.max(axis=1, keepdims=True))
                votes /= votes.sum(axis=1, keepdims=True)
                names += [model.languages[i] for i in votes.argmax(axis=1)]
                scores += votes.max(axis=1).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    guess = F.arrow_udf(releasing(predict), "lang string, score double")
    judged = docs.withColumns({"lang_pred": F.struct(has_letter(F.col(text_col)).alias("letter"), guess(F.col(text_col)).alias("guess"))})
    return judged.select(
        *[F.col(f"`{c}`") for c in own],
        F.when(F.col("lang_pred.letter"), F.col("lang_pred.guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lang_pred.letter"), F.col("lang_pred.guess.score")).otherwise(0.0).alias("score"),
    )
