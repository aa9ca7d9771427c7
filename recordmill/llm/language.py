"""Tell the language of documents with a recurrent network over bytes.

A gated recurrent network reads windows of a text forwards, a second one
backwards, and their states together give each byte a probability of every
language.  A document's probabilities are the means over all its bytes.  The
network is small and trained on the driver, from a bounded sample of short
windows; tasks read whole texts, thousands of windows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordmill.llm.sampling import thinned

WINDOW = 48
SPACE = 32
# Windows that a task reads side by side.
LANES = 4096


@dataclass
class Reader:
    """A gated recurrent unit; columns of its arrays are lanes, rows are states."""

    enter: np.ndarray  # what each byte adds to the update, reset and new-state parts
    again: np.ndarray  # what the last state adds to them

    def run(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte of ``text`` (steps x lanes), and what ``back`` needs if ``keep``."""
        size = self.again.shape[1]
        state = np.zeros((size, text.shape[1]), np.float32)
        states, kept = np.empty((len(text), *state.shape), np.float32), []
        for t, column in enumerate(text):
            given = self.enter.take(column, axis=1)
            held = self.again @ state
            gates = given[: 2 * size]
            gates += held[: 2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5  # the logistic function
            update, reset = gates[:size], gates[size:]
            new = reset * held[2 * size :]
            new += given[2 * size :]
            np.tanh(new, out=new)
            if keep:
                kept.append((state, update, reset, held[2 * size :], new))
            state = np.subtract(state, new, out=states[t])
            state *= update
            state += new
        return states, kept

    def back(self, text: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``enter`` and ``again`` from those of the states, through all steps."""
        size = self.again.shape[1]
        entered, again = np.empty((3 * size, *text.shape), np.float32), np.zeros_like(self.again)
        carried = np.zeros_like(slope[0])
        for t in range(len(text) - 1, -1, -1):
            state, update, reset, held, new = kept[t]
            d = slope[t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            inner = np.concatenate([d * (state - new) * update * (1 - update), d_new * held * reset * (1 - reset), d_new * reset])
            entered[: 2 * size, t], entered[2 * size :, t] = inner[: 2 * size], d_new
            again += inner @ state.T
            carried = d * update + self.again.T @ inner
        each = [np.bincount(text.ravel(), row.ravel(), 256) for row in entered]
        return np.array(each, np.float32), again


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Of each language, at each position of ``text`` (steps x lanes): languages x steps x lanes."""
        ahead, a = self.forward.run(text, keep)
        behind, b = self.backward.run(text[::-1], keep)
        states = np.concatenate([ahead, behind[::-1]], axis=1)
        p = np.matmul(self.out, states).transpose(1, 0, 2) + self.bias[:, None, None]
        p -= p.max(0)
        np.exp(p, out=p)
        p /= p.sum(0)
        return p, (states, a, b)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], size: int = 8, steps: int = 300, lanes: int = 256, rate: float = 0.02) -> LanguageModel:
    """A model fitted to ``windows`` (bytes, one window a row) by backpropagation through time.

    Each step draws as many windows of every language, so rare ones count as much.
    """
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    readers = [Reader(draw(3 * size, 256), draw(3 * size, size)) for _ in range(2)]
    model = LanguageModel(languages, *readers, draw(len(languages), 2 * size), np.zeros(len(languages), np.float32))
    weights = [readers[0].enter, readers[0].again, readers[1].enter, readers[1].again, model.out, model.bias]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    of_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        want = rng.integers(0, len(languages), lanes)
        text = np.ascontiguousarray(windows[[rng.choice(of_language[k]) for k in want]].T)
        slope, (states, a, b) = model.probabilities(text, keep=True)
        slope[want, :, np.arange(lanes)] -= 1
        slope = slope.transpose(1, 0, 2) / text.size
        to_states = np.matmul(model.out.T, slope)
        gradients = [
            *readers[0].back(text, a, to_states[:, :size]),
            *readers[1].back(text[::-1], b, to_states[::-1, size:]),
            np.einsum("tkn,tsn->ks", slope, states, optimize=True),
            slope.sum((0, 2)),
        ]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 12_000) -> LanguageModel:
    """A model of the languages in ``lang_col``, learned from one short window in each of ``most`` texts.

    Texts and windows are chosen by hash.  Null languages and texts without
    letters teach nothing.
    """
    text, chosen = F.col(text_col), F.xxhash64(text_col)
    place = F.pmod(chosen, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    usable = thinned(docs.where(F.col(lang_col).isNotNull()), chosen, most).where(F.regexp_like(text, F.lit(r"\p{L}")))
    sample = usable.select(F.col(lang_col).alias("lang"), F.substring(text, place, WINDOW).alias("part"), chosen.alias("hash"))
    rows = sample.orderBy("hash", "lang").limit(most).collect()
    languages = sorted({r.lang for r in rows})
    windows = [np.frombuffer(r.part.encode()[:WINDOW].ljust(WINDOW), np.uint8) for r in rows]
    labels = np.array([languages.index(r.lang) for r in rows])
    return train(np.array(windows).reshape(-1, WINDOW), labels, languages)


def _pooled(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros if there are none."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, size = np.frombuffer(data or b"", np.uint8), np.diff(edges)
    each = -(-size // WINDOW)
    doc = np.repeat(np.arange(len(texts)), each)
    start = edges[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each))
    total = np.zeros((len(model.languages), len(texts)))
    for at in range(0, len(doc), LANES):
        place = np.arange(WINDOW)[:, None] + start[at : at + LANES]
        inside = place < edges[doc[at : at + LANES] + 1]
        text = np.where(inside, data[np.minimum(place, len(data) - 1)], SPACE)
        p = np.einsum("ktn,tn->kn", model.probabilities(text)[0], inside.astype(np.float32))
        for k, row in enumerate(p):
            total[k] += np.bincount(doc[at : at + LANES], row, len(texts))
    return total / np.maximum(size, 1)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and its score, the document's probability of that language.

    A null text or one without letters is ``und`` with score 0, as is all if
    nothing was learned.  Columns of these names are replaced.  Repeated rows
    stay; an empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")
    names = pa.array(model.languages or ["und"], pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _pooled(model, batch.column(text_col)) if model.languages else np.zeros((1, batch.num_rows))
            columns = [*batch.columns, names.take(pa.array(p.argmax(0))), pa.array(np.minimum(p.max(0), 1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    spoken = F.coalesce(F.regexp_like(F.col(text_col), F.lit(r"\p{L}")), F.lit(False))
    found = docs.mapInArrow(read, schema)
    return found.withColumns(
        {"lang_pred": F.when(spoken, F.col("lang_pred")).otherwise("und"), "score": F.when(spoken, F.col("score")).otherwise(0.0)}
    )
