"""Score documents for quality with gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents, of which only
the statistics reach the driver.  All trees are complete and lie in arrays, so
a task scores a batch of documents level by level, all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordmill.llm.sampling import thinned

STATISTICS = (
    "bytes", "words", "word bytes", "upper", "lower", "digits", "marks", "spaces", "non-ASCII", "commonest mark",
    "distinct words", "short words", "marked words", "commonest word", "lines", "distinct lines", "line bytes", "sentences",
)
_KIND = np.full(256, 5)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = 0
_KIND[97:123] = 1
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_MARKS = np.flatnonzero(_KIND == 3)


def statistics(text: bytes | None) -> list[float]:
    """STATISTICS of a UTF-8 text: sizes as logarithms, all else as shares or means; zeros if it has no words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, count, 6) / len(text)
    times = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    last = np.fromiter((w[-1] for w in words), np.uint8, len(words))
    return [
        np.log(len(text)), np.log(len(words)), sizes.mean(), *kinds, count[_MARKS].max() / len(text),
        len(times) / len(words), (sizes <= 3).mean(), (_KIND[last] == 3).mean(), max(times.values()) / len(words),
        np.log(len(lines)), len(set(lines)) / len(lines), np.log(len(text) / len(lines)), text.count(b". ") / len(words),
    ]


@dataclass
class Trees:
    """Complete trees in arrays: of tree t, node n has the children 2n+1 and 2n+2."""

    feature: np.ndarray
    above: np.ndarray  # go right if the feature is above this
    value: np.ndarray  # of each leaf, as a change of the log odds
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(int(np.log2(self.value.shape[1])) if len(trees) else 0):
            right = np.take_along_axis(x, self.feature[trees, node], 1) > self.above[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[trees, node - self.feature.shape[1]].sum(1) if len(trees) else np.full(len(x), self.base)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Boost trees for the logistic loss; splits are searched in histograms of ``bins`` quantiles.

    Without rows of both labels the result has no trees and gives the share of label 1, or 0.5.
    """
    inner = 2**depth - 1
    share = y.mean() if len(y) else 0.5
    base = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    if not len(y) or share in (0, 1):
        return Trees(np.empty((0, inner), int), np.empty((0, inner)), np.empty((0, inner + 1)), base)
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], 1)
    feature, above, value = np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    total = np.full(n, base)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins) for v in (slope, curve))
            left_g, left_h = g.cumsum(2)[..., :-1], h.cumsum(2)[..., :-1]
            all_g, all_h = g.sum(2)[..., None], h.sum(2)[..., None]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < 1) | (all_h - left_h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            f, b = np.divmod(best, bins - 1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            at = slice(nodes - 1, 2 * nodes - 1)
            feature[t, at], above[t, at] = f, np.where(split, cuts[b, f], np.inf)
            node = 2 * node + ((binned[np.arange(n), f[node]] > b[node]) & split[node])
        g, h = (np.bincount(node, v, inner + 1) for v in (slope, curve))
        value[t] = rate * g / (h + 1)
        total += value[t, node]
    return Trees(feature, above, value, base)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", most: int = 20_000) -> Trees:
    """Trees that predict the 0/1 column ``label_col`` of ``labels`` from the texts of ``docs``.

    Learns from ``most`` labelled rows at most, those with the smallest hash of
    their id.  Rows with a null id or label teach nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    sample = F.broadcast(thinned(known, F.xxhash64("_id"), most).orderBy(F.xxhash64("_id"), "_label").limit(most))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(sample, "_id").select("_text", "_label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(t.as_py()) for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1).cast(pa.int32())], names=["x", "y"])

    found = sorted((r.x, r.y) for r in rows.mapInArrow(measure, "x array<double>, y int").collect())
    return fit_trees(np.array([x for x, _ in found]).reshape(-1, len(STATISTICS)), np.array([y for _, y in found], float))


def score_quality(docs: DataFrame, trees: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``score_col``, which is replaced if it exists.

    Null and empty texts get the score of a text without words.  Repeated rows
    stay; an empty table gives no rows.
    """
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(text_col).cast(pa.binary())]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.scores(x))], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))
