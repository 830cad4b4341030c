"""Text quality by gradient-boosted trees over statistics of the whole document.

Trees are grown on histograms of binned statistics and stored as flat arrays,
so a batch of documents walks every tree with a few numpy lookups a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import bounded_sample, save

TRAINING_ROWS = 50_000
BINS = 64

STATISTICS = (
    "words", "bytes_per_word", "distinct_words", "repeated_neighbours", "lines", "distinct_lines",
    "upper", "digits", "exclamations", "stops", "commas", "symbols", "bars", "brackets", "non_ascii",
)
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&@^~_=+<>"
BRACKETS = b"()[]{}"
NON_ASCII = bytes(range(128, 256))


def statistics(text: bytes) -> list[float]:
    """The ``STATISTICS`` of one text; shares are per byte, word or line."""
    size, words, lines = len(text) or 1, text.split(), text.split(b"\n")
    count = len(words) or 1
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    return [
        np.log1p(len(words)), len(text) / count, len(set(words)) / count ** 0.9, sum(map(eq, words, words[1:])) / count,
        len(lines) / count, len(set(lines)) / len(lines), share(UPPER), share(DIGITS), text.count(b"!") / count,
        text.count(b".") / count, text.count(b",") / count, share(SYMBOLS) * size / count, text.count(b"|") / count,
        share(BRACKETS), share(NON_ASCII),
    ]


def text_statistics(text: Column) -> Column:
    """The ``STATISTICS`` of each whole text as an array of doubles; a null counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([statistics(value.as_py() or b"") for value in batch], pa.list_(pa.float64()))

    return measure(text.cast("binary"))


@dataclass
class Trees:
    """Boosted trees of one depth as arrays of shape (trees, nodes): children of node k are 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chances of label 1 for statistics of shape (rows, features)."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15) -> Trees:
    """Fit ``trees`` trees to 0/1 labels with logistic loss, level by level on histograms."""
    count, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (count + 1)
    total = np.full(count, np.log(share / (1 - share)))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), total[0], depth)
    cells = width * BINS
    places = binned + np.arange(width) * BINS
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * cells + places).ravel()
            sums = [np.bincount(at, np.repeat(v, width), nodes * cells).reshape(nodes, width, BINS) for v in (slope, curve)]
            left = [s.cumsum(2)[:, :, :-1] for s in sums]
            right = [s.sum(2, keepdims=True) - part for s, part in zip(sums, left, strict=True)]
            gain = sum(g**2 / (h + 1.0) for g, h in (left, right))
            gain[(left[1] < 1e-3) | (right[1] < 1e-3)] = -np.inf
            best = gain.reshape(nodes, -1).argmax(1)
            for k in range(nodes):
                feature, cut = divmod(int(best[k]), BINS - 1)
                if np.isfinite(gain[k, feature, cut]) and cut < len(edges[feature]):
                    model.feature[tree, first + k] = feature
                    model.threshold[tree, first + k] = edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(count), model.feature[tree][node]] > model.threshold[tree][node])
        leaf = node - inner
        model.leaf[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1.0)
        total += model.leaf[tree][leaf]
    return model


def fit_quality(labelled: DataFrame, key: str, statistic: str, label: str, rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees on at most ``rows`` rows whose label is 0 or 1, chosen by a hash of the key.

    ``statistic`` names the array made by ``text_statistics``. Rows with a null
    label are left out. Without rows every score is one half.
    """
    usable = labelled.filter(F.col(label).isin(0, 1)).select(key, statistic, F.col(label).cast("int").alias("_label"))
    sample = bounded_sample(usable, key, rows).select(statistic, "_label").toPandas()
    if sample.empty:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0, 1)
    return grow_trees(np.stack(sample[statistic].to_numpy()), sample["_label"].to_numpy(float))


def quality_score(model: Trees, statistic: Column) -> Column:
    """Chance of label 1 from an array of ``text_statistics``."""

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(STATISTICS))
            yield pa.array(model.score(rows), pa.float64())

    return judge(statistic)


def measured(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A written table of ``key`` and ``statistics`` for every document, read by fit and scoring alike."""
    return save(docs.select(F.col(key), text_statistics(F.col(text)).alias("statistics")), "quality-statistics")
