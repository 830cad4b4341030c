"""Benchmark passages found in documents by latent retrieval and exact checks.

Benchmark items are cut into passages and weighted by TF-IDF with word counts
of all documents. A randomised SVD, whose products run in Spark over the
passages, gives the latent space in which windows of every document are
compared with them. Windows that come close are checked on the words
themselves: the longest common subsequence with the whole item, and the words
of its answer. So reworded passages are found and chance likeness is not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.words import PUNCTUATION, SPACES, WordBlock, mixed, word_blocks

BREAKS = SPACES + PUNCTUATION
COUNT_BITS, TERM_BITS = 16, 20
STEP, PASSAGE = 8, 32
DIMENSIONS = 256
SPACES_PER_INDEX = 4
COMMON = 1000
#: The least weight of a word, as a share of the greatest.
LEAST_WEIGHT = 0.02
#: Words that tell a repeated passage from common words.
CONTEXT = 4
#: Runs of words that a task compares before it hands them on, and the shares in which all are compared.
RUNS_AT_ONCE = 1 << 20
SHARE_BITS = 13
WORDS_PER_ROW = 64
#: Each window takes up to PASSAGE * DIMENSIONS numbers while it is projected.
WINDOWS_AT_ONCE = 512
LIKENESS = 0.4
LEAST_SHARE = 0.6
LEAST_ANSWER = 0.5


def word_weights(docs: DataFrame, text: str) -> np.ndarray:
    """Weight of each of ``2**COUNT_BITS`` hashed words by its inverse frequency over all documents.

    A word counts as often as it begins, or ends, different runs of
    ``CONTEXT`` words, whichever is less. So copies of one passage count once,
    and a passage does not lose its weight by standing in many documents. All
    runs of all documents are compared. Words that make up more than one in
    ``COMMON`` words (in a small table, one in the root of the number of words)
    have the least weight, which is above 0.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in lean(batches):
            for block in word_blocks(batch.column(0), BREAKS):
                held.append(word_runs(block))
                count += len(block.hashes)
                if count >= RUNS_AT_ONCE:
                    yield dealt_runs(held)
                    held, count = [], 0
        if count:
            yield dealt_runs(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((1 << COUNT_BITS, 2))
        rows = (row for batch in lean(batches) for row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for _, share in groupby(rows, itemgetter(0)):
            runs = np.unique(np.concatenate([np.frombuffer(packed.as_buffer(), np.uint64) for _, packed in share]))
            for side, shift in enumerate((64 - COUNT_BITS, 64 - 2 * COUNT_BITS)):
                np.add.at(times[:, side], (runs >> np.uint64(shift)).astype(np.int64) & (len(times) - 1), 1)
        by_row = times.reshape(-1, 2 * WORDS_PER_ROW)
        seen = np.flatnonzero(by_row.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(list(by_row[seen]), pa.list_(pa.float64()))], ["term", "part"])

    runs = docs.select(F.col(text).cast("binary")).mapInArrow(deal, "share long, runs binary")
    found = _added(runs.repartition("share").sortWithinPartitions("share").mapInArrow(count, "term long, part array<double>")).toPandas()
    by_row = np.zeros(((1 << COUNT_BITS) // WORDS_PER_ROW, 2 * WORDS_PER_ROW))
    if len(found):
        by_row[found["term"].to_numpy(np.int64)] = np.stack(found["part"].to_numpy())
    times = by_row.reshape(-1, 2).min(1)
    total = times.sum() + 1
    rarity = np.log(total / (times + 1)) - np.log(min(total**0.5, COMMON))
    return np.maximum(rarity, LEAST_WEIGHT * max(rarity.max(), 1.0)).astype(np.float32)


def word_runs(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the run that begins at each word, and its first and last word with half of that hash.

    A document's last words go on with its first, so each word begins one run and ends one.
    """
    sizes = np.diff(block.bounds)
    start, size = np.repeat(block.bounds[:-1], sizes), np.repeat(sizes, sizes)
    place = np.arange(len(block.hashes)) - start
    runs = np.zeros(len(place), np.uint64)
    for k in range(CONTEXT):
        last = block.hashes[start + (place + k) % size]
        runs = mixed(runs + last)
    word = lambda hashes: hashes >> np.uint64(64 - COUNT_BITS)
    rest = 64 - 2 * COUNT_BITS
    return runs, word(block.hashes) << np.uint64(64 - COUNT_BITS) | word(last) << np.uint64(rest) | runs & np.uint64((1 << rest) - 1)


def dealt_runs(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The different runs of ``held``, dealt into ``2**SHARE_BITS`` shares by the first bits of their hash."""
    runs, packed = (np.concatenate(part) for part in zip(*held, strict=True))
    runs, first = np.unique(runs, return_index=True)
    shares, edges = np.unique(runs >> np.uint64(64 - SHARE_BITS), return_index=True)
    parts = [part.tobytes() for part in np.split(packed[first], edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(shares.astype(np.int64)), pa.array(parts, pa.binary())], ["share", "runs"])


def gram_product(passages: DataFrame, terms: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A' A right`` for the matrix A with a row per passage ``(terms, weights)`` and a column per term.

    Each task multiplies its own passages; Spark adds up the parts by term.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(right)
        for batch in lean(batches):
            for row, weights in zip(batch.column(0), batch.column(1), strict=True):
                at, by = np.searchsorted(terms, row.values.to_numpy()), weights.values.to_numpy()
                np.add.at(total, at, by[:, None] * (by @ right[at]))
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["term", "part"])

    parts = passages.select("terms", "weights").mapInArrow(multiply, "term long, part array<double>")
    found = _added(parts).toPandas()
    result = np.zeros_like(right)
    if len(found):
        result[found["term"].to_numpy(np.int64)] = np.stack(found["part"].to_numpy())
    return result


def _added(parts: DataFrame) -> DataFrame:
    """Sums of ``part`` by ``term``."""

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([row.values.to_numpy() for row in table.column("part").combine_chunks()], axis=0)
        return pa.table({"term": table.column("term").slice(0, 1), "part": pa.array([total], pa.list_(pa.float64()))})

    return parts.groupBy("term").applyInArrow(add, "term long, part array<double>")


def latent_basis(passages: DataFrame, terms: np.ndarray, dimensions: int = DIMENSIONS, steps: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passage matrix by randomised subspace iteration."""
    width = min(dimensions, len(terms))
    basis = np.random.default_rng(5).standard_normal((len(terms), width))
    for _ in range(steps):
        basis, _ = np.linalg.qr(gram_product(passages, terms, basis))
    values, turn = np.linalg.eigh(basis.T @ gram_product(passages, terms, basis))
    strong = values > 1e-9 * max(values.max(initial=0), 1e-30)
    return basis @ turn[:, strong]


def common_length(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit per word of ``one``."""
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = rest = (1 << len(one)) - 1
    for word in two.tolist():
        taken = rest & places.get(word, 0)
        rest = ((rest + taken) | (rest - taken)) & full
    return len(one) - rest.bit_count()


@dataclass
class LatentSpace:
    """At most ``DIMENSIONS`` passages, so that the space holds each of them in full."""

    places: np.ndarray
    basis: np.ndarray
    passages: np.ndarray
    items: np.ndarray


@dataclass
class PassageIndex:
    """A block of whole benchmark items with the latent spaces of their passages."""

    weights: np.ndarray
    spaces: list[LatentSpace]
    names: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]

    def search(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For each text, the items found in it with the share of their words in order."""
        for block in word_blocks(texts, BREAKS):
            found: list[dict[int, float]] = [{} for _ in range(len(block.bounds) - 1)]
            possible: dict[tuple[int, int], bool] = {}
            for row, item, first, last in self._near(block.hashes, block.bounds):
                if (row, item) not in possible:
                    whole = block.hashes[block.bounds[row] : block.bounds[row + 1]]
                    possible[row, item] = np.isin(self.words[item], whole).mean() >= LEAST_SHARE
                if not possible[row, item] or found[row].get(item) == 1:
                    continue
                share = self._share(item, block.hashes[max(first, block.bounds[row]) : min(last, block.bounds[row + 1])])
                if share > found[row].get(item, 0):
                    found[row][item] = share
            for items in found:
                yield [{"item": self.names[item], "share": share} for item, share in sorted(items.items())]

    def _share(self, item: int, region: np.ndarray) -> float:
        words, answer = self.words[item], self.answers[item]
        if np.isin(words, region).mean() < LEAST_SHARE:
            return 0.0
        share = common_length(words, region) / len(words)
        return share if share >= LEAST_SHARE and np.isin(answer, region).mean() >= LEAST_ANSWER else 0.0

    def _near(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Row, item and word range around each window whose cosine with a passage is high.

        Words outside the passages only add to a window's length, so the
        share of its weight that lies on known words bounds its cosine, and
        most windows need no vector.
        """
        if not len(hashes):
            return
        weight = self.weights[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
        terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        steps = -(-np.diff(bounds) // STEP)
        last_step = np.repeat(np.cumsum(steps), steps)
        row = np.repeat(np.arange(len(steps)), steps)
        start = bounds[row] + STEP * (np.arange(len(row)) - (np.cumsum(steps) - steps)[row])
        square = weight * weight
        summed = lambda part: np.concatenate([[0.0], np.cumsum(np.add.reduceat(part, start), dtype=np.float64)])
        total = summed(square)
        for space in self.spaces:
            place = space.places[terms]
            total_known = summed(square * (place >= 0))
            for size in (PASSAGE // 2, PASSAGE):
                end = np.minimum(np.arange(len(row)) + size // STEP, last_step)
                every, known = (sums[end] - sums[: len(row)] for sums in (total, total_known))
                likely = np.flatnonzero((known > 0) & (known >= LIKENESS**2 * every))
                for some in np.array_split(likely, 1 + len(likely) // WINDOWS_AT_ONCE):
                    if not len(some):
                        continue
                    stop = np.minimum(start[some] + size, bounds[row[some] + 1])
                    at = np.minimum(start[some][:, None] + np.arange(size), len(hashes) - 1)
                    use = np.where((start[some][:, None] + np.arange(size) < stop[:, None]) & (place[at] >= 0), weight[at], 0)
                    vectors = np.matmul(use[:, None, :], space.basis[np.maximum(place[at], 0)])[:, 0]
                    near = vectors @ space.passages.T >= LIKENESS * np.sqrt(every[some])[:, None]
                    for k, passage in np.argwhere(near).tolist():
                        item = int(space.items[passage])
                        reach = len(self.words[item])
                        yield int(row[some[k]]), item, int(start[some[k]]) - reach, int(stop[k]) + reach


def latent_space(spark: SparkSession, weights: np.ndarray, passages: list[tuple[int, np.ndarray]]) -> LatentSpace:
    """The space of ``passages``, each the place of its item and its word hashes."""
    rows = []
    for _, part in passages:
        terms, first, times = np.unique((part >> np.uint64(64 - TERM_BITS)).astype(np.int64), return_index=True, return_counts=True)
        value = weights[(part[first] >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] * times
        rows.append((terms, value / (np.linalg.norm(value) or 1.0)))
    vocabulary = np.unique(np.concatenate([terms for terms, _ in rows]))
    table = spark.createDataFrame([(t.tolist(), v.astype(float).tolist()) for t, v in rows], "terms array<long>, weights array<double>")
    basis = latent_basis(table, vocabulary)
    places = np.full(1 << TERM_BITS, -1, np.int16)
    places[vocabulary] = np.arange(len(vocabulary))
    vectors = np.stack([v @ basis[places[t]] for t, v in rows])
    return LatentSpace(places, basis.astype(np.float32), vectors.astype(np.float32), np.array([k for k, _ in passages]))


def _blocks(items: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Runs of whole items whose passages fill ``SPACES_PER_INDEX`` spaces; a longer item is a run of its own."""
    block, held = [], 0
    for item in items:
        count = -(-len(item[1]) // PASSAGE)
        if block and held + count > SPACES_PER_INDEX * DIMENSIONS:
            yield block
            block, held = [], 0
        block.append(item)
        held += count
    if block:
        yield block


def passage_indexes(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", answer: str | None = None) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's items, each of bounded size, so that any benchmark fits a task's memory.

    An item is whole in one index, and only an item of more than
    ``SPACES_PER_INDEX * DIMENSIONS`` passages makes its index larger.
    ``answer`` may name a column with an item's answer; else the last quarter
    of its words counts as that. Items without words are left out.
    """
    weights = word_weights(docs, text)
    chosen = benchmark.select(F.col(item).cast("long"), F.col(item_text), F.col(answer) if answer else F.lit(None).cast("string"))
    hashed = lambda value: next((words for b in word_blocks(pa.array([value], pa.string()), BREAKS) for _, words in b.rows()))
    read = ((row[0], hashed(row[1]), hashed(row[2])) for row in chosen.toLocalIterator())
    held = ((name, w, a if len(a) else w[-max(1, len(w) // 4) :]) for name, w, a in read if len(w))
    for block in _blocks(held):
        passages = [(k, part) for k, (_, w, _) in enumerate(block) for part in np.array_split(w, -(-len(w) // PASSAGE))]
        count = -(-len(passages) // DIMENSIONS)
        edges = [len(passages) * k // count for k in range(count + 1)]
        spaces = [latent_space(docs.sparkSession, weights, passages[first:last]) for first, last in pairwise(edges)]
        yield PassageIndex(weights, spaces, [name for name, _, _ in block], [w for _, w, _ in block], [a for _, _, a in block])


def leaked_items(index: PassageIndex, text: Column) -> Column:
    """The benchmark items of ``index`` found in each whole text, with the share of their words in order.

    A null or empty text has none.
    """

    @F.arrow_udf("array<struct<item: long, share: double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("share", pa.float64())]))
        for batch in lean(batches):
            yield pa.array(index.search(batch), kind)

    return search(text.cast("binary"))
