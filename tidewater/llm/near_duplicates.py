"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Two permutations make a whole signature: the first scatters the shingles over
a fixed domain, the second gives each place a value, and coordinate k reads
that second permutation shifted by k places. Bands of coordinates propose
pairs; a pair is linked only if its full shingle sets are similar enough.

Documents with equal shingle sets form one class and travel as one row. In
each band bucket every class is first compared with one head class, so a
bucket of m classes costs m comparisons and not m * m. Classes with too much
text of their own to be linked at all drop out before that. What is then still
apart is compared exactly: in a small bucket pair by pair, and in a large one
the classes outside its largest component, in blocks, with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.memory import lean
from tidewater.llm.tables import save
from tidewater.llm.words import BASE, mixed, word_blocks

DOMAIN = 1 << 20
BAND_ROWS = 4
MISSED_LINKS = 1e-5
SMALL_BUCKET = 64
CLASSES_PER_BLOCK = 2000


def band_count(percent: int) -> int:
    """Bands that miss a link of just ``percent`` similarity with chance ``MISSED_LINKS``."""
    agree = (percent / 100) ** BAND_ROWS
    return 1 if agree >= 1 else math.ceil(math.log(MISSED_LINKS) / math.log(1 - agree))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(BASE) + words[k : k + len(runs)]
    runs = mixed(runs)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


class CirculantMinHash:
    """Signatures of ``coordinates`` values from one scattering and one shifted permutation."""

    def __init__(self, coordinates: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(DOMAIN).astype(np.int32)
        ranks = rng.permutation(DOMAIN).astype(np.int32)
        self.shifted = sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.scatter[(shingles & np.uint64(DOMAIN - 1)).astype(np.int64)]
        parts = (self.shifted[places[k : k + 8192]].min(0) for k in range(0, len(places), 8192))
        return reduce(np.minimum, parts)


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(BASE) + rows[:, k])
    return keys.view(np.int64)


def signed(docs: DataFrame, key: str, text: str, size: int, bands: int) -> DataFrame:
    """Per row: its key, shingle count, a 128-bit name of its shingle set, and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands * BAND_ROWS)
        for batch in lean(batches):
            counts, names, keys = [], [], []
            for block in word_blocks(batch.column(1)):
                for _, words in block.rows():
                    shingles = shingle_set(words, size)
                    counts.append(len(shingles))
                    names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    keys.append(band_keys(hasher.signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "name", "bands"],
            )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(sign, "id long, n long, name binary, bands array<long>")


def _marks(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has every node of ``nodes`` marked, and by chance some others."""
    places = nodes.select(F.pmod("node", F.lit(DOMAIN)).alias("place")).distinct().toPandas()["place"]
    marked = np.zeros(DOMAIN, bool)
    marked[places.to_numpy(np.int64)] = True
    return marked


def shingle_sets(docs: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """``node`` and its sorted shingle hashes as bytes, for the rows ``(node, text)`` marked in ``wanted``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            batch = batch.filter(batch.column(0).is_valid())
            batch = batch.filter(pa.array(wanted[batch.column(0).to_numpy() % DOMAIN]))
            sets = [shingle_set(words, size).tobytes() for block in word_blocks(batch.column(1)) for _, words in block.rows()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.mapInArrow(collect, "node long, shingles binary")


def linkable_nodes(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes that share ``percent`` of their shingles with other nodes of ``sets``, taken together.

    Any link needs that much, so a node with more text of its own has none.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(shingles.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)], ["node", "shingle"])

    rows = sets.mapInArrow(spread, "node long, shingle long")
    shared = rows.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    counts = rows.join(shared.select("shingle"), "shingle").groupBy("node").agg(F.count("*").alias("shared"))
    sizes = sets.select("node", (F.length("shingles") / 8).alias("n"))
    return counts.join(sizes, "node").filter(100 * F.col("shared") >= percent * F.col("n")).select("node").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have ``100 * common >= percent * union``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .filter(
            100 * F.least(F.length("left"), F.length("right"))
            >= percent * F.greatest(F.length("left"), F.length("right"))
        )
        .select("a", "b", "left", "right")
    )
    return joined.mapInArrow(confirm, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by ``percent`` or more similarity of their ``size``-word shingles.

    Returns one row per input row: ``key``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest key reachable over links) and
    ``kept`` (true where that is the row's own key).

    A null or wordless text has no shingles and is linked with nothing. A text
    with fewer than ``size`` words is one shingle. A null key stays null in
    ``component_id`` and is kept. Rows that repeat a key are one document with
    all their texts and share a component. An empty table gives no rows.
    """
    rows = save(signed(docs, key, text, size, band_count(percent)), "near-duplicate-signatures")
    known = rows.filter("n > 0 and id is not null")
    classes = save(known.groupBy("name").agg(F.min("id").alias("node")), "near-duplicate-classes")
    links = save(_links(docs, key, text, size, percent, known, classes), "near-duplicate-links")
    found = components(links)
    named = save(
        classes.join(found, "node", "left").select("name", F.coalesce("component", "node").alias("component")),
        "near-duplicate-components",
    )
    smallest = rows.join(named, "name", "left").select(
        "id", "n", F.coalesce("component", "id").alias("component")
    )
    return smallest.select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.col("component"))).alias("kept"),
    )


def _links(docs, key, text, size, percent, known, classes) -> DataFrame:
    signed_nodes = known.join(classes, "name").filter("id = node")
    buckets = save(signed_nodes.select("node", F.explode("bands").alias("band")).distinct(), "near-duplicate-bands")
    crowded = save(buckets.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1"), "near-duplicate-buckets")
    members = save(buckets.join(crowded, "band"), "near-duplicate-members")
    texts = docs.select(F.col(key).cast("long").alias("node"), F.col(text).cast("binary").alias("text"))
    sets = save(shingle_sets(texts, size, _marks(members)), "near-duplicate-sets")

    several = members.filter("members > 2")
    linkable = linkable_nodes(sets.join(several.select("node").distinct(), "node", "left_semi"), percent)
    several = save(several.join(save(linkable, "near-duplicate-linkable"), "node").select("band", "node"), "near-duplicate-members")
    heads = save(several.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("members")), "near-duplicate-heads")
    several = save(several.join(heads, "band"), "near-duplicate-members")
    two = members.filter("members = 2").groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    stars = several.filter("node <> head").select("head", "node")
    tested = save(two.select("a", "b").union(stars).distinct(), "near-duplicate-pairs")
    links = save(similar_pairs(tested, sets, percent), "near-duplicate-links")

    component = F.coalesce("component", "node").alias("component")
    placed = save(several.join(components(links), "node", "left").select("band", "members", "node", component), "near-duplicate-placed")
    small, large = placed.filter(F.col("members") <= SMALL_BUCKET), placed.filter(F.col("members") > SMALL_BUCKET)
    other = small.select("band", F.col("node").alias("b"), F.col("component").alias("other"))
    apart = small.withColumnRenamed("node", "a").join(other, "band").filter("a < b and component <> other").select("a", "b")
    apart = save(apart.distinct().join(tested, ["a", "b"], "left_anti"), "near-duplicate-pairs")
    sizes = large.groupBy("band", "component").agg(F.count("*").alias("n"))
    main = save(sizes.groupBy("band").agg(F.max_by("component", "n").alias("main")), "near-duplicate-main")
    outside = large.join(main, "band").filter("component <> main").select("node").distinct()
    against = sets.join(large.select("node").distinct(), "node", "left_semi")
    found = [links, similar_pairs(apart, sets, percent), *_block_links(sets.join(outside, "node", "left_semi"), save(against, "near-duplicate-sets"), percent)]
    return reduce(DataFrame.unionByName, found)


def _block_links(some: DataFrame, sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Links between the sets of ``some`` and all of ``sets``, for a bounded block of ``some`` at a time."""
    for block in batched(save(some, "near-duplicate-outside").toLocalIterator(), CLASSES_PER_BLOCK):
        nodes = np.array([row["node"] for row in block])
        values = [np.frombuffer(row["shingles"], np.uint64) for row in block]
        yield save(sets.mapInArrow(_compare_with(nodes, values, percent), "a long, b long"), "near-duplicate-links")


def _compare_with(nodes: np.ndarray, values: list[np.ndarray], percent: int):
    """Counts what a set has in common with every set of a block by one search in their merged shingles."""
    lengths = np.array([len(v) for v in values])
    merged, owner = np.concatenate(values), np.repeat(np.arange(len(nodes)), lengths)
    order = np.argsort(merged, kind="stable")
    merged, owner = merged[order], owner[order].astype(np.int32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                first = np.searchsorted(merged, own, "left")
                count = np.searchsorted(merged, own, "right") - first
                at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
                common = np.bincount(owner[at], minlength=len(nodes))
                linked = nodes[(100 * common >= percent * (len(own) + lengths - common)) & (nodes != node)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), node)), pa.array(linked)], ["a", "b"])

    return compare
