"""Exact highest inner products by reading sorted lists, without random access.

Vectors lie in blocks. A block has one list per component, sorted by value,
and its lists are read from both ends inwards. What has been read of a vector
gives a part of its score; an unread component lies between the two values
last read in its list, which bounds the rest from below and above. Reading
stops when few vectors can still be among a query's best; only their full
scores are then worked out. The best of all blocks are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import save

BLOCK_ROWS = 1 << 14
QUERIES_AT_ONCE = 64
OPEN_SHARES = (1 / 4, 1 / 8, 1 / 16, 0)
FEW = 1 / 64


class SortedLists:
    """The lists of one block of integer vectors, read from both ends."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.seen = np.zeros(vectors.shape)
        self.unread = np.ones(vectors.shape)
        self.depth = 0
        self.low = self.high = np.zeros(vectors.shape[1])

    def read_until(self, share: float) -> None:
        """Read on until only the middle ``share`` of every list is unread."""
        rows, width = self.vectors.shape
        depth = rows - rows // 2 if share == 0 else int(rows * (1 - share) / 2)
        for places in (self.order[self.depth : depth], self.order[rows - depth : rows - self.depth]):
            values = np.take_along_axis(self.vectors, places, 0)
            np.put_along_axis(self.seen, places, values, 0)
            np.put_along_axis(self.unread, places, 0, 0)
        if depth:
            ends = np.take_along_axis(self.vectors, self.order[[depth - 1, rows - depth]], 0).astype(float)
            self.low, self.high = ends.min(0), ends.max(0)
        else:
            self.low, self.high = self.vectors.min(0).astype(float), self.vectors.max(0).astype(float)
        self.depth = depth

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each query can have with each vector."""
        known = queries @ self.seen.T
        ends = queries * self.low, queries * self.high
        return known + np.minimum(*ends) @ self.unread.T, known + np.maximum(*ends) @ self.unread.T


def best_of_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Place of each query, with ids and scores of its ``k`` best vectors that do not share its id."""
    lists, open_queries = SortedLists(vectors), np.arange(len(queries))
    rounding = 1e-12 * np.abs(queries).astype(float).sum(1) * np.abs(vectors).max(initial=0)
    for share in OPEN_SHARES:
        lists.read_until(share)
        left = []
        for some in np.array_split(open_queries, -(-len(open_queries) // QUERIES_AT_ONCE) or 1):
            lowest, highest = lists.bounds(queries[some].astype(float))
            own = query_ids[some, None] == ids
            lowest[own], highest[own] = -np.inf, -np.inf
            reached = np.partition(lowest, -min(k, len(ids)), 1)[:, -min(k, len(ids))] - 2 * rounding[some]
            possible = (highest >= reached[:, None]) & ~own
            for place, rows in zip(some, possible, strict=True):
                if share and np.count_nonzero(rows) > max(4 * k, FEW * len(ids)):
                    left.append(place)
                    continue
                found = np.flatnonzero(rows)
                scores = vectors[found] @ queries[place]
                best = np.lexsort((ids[found], -scores))[:k]
                yield place, ids[found[best]], scores[best]
        open_queries = np.array(left, np.int64)


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def packed(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of ``vectors(id, vector)`` of about ``block_rows`` rows: ``width``, ``block``, ``ids`` and ``vectors`` as bytes."""
    sizes = vectors.groupBy("width").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = vectors.join(F.broadcast(sizes), "width").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    def pack(table: pa.Table) -> pa.Table:
        ids, values = table["id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy()
        return table.select(["width", "block"]).slice(0, 1).append_column("ids", [[ids.tobytes()]]).append_column("vectors", [[values.tobytes()]])

    return placed.groupBy("width", "block").applyInArrow(pack, "width int, block long, ids binary, vectors binary")


def top_scores(
    rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of components times ``scale`` rounded down. Equal scores rank by
    smaller key. A query with fewer candidates has them all.

    Rows take part if they have a key and a vector without null or non-finite
    components. Vectors meet only those of their own length; empty ones score
    0. Equal rows count once, and rows that share a key are no candidates for
    each other. An empty table gives no rows. Scores must fit 64 bits.
    """
    whole = rows.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    whole = whole.filter("id is not null and vector is not null").withColumn("width", F.size("vector"))
    whole = save(whole.dropDuplicates(["id", "vector"]), "score-vectors")
    blocks = save(packed(whole.drop("asks"), block_rows), "score-blocks")
    asked = save(packed(whole.filter("asks").drop("asks"), block_rows // 16), "score-queries")
    asked = asked.select("width", F.col("block").alias("part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    meetings = blocks.select("width", "block").join(asked.select("width", "part"), "width")
    met = meetings.join(blocks, ["width", "block"]).join(asked, ["width", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["width"])
            queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), row["width"])
            for place, found, scores in best_of_block(vectors, ids, queries, query_ids, k):
                asking = np.full(len(found), query_ids[place])
                yield pa.RecordBatch.from_arrays([pa.array(asking), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    spread = met.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, "width", "block", "part")
    found = save(spread.select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(search, "query_id long, vec_id long, score long"), "score-found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
