"""Token counts of flat id files that have no index, found by their end-of-document ids.

Files are read in blocks of equal size. In a block numpy finds all separators
at once; only the first document of a block needs to know how many ids lie
between the last separator before the block and its start. That count comes
from a prefix scan over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.id_files import id_width, open_file, write_flat_ids
from tidewater.llm.tables import save

BLOCK_IDS = 1 << 22


def id_blocks(files: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``path``, ``position`` and ``block`` for each block of ``files(path, position, ids)``."""
    last = F.greatest((F.col("ids") - 1), F.lit(0)) / block_ids
    return files.filter("ids > 0").select("path", "position", F.explode(F.sequence(F.lit(0), last.cast("long"))).alias("block"))


def token_counts(files: DataFrame, separator: int, width: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``document`` (its place over all files, from 0), ``start`` and ``n_tokens``.

    ``files`` has ``path`` without its ending ``.ids``, ``position`` (the
    order of the files) and ``ids`` (the length). A document may run over
    blocks and files; its separator counts as one of its tokens. Ids after
    the last separator form a last, unended document. Empty files add nothing.
    """
    size = int(width[2])
    blocks = save(id_blocks(files, block_ids), "separator-blocks")
    spread = blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism * 4, "path", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, position, block in ((*row,) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            with open_file(f"{path}.ids") as source:
                source.seek(block * block_ids * size)
                ids = np.frombuffer(source.read(block_ids * size), width)
            marks = np.flatnonzero(ids == separator) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([position]), pa.array([block]), pa.array([len(ids)]), pa.array([marks], pa.list_(pa.int64()))],
                ["position", "block", "ids", "ends"],
            )

    found = save(spread.mapInArrow(scan, "position long, block long, ids long, ends array<long>"), "separator-ends")
    sums = found.select("position", "block", "ids", F.size("ends").alias("documents"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    starts = save(_block_starts(sums), "separator-starts")
    placed = found.join(starts, ["position", "block"])
    previous = F.when(F.col("k") > 0, F.col("start") + F.get("ends", F.col("k") - 1)).otherwise(F.col("open"))
    ended = placed.select("*", F.posexplode("ends").alias("k", "end")).select(
        (F.col("documents") + F.col("k")).alias("document"), previous.alias("start"), (F.col("start") + F.col("end") - previous).alias("n_tokens")
    )
    tail = starts.agg(F.max(F.col("start") + F.col("ids")).alias("total"), F.max("after").alias("open"), F.max("documents_after").alias("document"))
    return ended.unionByName(tail.filter("total > open").select("document", F.col("open").alias("start"), (F.col("total") - F.col("open")).alias("n_tokens")))


def _block_starts(sums: DataFrame) -> DataFrame:
    """Per block: ids and documents before it, and where its first document opened.

    The scan runs within each file and then over one row per file.
    """
    running = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda value, order, how=F.sum: F.coalesce(how(value).over(running(order)), F.lit(0))
    inside = Window.partitionBy("position").orderBy("block")
    local = sums.withColumn("before", earlier("ids", inside)).withColumn("earlier", earlier("documents", inside))
    local = local.withColumn("mark", F.col("before") + F.col("last")).withColumn("seen", F.max("mark").over(running(inside)))
    files = local.groupBy("position").agg(F.sum("ids").alias("file_ids"), F.sum("documents").alias("file_documents"), F.max("mark").alias("file_mark"))
    order = Window.orderBy("position")
    files = files.withColumn("file_start", earlier("file_ids", order)).withColumn("file_earlier", earlier("file_documents", order))
    files = files.withColumn("file_seen", earlier(F.col("file_start") + F.col("file_mark"), order, F.max))
    start, opened = F.col("file_start") + F.col("before"), F.coalesce(F.col("file_start") + F.col("seen"), F.col("file_seen"))
    return local.join(files, "position").select(
        "position", "block", start.alias("start"), (F.col("file_earlier") + F.col("earlier")).alias("documents"), opened.alias("open"), F.col("ids"),
        F.coalesce(F.col("file_start") + F.col("mark"), opened).alias("after"), (F.col("file_earlier") + F.col("earlier") + F.col("documents")).alias("documents_after"),
    )


def file_lengths(files: DataFrame, width: str) -> DataFrame:
    """``files(path, position)`` with ``ids``, the number of ids in each file."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for path in batch.column(0).to_pylist():
                with open_file(f"{path}.ids") as source:
                    sizes.append(source.size() // int(width[2]))
            yield batch.append_column("ids", pa.array(sizes, pa.int64()))

    return files.select("path", "position").mapInArrow(measure, "path string, position long, ids long")


def document_token_counts(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of ``docs`` to flat files and count each document's ids there.

    Returns ``key``, ``start`` (ids before it over all files, in the table's
    order) and ``n_tokens``, the end id included. A null text has the end id
    alone. Null and repeated keys have a row each; an empty table has none.
    """
    written = write_flat_ids(docs, tokenizer, end_id, key, text)
    names = written.groupBy("path").agg(F.first("file").alias("position"), F.count("*").alias("documents"))
    earlier = F.coalesce(F.sum("documents").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = save(names.withColumn("before", earlier), "flat-id-files")
    counts = token_counts(file_lengths(files, id_width(tokenizer)), end_id, id_width(tokenizer))
    numbered = written.join(files.select("path", "before"), "path").select("key", (F.col("before") + F.col("document")).alias("document"))
    return numbered.join(counts, "document").select(F.col("key").alias(key), "start", "n_tokens")
