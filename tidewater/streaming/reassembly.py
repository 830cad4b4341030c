"""Whole records from socket reads that break anywhere.

A line's number is the count of line feeds before it, so the pieces of one
line, which several reads may hold, meet by that number. The count is a
block-ordered scan and the pieces are grouped by source and line: no source
has to pass through one task.

What a source leaves unfinished travels from batch to batch as one row that
stands for all its joined reads. Reads that arrive before an earlier one are
kept beside it until the gap closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import running_aggregates
from tidewater.streaming.runner import latest_batch, read_batches, to_batches, write_batch

RECORDS = "source STRING, record_no LONG, record STRING, first_read LONG, last_read LONG"
# ``reads`` and ``lines`` are the reads and finished lines that a row stands for, apart from those in its text.
PENDING = ("source", "read_no", "reads", "lines", "first_read", "text")


def counted_reads(rows: DataFrame) -> DataFrame:
    """Pending rows with their pieces, the number of their first line, and whether all earlier reads are there."""
    rows = rows.withColumn("_pieces", F.split("text", "\n", -1))
    fed = F.size("_pieces") - 1
    scanned = running_aggregates(
        rows, "read_no", {"_reads": ("sum", "reads"), "_lines": ("sum", F.col("lines") + fed)}, keys=["source"]
    )
    return scanned.withColumn("_line", F.col("_lines") - fed).withColumn("_joined", F.col("_reads") == F.col("read_no") + 1)


def lines_of(joined: DataFrame) -> DataFrame:
    """One row per line of the joined reads; ``closed`` is false for a source's unfinished last line."""
    pieces = joined.select("source", "read_no", "first_read", "_line", F.size("_pieces").alias("_n"), F.posexplode("_pieces").alias("_at", "text"))
    pieces = pieces.select(
        "source", (F.col("_line") + F.col("_at")).alias("record_no"), "text", "first_read", "read_no",
        (F.col("_at") < F.col("_n") - 1).alias("closed"), ((F.col("_at") > 0) & (F.col("_at") < F.col("_n") - 1)).alias("_inner"),
    )
    inner = pieces.where("_inner").select("source", "record_no", "text", "first_read", F.col("read_no").alias("last_read"), "closed")
    # A read that ends with a line feed holds no character of the next line.
    edges = pieces.where("NOT _inner AND (closed OR text <> '')").groupBy("source", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("read_no", "text"))).alias("_parts"),
        F.min("first_read").alias("first_read"), F.max("read_no").alias("last_read"), F.bool_or("closed").alias("closed"),
    )
    return inner.unionByName(edges.withColumn("text", F.array_join("_parts.text", "")).drop("_parts"))


def still_pending(counted: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per source for its joined reads and unfinished line, and the reads that wait for an earlier one."""
    unfinished = lines.where("NOT closed").select("source", "text", "first_read")
    joined = counted.where("_joined").groupBy("source").agg(F.max("read_no").alias("read_no"), F.max("_lines").alias("lines"))
    joined = joined.join(unfinished, "source", "left").withColumn("reads", F.col("read_no") + 1)
    joined = joined.withColumn("text", F.coalesce("text", F.lit("")))
    return joined.select(*PENDING).unionByName(counted.where("NOT _joined").select(*PENDING))


def reassembling(folder: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that keeps finished records and pending rows under ``folder``."""

    def join_reads(batch: DataFrame, batch_id: int) -> None:
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        rows = batch.select(
            "source", "read_no", one.alias("reads"), none.alias("lines"), F.col("read_no").alias("first_read"), F.col("payload").alias("text")
        )
        before = latest_batch(batch.sparkSession, f"{folder}/pending", rows.schema, batch_id)
        counted = counted_reads(rows if before is None else rows.unionByName(before)).persist()
        lines = lines_of(counted.where("_joined"))
        record = F.regexp_replace("text", "\r\\z", "").alias("record")
        write_batch(lines.where("closed").select("source", "record_no", record, "first_read", "last_read"), f"{folder}/records", batch_id)
        write_batch(still_pending(counted, lines), f"{folder}/pending", batch_id)
        counted.unpersist()

    return join_reads


def reassembled_records(reads: DataFrame, folder: str) -> DataFrame:
    """Records of a stream of socket reads ``(source, read_no, payload)``, cut at line feeds wherever reads break.

    ``read_no`` counts a source's reads from 0, each given once; they may
    arrive in any order. Returns ``record_no`` from 0 per source, the record
    without its line feed and one carriage return before it, and the reads
    that hold the first and last character of its line. Empty records are
    kept. A last line without a line feed waits for the next read, also over a
    restart with the same ``folder``. A null payload holds no characters.
    """
    filled = reads.select("source", "read_no", F.coalesce("payload", F.lit("")).alias("payload"))
    to_batches(filled, folder, "reads", reassembling(folder))
    return read_batches(reads.sparkSession, f"{folder}/records", RECORDS)
