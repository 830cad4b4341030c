"""Hour-bucketed UTF-8 text files, written exactly once by Spark's commit protocol.

Lines land in ``<path>/bucket=yyyy-MM-dd HH/part-*.txt`` (one folder per
hour, plus any outer ``route=...`` folders). Files roll at a record limit.
Batch writes commit the job as a whole; stream writes commit per
micro-batch through the file sink's log, which readers of the folder honour,
so a restart from the checkpoint neither loses nor repeats lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.session import ship_executor_code

DEFAULT_RECORDS_PER_FILE = 100_000
MANIFEST = "bucket STRING, file STRING, lines BIGINT, bytes BIGINT, first_received TIMESTAMP, last_received TIMESTAMP"


def write_hourly_text(
    df: DataFrame,
    path: str,
    line: str = "line",
    folders: Sequence[str] = ("bucket",),
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
) -> None:
    """Batch write of ``line`` under one folder per value of ``folders`` (outermost first).

    Rows are first gathered by folder, and large folders split over several
    tasks, so the number of files follows the data and not the number of tasks.
    """
    (
        df.select(*folders, line)
        .hint("rebalance", *folders)
        .write.mode("errorifexists")
        .partitionBy(*folders)
        .option("maxRecordsPerFile", records_per_file)
        .option("lineSep", "\n")
        .text(path)
    )


def stream_hourly_text(
    df: DataFrame,
    path: str,
    checkpoint: str,
    line: str = "line",
    folders: Sequence[str] = ("bucket",),
    records_per_file: int = DEFAULT_RECORDS_PER_FILE,
    available_now: bool = True,
) -> StreamingQuery:
    """Streaming file sink of ``line`` in hour folders; exactly once across restarts."""
    writer = (
        df.select(*folders, line)
        .writeStream.format("text")
        .partitionBy(*folders)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", records_per_file)
        .option("lineSep", "\n")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_text(
    spark: SparkSession, path: str, line: str = "line", folders: Sequence[str] = ("bucket",)
) -> DataFrame:
    """Read the committed lines back as ``*folders, line`` (folder values kept as text)."""
    schema = StructType([StructField("value", StringType())] + [StructField(f, StringType()) for f in folders])
    return spark.read.schema(schema).option("lineSep", "\n").text(path).select(*folders, F.col("value").alias(line))


class RollingFile:
    """One open text file of an hour folder, and what the manifest says of it."""

    def __init__(self, folder: str, bucket: str, received):
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        name = f"bucket={bucket}/{uuid.uuid4().hex}.txt"
        files.create_dir(f"{root}/bucket={bucket}", recursive=True)
        self.out = files.open_output_stream(f"{root}/{name}")
        self.entry = {"bucket": bucket, "file": f"{folder}/{name}", "lines": 0, "bytes": 0, "first_received": received, "last_received": received}

    def takes(self, bucket: str, received, seconds: int, size: int) -> bool:
        first = self.entry["first_received"]
        return bucket == self.entry["bucket"] and (received - first).total_seconds() < seconds and self.entry["bytes"] < size

    def write(self, line: str, received) -> None:
        data = line.encode() + b"\n"
        self.out.write(data)
        self.entry |= {"lines": self.entry["lines"] + 1, "bytes": self.entry["bytes"] + len(data), "last_received": received}

    def close(self) -> dict:
        self.out.close()
        return self.entry


def write_rolled_text(lines: DataFrame, folder: str, seconds: int = 60, size: int = 1 << 20) -> DataFrame:
    """Write ``lines(bucket, received_at, value)`` as text files in hour folders, cut by time and size.

    Lines are ordered by ``received_at``, and each task writes a stretch of
    them. A file is closed before a line received ``seconds`` or more after its
    first one, and once it holds ``size`` bytes. A null value is an empty line.
    Returns the manifest, one row per file; a file counts only if the manifest
    that names it is kept, so files of lost or repeated tasks are never read.
    The files are written when the manifest is read: write it down once.
    """
    ship_executor_code(lines.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for bucket, received, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or not current.takes(bucket, received, seconds, size):
                    done += [current.close()] if current else []
                    current = RollingFile(folder, bucket, received)
                current.write(line, received)
        done += [current.close()] if current else []
        if done:
            stamp = pa.timestamp("us", "UTC")
            types = [pa.string(), pa.string(), pa.int64(), pa.int64(), stamp, stamp]
            yield pa.RecordBatch.from_pylist(done, pa.schema(list(zip(done[0], types, strict=True))))

    rows = lines.select("bucket", "received_at", F.coalesce("value", F.lit("")).alias("value"))
    return rows.repartitionByRange("received_at").sortWithinPartitions("received_at").mapInArrow(write, MANIFEST)
