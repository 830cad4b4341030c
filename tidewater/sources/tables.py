"""Declared-schema readers for the raw tables, as batches or as streams.

A table lives either as one Parquet file ``<root>/<name>.parquet`` or as a
folder of Parquet files with that name (always a folder on shared storage).
Streams read the same layout with the file source; a local single-file
table is matched with a file-name filter because the stream source watches
folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _is_single_file(path: str) -> bool:
    """True for a local one-file table; tables on shared storage are folders."""
    if "://" in path and not path.startswith("file:"):
        return False
    local = path[len("file:"):] if path.startswith("file:") else path
    return os.path.isfile(local)


def bounded(reader, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None):
    """A stream reader limited per micro-batch by files or, else, by bytes."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        return reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: every file present or arriving later.

    A micro-batch is bounded by file count or by bytes (at most one of the
    two), which bounds the rows a stateful operator sees per key and batch.
    """
    schema = schema or TABLES[name]
    path = table_path(root, name)
    reader = bounded(spark.readStream.schema(schema), max_files_per_trigger, max_bytes_per_trigger)
    if _is_single_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
