"""Scratch tables and bounded samples shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir


def documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared scratch space and read it again.

    Later steps start from these files: lineage stays short, and a lost
    executor costs only the tasks it was running.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fold(key: str, parts: int):
    """A stable fold number of each row: crc32 of the key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``frame``, those with the smallest hashes of ``key``, and so alike in every run.

    The number of rows tells how small the hashes of the sample must be, so
    that little more than the sample itself is sorted.
    """
    count = frame.count()
    drawn = F.xxhash64(key)
    if count > 2 * rows:
        share = (1.2 * rows + 100) / count
        frame = frame.filter(drawn <= int((2 * min(share, 1.0) - 1) * (2**63 - 1)))
    return frame.orderBy(drawn, key).limit(rows)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file as bytes, which travel with the tasks; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()
