"""Declared schemas of the raw tables and of the records the jobs exchange.

Readers always pass these schemas, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Typed sensor readings in arrival order (seq).
READINGS = _schema(
    ("seq", LongType()),
    ("id", StringType()),
    ("ts_ms", LongType()),
    ("vc", IntegerType()),
    ("shard", IntegerType()),
    ("ingest_ts", TimestampType()),
)

# Raw `id,ts,vc` text lines from landing files.
READING_LINES = _schema(
    ("line_id", LongType()),
    ("source_file", StringType()),
    ("received_at", TimestampType()),
    ("value", StringType()),
)

# Raw socket payloads carrying delimited reading records.
STREAM_CHUNKS = _schema(
    ("chunk_id", LongType()),
    ("source", StringType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

# Partial sums (count, earliest time, sum) in arrival order.
MEASUREMENTS = _schema(
    ("seq", LongType()),
    ("cnt", LongType()),
    ("ts_ms", LongType()),
    ("value", DoubleType()),
)

# Message-bus records, shaped as a topic reader returns them.
MESSAGES = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Free-text lines sent to the word counter.
TEXT_LINES = _schema(
    ("line_id", LongType()),
    ("sent_at", TimestampType()),
    ("value", StringType()),
)

# Raw tab-separated phone traffic log lines.
TRAFFIC_LINES = _schema(
    ("line_id", LongType()),
    ("value", StringType()),
)

# A plain text file: one row per line.
TEXT_FILE = _schema(("value", StringType()))

TABLES: dict[str, StructType] = {
    "readings": READINGS,
    "reading_lines": READING_LINES,
    "stream_chunks": STREAM_CHUNKS,
    "measurements": MEASUREMENTS,
    "messages": MESSAGES,
    "text_lines": TEXT_LINES,
    "traffic_lines": TRAFFIC_LINES,
}
