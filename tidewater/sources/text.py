"""Plain text input: one row per line, and records cut from payloads on a delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import split_records
from tidewater.schemas import TEXT_FILE


def text_scan(spark: SparkSession, path: str, streaming: bool = False, line_sep: str = "\n") -> DataFrame:
    """Lines of text files as ``value STRING``, unparsed (tabs and spaces kept).

    The separator is always set explicitly: without it Spark would also end a
    line at a lone CR.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(TEXT_FILE).option("lineSep", line_sep).text(path)


def delimited_file_records(spark: SparkSession, path: str, delimiter: str, streaming: bool = False) -> DataFrame:
    """Records of text files cut at every ``delimiter`` (any string), as ``value``.

    Empty records between delimiters are kept and an empty piece after the
    last delimiter is not a record. With a line-feed delimiter one CR ending
    a record is removed, the unterminated last record's too.
    """
    lines = text_scan(spark, path, streaming=streaming, line_sep=delimiter)
    if delimiter == "\n":
        lines = lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))
    return lines


def delimited_records(
    df: DataFrame,
    payload: str,
    delimiter: str,
    keep: tuple[str, ...] = (),
    pos_col: str = "pos",
    record_col: str = "record",
) -> DataFrame:
    """One row per record of each payload, with its 0-based position.

    Works on batches and streams alike: it is a per-row explode.
    """
    return df.select(*keep, F.posexplode(split_records(F.col(payload), delimiter)).alias(pos_col, record_col))
