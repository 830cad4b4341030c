"""Word counts over text lines: totals, and running counts per occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens
from tidewater.operators.ordered import DEFAULT_ROWS_PER_BLOCK, running_aggregates


def tokens(df: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``*keep, pos, word``: one row per space-separated token of each line."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(text))).alias("pos", "word"))


def word_totals(df: DataFrame, text: str) -> DataFrame:
    """``word, cnt`` over all lines; partially aggregated, so frequent words cost no single task."""
    return tokens(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(
    df: DataFrame, text: str, order: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Per token in arrival order (``order``, then position), the word's count so far.

    Frequent words are cut into blocks of lines by the block-ordered scan.
    """
    t = tokens(df, text, keep=(order,))
    counted = running_aggregates(t, order, {"cnt": ("count", F.lit(1))}, ["word"], rows_per_block=rows_per_block, then_by=["pos"])
    return counted.select(order, "pos", "word", "cnt")
