"""Event-time and clock windows: sliding level counts, top-N per window, tumbling sums.

Windows are epoch-aligned and half-open, ``[end - size, end)`` with ``end`` a
multiple of ``slide``. Sliding counts are computed on panes (slices of
``gcd(size, slide)``): rows are first counted per pane and key, a map-side
partial aggregate, and only those small pane counts are spread over the
windows that cover them - the raw rows are never copied per window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, time_ms: str, delay_ms: int, out: str = "event_time") -> DataFrame:
    """Add ``out``, the event time of epoch-millisecond ``time_ms``, tolerating ``delay_ms`` of disorder.

    On a stream the column carries a watermark trailing the largest seen
    event time by the delay: windows close when it passes their end, and
    rows arriving after that are dropped from them. Batches keep every row.
    """
    timed = df.withColumn(out, F.timestamp_millis(F.col(time_ms)))
    if df.isStreaming:
        timed = timed.withWatermark(out, f"{int(delay_ms)} milliseconds")
    return timed


def floor_div(x: Column, d: int | Column) -> Column:
    """Exact floor division of a BIGINT by a positive integer."""
    dc = F.lit(d) if isinstance(d, int) else d
    return F.call_function("div", x - F.pmod(x, dc), dc)


def window_counts(
    df: DataFrame,
    time_ms: str,
    key: str,
    size_ms: int,
    slide_ms: int,
    end_col: str = "window_end_ms",
    cnt_col: str = "cnt",
) -> DataFrame:
    """Rows per ``key`` in every sliding window; one row per (window end, key) with rows."""
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("size and slide must be positive")
    pane = math.gcd(size_ms, slide_ms)
    t = F.col(time_ms)
    per_pane = df.groupBy(floor_div(t, pane).alias("_pane"), F.col(key)).agg(F.count(F.lit(1)).alias("_n"))
    start = F.col("_pane") * F.lit(pane)
    first_end = (floor_div(start + F.lit(pane - 1), slide_ms) + 1) * F.lit(slide_ms)
    last_end = floor_div(start + F.lit(size_ms), slide_ms) * F.lit(slide_ms)
    spread = per_pane.select(
        F.explode(F.sequence(first_end, last_end, F.lit(slide_ms).cast("long"))).alias(end_col), key, "_n"
    )
    # Cluster on the window end alone: the final count per (end, key) and a
    # later ranking per end then share one exchange.
    return spread.repartition(end_col).groupBy(end_col, key).agg(F.sum("_n").cast("long").alias(cnt_col))


def raw_window_counts(
    df: DataFrame,
    time_ms: str,
    key: str,
    size_ms: int,
    slide_ms: int,
    end_col: str = "window_end_ms",
    cnt_col: str = "cnt",
) -> DataFrame:
    """The same counts from each window's raw rows, with Spark's own sliding ``window``."""
    w = F.window(F.timestamp_millis(F.col(time_ms)), f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return (
        df.groupBy(w.alias("_w"), F.col(key))
        .agg(F.count(F.lit(1)).alias(cnt_col))
        .select(F.unix_millis(F.col("_w.end")).alias(end_col), key, cnt_col)
    )


def top_n_per_window(
    counts: DataFrame,
    n: int,
    window_col: str = "window_end_ms",
    key: str = "vc",
    cnt_col: str = "cnt",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` largest counts per window: count descending, then key ascending."""
    w = Window.partitionBy(window_col).orderBy(F.col(cnt_col).desc(), F.col(key).asc())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def tumbling_sums(
    df: DataFrame,
    clock_ms: str,
    size_ms: int,
    keys: tuple[str, ...] = (),
    count: str = "cnt",
    value: str = "value",
) -> DataFrame:
    """Sum of ``count`` and ``value`` per tumbling window ``[start, start + size)`` (and keys)."""
    start = floor_div(F.col(clock_ms), size_ms) * F.lit(size_ms)
    return (
        df.groupBy(start.alias("window_start_ms"), *keys)
        .agg(F.sum(count).alias("cnt"), F.sum(value).alias("value"))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def on_time_window_counts(
    df: DataFrame, time_ms: str, key: str, watermark_ms: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """Rows per ``key`` and sliding window: ``cnt``, and ``on_time``, those that came before the window closed.

    A window is closed for a row once the row's ``watermark_ms`` has reached
    the window's end; a null watermark closes nothing.
    """
    t = F.col(time_ms)
    first_end = (floor_div(t, slide_ms) + 1) * F.lit(slide_ms)
    last_end = floor_div(t + F.lit(size_ms), slide_ms) * F.lit(slide_ms)
    ends = df.select(key, watermark_ms, F.explode(F.sequence(first_end, last_end, F.lit(slide_ms).cast("long"))).alias("window_end_ms"))
    open_ = F.coalesce(F.col("window_end_ms") > F.col(watermark_ms), F.lit(True))
    return ends.groupBy("window_end_ms", key).agg(F.count(F.lit(1)).alias("cnt"), F.sum(open_.cast("long")).alias("on_time"))


def ranking_changes(counts: DataFrame, n: int, key: str = "vc") -> DataFrame:
    """Ranks whose level or count differs between the rankings by ``on_time`` and by ``cnt``.

    Both rank the ``n`` largest counts per window, ties by smaller ``key``.
    Returns ``window_end_ms, rank``, the old level and count (null where the
    rank was empty) and the new ones.
    """
    order = lambda count: F.row_number().over(Window.partitionBy("window_end_ms").orderBy(F.col(count).desc(), F.col(key).asc()))
    ranked = counts.select(
        "window_end_ms", order("cnt").alias("_new"), order("on_time").alias("_old"), F.struct(F.col(key).alias("key"), F.col("cnt").alias("n")).alias("new"),
        F.when(F.col("on_time") > 0, F.struct(F.col(key).alias("key"), F.col("on_time").alias("n"))).alias("old"),
    )
    nothing = F.lit(None).cast(ranked.schema["new"].dataType)
    places = F.array(
        F.struct(F.col("_new").alias("rank"), F.col("new").alias("new"), nothing.alias("old")),
        F.struct(F.col("_old").alias("rank"), nothing.alias("new"), F.col("old").alias("old")),
    )
    both = ranked.select("window_end_ms", F.inline(places)).where(F.col("rank") <= F.lit(n)).groupBy("window_end_ms", "rank").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "window_end_ms", "rank", F.col("old.key").alias(f"old_{key}"), F.col("old.n").alias("old_cnt"), F.col("new.key").alias(key), F.col("new.n").alias("cnt")
    )
