"""Partial sums: merging, salting, and count windows over arrival order.

A partial is ``(cnt, ts_ms, value)``: how many raw values it folds in, the
earliest time it covers and their sum. A raw value is a partial with count
1, so one merge - sum the counts, take the earliest time, sum the values -
serves every stage, in any grouping and any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_BLOCK
from tidewater.operators.running import row_ordinal
from tidewater.session import ship_executor_code


# Windows of so few rows are totalled in the task that reads them.
SMALL_WINDOW = 4


def merge_aggs(count: str = "cnt", time: str = "ts_ms", value: str = "value") -> list[Column]:
    return [
        F.sum(count).alias("cnt"),
        F.min(time).alias("ts_ms"),
        F.sum(value).alias("value"),
    ]


def merge_partials(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partials per key into total count, earliest time and total value."""
    return df.groupBy(*keys).agg(*merge_aggs())


def salted_totals(df: DataFrame, salt_of: str | Column, salts: int = 3) -> DataFrame:
    """Grand totals computed as partials per salt, then merged under one key.

    The salt is derived from a stable row column (a hash of it), so a
    re-executed task assigns every row the same salt.
    """
    src = F.col(salt_of) if isinstance(salt_of, str) else salt_of
    salted = df.withColumn("salt", F.pmod(F.xxhash64(src), F.lit(salts)).cast("int"))
    per_salt = salted.groupBy("salt").agg(F.sum("cnt").alias("cnt"), F.sum("value").alias("value"))
    return per_salt.agg(F.sum("cnt").alias("total_cnt"), F.sum("value").alias("total_value"))


def count_windows(
    df: DataFrame,
    n: int,
    order: str,
    key: str | None = None,
    keep_tail: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Merge every ``n`` consecutive rows (per key, or over all rows) into one partial.

    Window ``w`` holds the rows ranked ``w*n .. w*n+n-1`` in ``order``; a short
    last window is dropped unless ``keep_tail``. Returns ``[key,] window_no,
    rows, cnt, ts_ms, value``. Ranks come from the block-ordered scan, and the
    merge is partially aggregated before its shuffle.
    """
    if n <= 0:
        raise ValueError("window size must be positive")
    ranked = row_ordinal(df, key, order, "_rank", rows_per_block)
    keys = [key] if key else []
    windows = ranked.groupBy(*keys, F.floor(F.col("_rank") / F.lit(n)).cast("long").alias("window_no")).agg(
        F.count(F.lit(1)).alias("rows"), *merge_aggs()
    )
    if not keep_tail:
        windows = windows.where(F.col("rows") == F.lit(n))
    return windows


def fold_windows(index: np.ndarray, cnt: np.ndarray, value: np.ndarray, n: int) -> tuple[tuple, tuple[np.ndarray, ...]]:
    """Fold rows into count windows of ``n``, window ``w`` being index ``w*n`` to ``w*n+n-1``.

    Returns the totals ``(windows, cnt, value)`` of the windows that lie wholly
    in these rows, and window number, rows, count and value of the others.
    """
    window = index // n
    if np.any(window[1:] < window[:-1]):
        order = np.argsort(window, kind="stable")
        window, cnt, value = window[order], cnt[order], value[order]
    first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
    rows = np.diff(np.append(first, len(window)))
    counts, values = np.add.reduceat(cnt, first), np.add.reduceat(value, first)
    full = rows == n
    part = ~full
    return (int(full.sum()), int(counts[full].sum()), float(values[full].sum())), (window[first][part], rows[part], counts[part], values[part])


def _folded_in_tasks(rows: DataFrame, n: int) -> DataFrame:
    """Windows of ``rows(idx, cnt, value)`` totalled where they are read.

    Returns ``window, rows, cnt, value``: parts of windows that a batch of
    rows cuts, and without a window number the totals of a task's whole
    windows, ``rows`` being their number.
    """
    names = ["window", "rows", "cnt", "value"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, counts, values = 0, 0, 0.0
        for batch in (b for b in batches if b.num_rows):
            whole, parts = fold_windows(*(column.fill_null(0).to_numpy(zero_copy_only=False) for column in batch.columns), n)
            windows, counts, values = windows + whole[0], counts + whole[1], values + whole[2]
            if len(parts[0]):
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in parts], names)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([windows]), pa.array([counts]), pa.array([values])], names)

    ship_executor_code(rows.sparkSession)
    return rows.mapInArrow(fold, "window long, rows long, cnt long, value double")


def dense_count_window_totals(rows: DataFrame, n: int, idx: str = "idx") -> DataFrame:
    """Totals of full count windows of ``n`` rows over a dense 0-based index.

    Window ``w`` is ``idx div n``, so no sort is needed. Windows of up to
    ``SMALL_WINDOW`` rows are nearly as many as the rows: each task folds and
    totals those that it holds whole, and only parts of windows, two per batch
    where rows come in index order, are exchanged. Larger windows are groups,
    which Spark folds before their exchange. Rows may come in any order. Null
    counts and values add nothing. Returns ``windows, total_cnt, total_value``.
    """
    if n <= 0:
        raise ValueError("window size must be positive")
    source = rows.where(F.col(idx).isNotNull()).select(F.col(idx).cast("long").alias("idx"), F.col("cnt").cast("long"), F.col("value").cast("double"))
    if n <= SMALL_WINDOW:
        parts = _folded_in_tasks(source, n)
    else:
        parts = source.select(F.call_function("div", "idx", F.lit(n)).alias("window"), F.lit(1).alias("rows"), "cnt", "value")
    windows = parts.groupBy("window").agg(F.sum("rows").alias("rows"), F.sum("cnt").alias("cnt"), F.sum("value").alias("value"))
    totals = F.col("window").isNull()
    return windows.where(totals | (F.col("rows") == F.lit(n))).agg(
        F.coalesce(F.sum(F.when(totals, F.col("rows")).otherwise(1)), F.lit(0)).cast("long").alias("windows"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("total_cnt"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value"),
    )


def cascade_count_windows(
    df: DataFrame,
    sizes: Sequence[int],
    order: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Feed count windows into count windows: level ``k`` merges ``sizes[k]`` partials of level ``k-1``.

    Level-1 windows are numbered densely in arrival order, so each further
    level is a plain grouping of window numbers; short windows are dropped
    at every level. Returns ``window_no, cnt, ts_ms, value``.
    """
    if not sizes:
        raise ValueError("at least one window size is needed")
    level = count_windows(df, sizes[0], order, rows_per_block=rows_per_block).drop("rows")
    for size in sizes[1:]:
        level = (
            level.groupBy(F.floor(F.col("window_no") / F.lit(size)).cast("long").alias("window_no"))
            .agg(F.count(F.lit(1)).alias("_parts"), *merge_aggs())
            .where(F.col("_parts") == F.lit(size))
            .drop("_parts")
        )
    return level


def largest_values(df: DataFrame, col: str, k: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> list:
    """The ``k`` largest values of a unique integral column, largest first.

    An ordered limit merges every partition's top ``k`` in one task, which
    at thousands of partitions is itself a large sort. Instead the values
    are counted per fixed-width range (a partially aggregated grouping of
    at most ``rows / rows_per_block`` ranges, prefix-summed from the top in
    Spark); the top ranges holding ``k`` values bound a filter that reaches
    the Parquet scan, and only that slice is sorted. One row reaches the
    driver.
    """
    if k <= 0:
        return []
    c = F.col(col)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    if stats["n"] == 0:
        return []
    candidates = df
    if stats["n"] > rows_per_block:
        ranges = max(1, stats["n"] // rows_per_block)
        width = max(1, -(-(int(stats["hi"]) - int(stats["lo"]) + 1) // ranges))
        block = F.floor((c - F.lit(int(stats["lo"]))) / F.lit(width)).cast("long")
        # Counts per range, and from the top range down the rows held so far:
        # the cut is the first range at which k rows are held (or the lowest).
        counts = df.groupBy(block.alias("b")).agg(F.count(F.lit(1)).alias("n"))
        held = F.sum("n").over(Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0))
        ranked = counts.select("b", held.alias("held"))
        enough = ranked.where(F.col("held") >= F.lit(k)).agg(F.max("b")).first()[0]
        cut = enough if enough is not None else ranked.agg(F.min("b")).first()[0]
        candidates = df.where(c >= F.lit(int(stats["lo"]) + cut * width))
    return [r[0] for r in candidates.select(col).orderBy(c.desc()).limit(k).collect()]


def window_size_sweep(df: DataFrame, sizes: Sequence[int], order: str) -> DataFrame:
    """Totals of the rows that fall in full count windows, for each window size.

    With ``N`` rows, windows of ``n`` cover the first ``(N div n) * n`` rows in
    ``order``; only the last ``N mod n`` rows form a short window. Those are
    among the ``max(sizes) - 1`` largest ``order`` values, found by
    ``largest_values`` (no global sort); their boundaries become the
    filters of one conditional aggregation. Returns ``window_size, windows, total_cnt,
    total_value``.
    """
    sizes = sorted(set(int(s) for s in sizes))
    if not sizes or sizes[0] <= 0:
        raise ValueError("window sizes must be positive")
    total_rows = df.count()
    last = largest_values(df, order, max(sizes) - 1)
    specs = []
    for n in sizes:
        short = total_rows % n
        # Rows at or past the first row of the short window are left out.
        cutoff = last[short - 1] if short else None
        specs.append((n, total_rows // n, cutoff))
    o = F.col(order)
    aggs = []
    for n, _, cutoff in specs:
        inside = F.lit(True) if cutoff is None else (o < F.lit(cutoff))
        aggs.append(F.sum(F.when(inside, F.col("cnt"))).alias(f"c{n}"))
        aggs.append(F.sum(F.when(inside, F.col("value"))).alias(f"v{n}"))
    totals = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).cast("long").alias("window_size"),
                F.lit(w).cast("long").alias("windows"),
                F.coalesce(F.col(f"c{n}"), F.lit(0)).cast("long").alias("total_cnt"),
                F.coalesce(F.col(f"v{n}"), F.lit(0.0)).cast("double").alias("total_value"),
            )
            for n, w, _ in specs
        ]
    )
    return totals.select(F.inline(rows))
