"""Per-key, arrival-ordered operators: running sums, maxima, alerts and expiring state.

Each takes an explicit order column (``seq`` or ``line_id``): a DataFrame has
no arrival order of its own. All are built on ``ordered.running_aggregates``
or the same block/carry scheme, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import (
    BLOCK,
    DEFAULT_ROWS_PER_BLOCK,
    UNBOUNDED,
    block_plan,
    before_block,
    in_block,
    over_blocks,
    running_aggregates,
)


def running_sum(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    out: str,
    first_cols: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Running sum of ``value`` per ``key``, one output per input row.

    Columns in ``first_cols`` are replaced by the key's first row's values, as
    a rolling sum that carries the other fields of the first record.
    """
    aggs = {out: ("sum", value)}
    aggs.update({f"_first_{c}": ("first", c) for c in first_cols})
    res = running_aggregates(df, order, aggs, [key], rows_per_block=rows_per_block)
    for c in first_cols:
        res = res.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return res


def running_argmax(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    carry_cols: Sequence[str],
    out: str = "best",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per row, the key's row so far with the largest ``value``; the newer row wins a tie.

    Adds ``out`` as ``struct(value, order, *carry_cols)`` of the winning row:
    structs compare field by field, so the larger order breaks ties.
    """
    best = F.struct(F.col(value).alias(value), F.col(order).alias(order), *[F.col(c).alias(c) for c in carry_cols])
    return running_aggregates(df, order, {out: ("max", best)}, [key], rows_per_block=rows_per_block)


def with_previous(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    out: str,
    initial: int | float | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the previous row's ``value`` within the key (``initial`` for the first row).

    ``value`` must be non-null; filter missing values out first.
    """
    res = running_aggregates(df, order, {out: ("last", value)}, [key], inclusive=False, rows_per_block=rows_per_block)
    if initial is not None:
        res = res.withColumn(out, F.coalesce(F.col(out), F.lit(initial).cast(df.schema[value].dataType)))
    return res


def jump_alerts(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    threshold: int = 10,
    initial: int = 0,
    prev_col: str = "prev_vc",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous value by more than ``threshold``.

    Rows with a null value are skipped and do not change the previous value;
    a key's first row is compared with ``initial``. A difference of exactly
    ``threshold`` is no alert.
    """
    present = df.where(F.col(value).isNotNull())
    res = with_previous(present, key, value, order, prev_col, initial, rows_per_block)
    diff = F.abs(F.col(value).cast("long") - F.col(prev_col).cast("long"))
    return res.where(diff > F.lit(threshold))


def row_ordinal(
    df: DataFrame,
    key: str | None,
    order: str,
    out: str = "ordinal",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 0 in ``order`` (then ``then_by``), per ``key`` or over the whole table."""
    keys = [key] if key else []
    return running_aggregates(
        df, order, {out: ("count", F.lit(1))}, keys, inclusive=False, rows_per_block=rows_per_block, then_by=then_by
    )


def running_totals_above(
    df: DataFrame,
    order: str,
    threshold: int,
    count: str = "cnt",
    value: str = "value",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Grand running totals of ``count`` and ``value``; keeps every row whose total count exceeds ``threshold``."""
    res = running_aggregates(
        df, order, {"total_cnt": ("sum", count), "total_value": ("sum", value)}, rows_per_block=rows_per_block
    )
    return res.where(F.col("total_cnt") > F.lit(threshold))


#: Only one block per key is ordered to find a crossing, so small blocks cost little and keep tasks small.
CROSSING_ROWS_PER_BLOCK = 1 << 17


def first_crossing(
    df: DataFrame,
    key: str,
    order: str,
    threshold: int,
    count: str = "cnt",
    value: str = "value",
    time: str = "ts_ms",
    rows_per_block: int = CROSSING_ROWS_PER_BLOCK,
    then_by: Sequence[str] = (),
    start: DataFrame | None = None,
) -> DataFrame:
    """Per key, the first row at which the running count exceeds ``threshold``.

    Returns ``key, order, total_cnt, earliest, total_value`` of the prefix that
    ends at that row (``earliest`` is the running minimum of ``time``); keys
    that never exceed it give nothing. Counts are non-negative, so running
    counts never fall: block totals locate the one block where the crossing
    happens, and only that block's rows are ordered. ``start`` may hold the
    totals that keys begin with: ``key, total_cnt, earliest, total_value``, a
    row per key, none above ``threshold``.
    """
    blocked, split = block_plan(df, order, [key], rows_per_block)
    if not split:
        # One block per key: order each key's rows and carry nothing in.
        rows = blocked.select(
            "*",
            F.lit(0).cast("long").alias("_c_cnt"),
            F.lit(None).cast("double").alias("_c_val"),
            F.lit(None).cast(df.schema[time].dataType).alias("_c_min"),
        )
        return _crossing_rows(_after_start(rows, key, start), key, order, threshold, count, value, time, then_by)
    summary = blocked.groupBy(key, BLOCK).agg(
        F.sum(count).alias("_b_cnt"), F.sum(value).alias("_b_val"), F.min(time).alias("_b_min")
    )
    prior = before_block([key])
    prefix = summary.select(
        key,
        BLOCK,
        "_b_cnt",
        F.coalesce(F.sum("_b_cnt").over(prior), F.lit(0)).alias("_c_cnt"),
        F.sum("_b_val").over(prior).alias("_c_val"),
        F.min("_b_min").over(prior).alias("_c_min"),
    )
    crossing = _after_start(prefix, key, start).where(
        (F.col("_c_cnt") <= F.lit(threshold)) & (F.col("_c_cnt") + F.col("_b_cnt") > F.lit(threshold))
    ).drop("_b_cnt")
    rows = blocked.join(crossing, [key, BLOCK])
    return _crossing_rows(rows, key, order, threshold, count, value, time, then_by)


def _after_start(carried: DataFrame, key: str, start: DataFrame | None) -> DataFrame:
    """``carried`` with the totals of ``start`` added to those of earlier blocks."""
    if start is None:
        return carried
    begun = start.select(
        key, F.col("total_cnt").alias("_s_cnt"), F.col("earliest").alias("_s_min"), F.col("total_value").alias("_s_val")
    )
    joined = carried.join(begun, key, "left").withColumns({
        "_c_cnt": F.coalesce(F.col("_s_cnt"), F.lit(0)) + F.col("_c_cnt"),
        "_c_min": F.least("_s_min", "_c_min"),
        "_c_val": F.coalesce(F.col("_s_val") + F.col("_c_val"), F.col("_s_val"), F.col("_c_val")),
    })
    return joined.drop("_s_cnt", "_s_min", "_s_val")


def _crossing_rows(rows, key, order, threshold, count, value, time, then_by):
    """The crossing row of each key, given rows carrying the totals of earlier blocks."""
    upto = in_block([key], order, *then_by).rowsBetween(UNBOUNDED, 0)
    run = rows.select(
        key,
        order,
        *then_by,
        count,
        (F.col("_c_cnt") + F.sum(count).over(upto)).alias("total_cnt"),
        F.least(F.col("_c_min"), F.min(time).over(upto)).alias("earliest"),
        F.when(F.col("_c_val").isNull(), F.sum(value).over(upto))
        .otherwise(F.col("_c_val") + F.sum(value).over(upto))
        .alias("total_value"),
    )
    return run.where(
        (F.col("total_cnt") > F.lit(threshold)) & (F.col("total_cnt") - F.col(count) <= F.lit(threshold))
    ).drop(count)


def last_high_with_ttl(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    clock: str,
    ttl_ms: int = 5000,
    keep_above: int = 5,
    out: str = "last_high",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    reset_col: str | None = None,
) -> DataFrame:
    """Per row, the key's latest earlier ``value > keep_above``, held in state with a time-to-live.

    The state is renewed by every row of the key (reads renew it too), so it
    expires only when a row arrives ``ttl_ms`` or more after the key's
    previous row, by ``clock`` (a TIMESTAMP, compared in microseconds). On
    expiry the state is cleared before the row reads it; after reading, the
    row stores its value if it is above ``keep_above``. Null values are
    skipped entirely.

    As a scan: a row "resets" when its gap to the previous row reaches the
    TTL; the answer is the latest high row before this one, provided no
    reset lies after it (up to and including this row). With ``reset_col``
    the order value of that latest reset (null if none) is added too.
    """
    ttl_us = int(ttl_ms) * 1000
    present = df.where(F.col(value).isNotNull()).withColumn("_clk", F.unix_micros(F.col(clock)))
    blocked, split = block_plan(present, order, [key], rows_per_block)
    w = in_block([key], order)
    prev_clk = F.lag("_clk").over(w)
    high = F.when(F.col(value) > F.lit(keep_above), F.struct(F.col(order).alias("s"), F.col(value).alias("v")))
    stepped = blocked.withColumn(
        "_reset", F.when(prev_clk.isNotNull() & (F.col("_clk") - prev_clk >= F.lit(ttl_us)), F.col(order))
    ).withColumn("_high", high)
    rows = stepped.select(
        "*",
        F.max("_reset").over(w.rowsBetween(UNBOUNDED, 0)).alias("_in_reset"),
        F.max("_high").over(w.rowsBetween(UNBOUNDED, -1)).alias("_in_high"),
    )
    if not split:
        # One block per key: nothing is carried in from earlier blocks.
        high_type = rows.schema["_in_high"].dataType
        joined = rows.select(
            "*",
            F.lit(None).cast("long").alias("_c_reset"),
            F.lit(None).cast("long").alias("_first_reset"),
            F.lit(None).cast(high_type).alias("_c_high"),
        )
        return _ttl_answer(joined, df.columns, out, reset_col)
    # The summary comes from the same windowed rows the final join uses, so
    # both branches share one shuffle of the rows.
    summary = rows.groupBy(key, BLOCK).agg(
        F.min(order).alias("_first"),
        F.min_by("_clk", F.col(order)).alias("_first_clk"),
        F.max_by("_clk", F.col(order)).alias("_last_clk"),
        F.max("_reset").alias("_b_reset"),
        F.max("_high").alias("_b_high"),
    )
    gap_before = summary.select(
        "*", F.lag("_last_clk").over(over_blocks([key])).alias("_prev_last_clk")
    ).withColumn(
        "_first_reset",
        F.when(
            F.col("_prev_last_clk").isNotNull() & (F.col("_first_clk") - F.col("_prev_last_clk") >= F.lit(ttl_us)),
            F.col("_first"),
        ),
    )
    prior = before_block([key])
    carry = gap_before.select(
        key,
        BLOCK,
        "_first_reset",
        F.max(F.greatest("_b_reset", "_first_reset")).over(prior).alias("_c_reset"),
        F.max("_b_high").over(prior).alias("_c_high"),
    )
    return _ttl_answer(rows.join(carry, [key, BLOCK]), df.columns, out, reset_col)


def _ttl_answer(joined: DataFrame, columns: list[str], out: str, reset_col: str | None = None) -> DataFrame:
    """The latest high value before each row, unless a reset came after it."""
    last_reset = F.greatest("_c_reset", "_first_reset", "_in_reset")
    best = F.greatest("_c_high", "_in_high")
    answer = F.when(best.isNotNull() & (last_reset.isNull() | (best["s"] >= last_reset)), best["v"])
    extra = [last_reset.alias(reset_col)] if reset_col else []
    return joined.select(*columns, answer.alias(out), *extra)


def watermark_marks(
    df: DataFrame,
    order: str,
    time_ms: str,
    delay_ms: int,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``watermark_ms`` (largest earlier ``time_ms`` minus ``delay_ms``) and ``behind``.

    The watermark of a row is derived from the rows that arrived before it,
    so the first row has none; a row is behind when its own time is below it.
    """
    res = running_aggregates(df, order, {"_max_before": ("max", time_ms)}, inclusive=False, rows_per_block=rows_per_block)
    wm = F.col("_max_before") - F.lit(delay_ms)
    return res.withColumn("watermark_ms", wm).withColumn(
        "behind", F.coalesce(F.col(time_ms) < F.col("watermark_ms"), F.lit(False))
    ).drop("_max_before")
