"""Streaming scans over one global arrival sequence, parallel within each micro-batch.

A grand running total or count windows over the whole stream have a single
state. Folding it in one stateful task would put every micro-batch in one
task. Instead each micro-batch is an ordinary distributed batch: the block
scan (``operators.ordered``) orders and prefix-sums the batch's rows on many
tasks, and only a one-row carry - the totals, or the open window's partial
- passes from batch to batch.

The carry of batch ``k`` is kept in ``<folder>/carry`` after the batch's
output in ``<folder>/out`` (both with ``runner.write_batch``, which never
deletes: a batch run again after a restart adds an identical attempt and
readers keep one). Batch ``k`` reads the carry of the latest earlier batch,
so a replay reproduces the same output.

Files may arrive out of order. ``in_sequence`` keeps every batch's rows and
how far in the sequence the scan had come after it. A batch with rows from
before that point goes back to the last carry that precedes them all and scans
again from there, late rows included; what was put out since is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.ordered import DEFAULT_ROWS_PER_BLOCK, join_per_key, running_aggregates
from tidewater.operators.running import CROSSING_ROWS_PER_BLOCK, first_crossing, row_ordinal
from tidewater.streaming.runner import latest_batch, read_batches, write_batch


Handler = Callable[[DataFrame, int, int], None]
SCANNED = "after LONG, reached LONG"


def standing_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[Row]:
    """The batches whose output and carry still count, in order: ``batch_id`` and ``reached``.

    A batch continues from the carry of the batch ``after`` and replaces all
    between. There is one small record per micro-batch.
    """
    kept = read_batches(spark, f"{folder}/scanned", SCANNED, with_batch_id=True).collect()
    records = {r["batch_id"]: r for r in kept if before is None or r["batch_id"] < before}
    standing, batch_id = [], max(records, default=-1)
    while batch_id >= 0:
        standing.append(records[batch_id])
        batch_id = records[batch_id]["after"]
    return standing[::-1]


def read_standing(spark: SparkSession, folder: str, out: str, schema: str) -> DataFrame:
    """The output rows of all standing batches, written under ``<folder>/<out>``."""
    ids = [r["batch_id"] for r in standing_batches(spark, folder)]
    return read_batches(spark, f"{folder}/{out}", schema, with_batch_id=True).where(F.col("batch_id").isin(ids)).drop("batch_id")


def in_sequence(folder: str, handle: Handler, columns: Sequence[str], order: str = "seq", may_replace: bool = True) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler that lets ``handle`` see rows in ``order``, whichever batch brought them.

    ``handle(rows, batch_id, before)`` continues from the last carry before
    batch ``before``. Without ``may_replace``, for output that cannot be taken
    back, rows from before the last carry are an error.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = batch.select(*columns).schema
        write_batch(batch.select(*columns), f"{folder}/rows", batch_id)
        rows = latest_batch(spark, f"{folder}/rows", schema, batch_id + 1)
        span = rows.agg(F.min(order).alias("lowest"), F.max(order).alias("highest")).first()
        standing = standing_batches(spark, folder, batch_id)
        kept = [r for r in standing if span["lowest"] is None or r["reached"] is None or r["reached"] < span["lowest"]]
        if len(kept) < len(standing):
            if not may_replace:
                raise ValueError(f"rows from {order} {span['lowest']} on arrived after {order} {standing[-1]['reached']}; this output needs them in order")
            rows = read_batches(spark, f"{folder}/rows", schema, with_batch_id=True).where(F.col("batch_id") <= batch_id).drop("batch_id")
            if kept and kept[-1]["reached"] is not None:
                rows = rows.where(F.col(order) > kept[-1]["reached"])
        after = kept[-1]["batch_id"] if kept else -1
        handle(rows, batch_id, after + 1)
        reached = max((x for x in (span["highest"], standing[-1]["reached"] if standing else None) if x is not None), default=None)
        write_batch(spark.createDataFrame([(after, reached)], SCANNED), f"{folder}/scanned", batch_id)

    return run


def require_sequence(batch: DataFrame, folder: str, order: str, batch_id: int) -> None:
    """Fail if ``batch`` has rows from before the end of an earlier batch, which its scan could not place."""
    spark, schema = batch.sparkSession, "reached LONG"
    span = batch.agg(F.min(order).alias("lowest"), F.max(order).alias("highest")).first()
    earlier = latest_batch(spark, f"{folder}/reached", schema, batch_id)
    reached = earlier.first()["reached"] if earlier is not None else None
    if reached is not None and span["lowest"] is not None and span["lowest"] <= reached:
        raise ValueError(f"rows from {order} {span['lowest']} on arrived after {order} {reached}; this stream needs them in order")
    write_batch(spark.createDataFrame([(reached if span["highest"] is None else span["highest"],)], schema), f"{folder}/reached", batch_id)


def _carry(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> Row | None:
    saved = latest_batch(spark, f"{folder}/carry", schema, batch_id)
    return saved.first() if saved is not None else None


def _save_carry(spark: SparkSession, folder: str, schema: StructType, values: tuple, batch_id: int) -> None:
    write_batch(spark.createDataFrame([values], schema), f"{folder}/carry", batch_id)


TOTALS = StructType().add("total_cnt", "long").add("total_value", "double")


def running_totals_above(
    folder: str, threshold: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> Handler:
    """Handler for ``in_sequence``: grand running totals of ``cnt`` and ``value``; rows above ``threshold``."""

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        spark = batch.sparkSession
        prior = _carry(spark, folder, TOTALS, before)
        tc, tv = (prior["total_cnt"], prior["total_value"]) if prior else (0, 0.0)
        scanned = running_aggregates(
            batch.select("seq", "cnt", "value"),
            "seq",
            {"_c": ("sum", "cnt"), "_v": ("sum", "value")},
            rows_per_block=rows_per_block,
        ).select("seq", (F.col("_c") + F.lit(tc)).alias("total_cnt"), (F.col("_v") + F.lit(tv)).alias("total_value"))
        write_batch(scanned.where(F.col("total_cnt") > F.lit(threshold)), f"{folder}/out", batch_id)
        last = batch.agg(F.sum("cnt").alias("c"), F.sum("value").alias("v")).first()
        _save_carry(spark, folder, TOTALS, (tc + (last["c"] or 0), tv + (last["v"] or 0.0)), batch_id)

    return handle


def window_totals_above(folder: str, threshold: int) -> Handler:
    """Handler for ``in_sequence``: running totals over windows, each first merged from its partials."""
    total = running_totals_above(folder, threshold)

    def handle(partials: DataFrame, batch_id: int, before: int) -> None:
        windows = partials.groupBy(F.col("window_end_ms").alias("seq")).agg(F.sum("cnt").alias("cnt"), F.sum("value").alias("value"))
        total(windows, batch_id, before)

    return handle


OPEN_WINDOW = (
    StructType()
    .add("window_no", "long")
    .add("rows", "long")
    .add("cnt", "long")
    .add("ts_ms", "long")
    .add("value", "double")
)
FULL_WINDOW = StructType([field for field in OPEN_WINDOW if field.name != "rows"])


def count_windows(
    folder: str, n: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> Handler:
    """Handler for ``in_sequence``: full count windows of ``n`` rows over the whole stream.

    The open (short) window is the carry; it is merged into the batch's
    first window, and the batch's own short tail becomes the next carry.
    Output rows: ``window_no, cnt, ts_ms, value``.
    """

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        spark = batch.sparkSession
        prior = _carry(spark, folder, OPEN_WINDOW, before)
        w0, held = (prior["window_no"], prior["rows"]) if prior else (0, 0)
        if batch.isEmpty():
            write_batch(spark.createDataFrame([], FULL_WINDOW), f"{folder}/out", batch_id)
            if prior:
                _save_carry(spark, folder, OPEN_WINDOW, tuple(prior[c] for c in OPEN_WINDOW.names), batch_id)
            return
        ranked = row_ordinal(batch.select("seq", "cnt", "ts_ms", "value"), None, "seq", "_rank", rows_per_block)
        position = F.col("_rank") + F.lit(held)
        windows = ranked.groupBy((F.lit(w0) + F.floor(position / F.lit(n))).cast("long").alias("window_no")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("cnt").alias("cnt"),
            F.min("ts_ms").alias("ts_ms"),
            F.sum("value").alias("value"),
        )
        if prior and held:
            carried = spark.createDataFrame(
                [(w0, held, prior["cnt"], prior["ts_ms"], prior["value"])], OPEN_WINDOW
            )
            windows = windows.unionByName(carried).groupBy("window_no").agg(
                F.sum("rows").alias("rows"),
                F.sum("cnt").alias("cnt"),
                F.min("ts_ms").alias("ts_ms"),
                F.sum("value").alias("value"),
            )
        windows = windows.persist()
        write_batch(windows.where(F.col("rows") == F.lit(n)).drop("rows"), f"{folder}/out", batch_id)
        tail = windows.where(F.col("rows") < F.lit(n)).collect()
        if tail:
            t = tail[0]
            carry = (t["window_no"], t["rows"], t["cnt"], t["ts_ms"], t["value"])
        else:
            last = windows.agg(F.max("window_no")).first()[0]
            carry = ((last + 1) if last is not None else w0, 0, 0, None, 0.0)
        windows.unpersist()
        _save_carry(spark, folder, OPEN_WINDOW, carry, batch_id)

    return handle


def cascaded_count_windows(
    folder: str, sizes: Sequence[int], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> Handler:
    """Handler for ``in_sequence``: count windows over the stream, fed into further count windows.

    Level ``k`` lives in ``<folder>/level<k>`` and keeps its own open window.
    The windows that a batch fills at one level are the next level's batch,
    in the order of their numbers.
    """
    levels = [(f"{folder}/level{k}", count_windows(f"{folder}/level{k}", n, rows_per_block)) for k, n in enumerate(sizes)]

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        for level, fill in levels:
            fill(batch, batch_id, before)
            filled = latest_batch(batch.sparkSession, f"{level}/out", FULL_WINDOW, batch_id + 1)
            batch = filled.withColumnRenamed("window_no", "seq")

    return handle


# ---- keyed scans with few keys --------------------------------------------
#
# Shards, value buckets and partial counts are few but each can hold a large
# share of the rows. Their carry is a small per-key table, saved whole for
# every batch; the batch itself is ordered per (key, block) on many tasks.


def _keyed_carry(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    saved = latest_batch(spark, f"{folder}/carry", schema, batch_id)
    return saved if saved is not None else spark.createDataFrame([], schema)


def _save_keyed_carry(carry: DataFrame, folder: str, batch_id: int) -> None:
    write_batch(carry, f"{folder}/carry", batch_id)


def keyed_ordinals(folder: str, key: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Handler:
    """Handler for ``in_sequence``: rows numbered from 0 per ``key`` across the whole stream."""
    schema = StructType().add(key, "integer").add("seen", "long")

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        spark = batch.sparkSession
        prior = _keyed_carry(spark, folder, schema, before)
        ranked = row_ordinal(batch.select("seq", key), key, "seq", "_rank", rows_per_block)
        out = join_per_key(ranked, prior, key, "seq").select(
            "seq", key, (F.coalesce(F.col("seen"), F.lit(0)) + F.col("_rank")).alias("ordinal")
        )
        write_batch(out, f"{folder}/out", batch_id)
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("seen"))
        merged = prior.unionByName(counts).groupBy(key).agg(F.sum("seen").cast("long").alias("seen"))
        _save_keyed_carry(merged, folder, batch_id)

    return handle


def keyed_count_windows(
    folder: str, key: str, n: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> Handler:
    """Handler for ``in_sequence``: full count windows of ``n`` rows per ``key``; each key's open window is carried."""
    schema = (
        StructType().add(key, "integer").add("window_no", "long").add("rows", "long")
        .add("cnt", "long").add("ts_ms", "long").add("value", "double")
    )

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        spark = batch.sparkSession
        prior = _keyed_carry(spark, folder, schema, before)
        start = prior.select(key, F.col("window_no").alias("_w0"), F.col("rows").alias("_held"))
        ranked = row_ordinal(batch.select("seq", key, "cnt", "ts_ms", "value"), key, "seq", "_rank", rows_per_block)
        placed = join_per_key(ranked, start, key, "seq").select(
            key,
            (
                F.coalesce(F.col("_w0"), F.lit(0))
                + F.floor((F.col("_rank") + F.coalesce(F.col("_held"), F.lit(0))) / F.lit(n))
            ).cast("long").alias("window_no"),
            "cnt", "ts_ms", "value",
        )
        fresh = placed.groupBy(key, "window_no").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("cnt").alias("cnt"), F.min("ts_ms").alias("ts_ms"), F.sum("value").alias("value")
        )
        windows = (
            fresh.unionByName(prior.where(F.col("rows") > 0))
            .groupBy(key, "window_no")
            .agg(F.sum("rows").alias("rows"), F.sum("cnt").alias("cnt"), F.min("ts_ms").alias("ts_ms"), F.sum("value").alias("value"))
            .persist()
        )
        write_batch(windows.where(F.col("rows") == F.lit(n)).drop("rows"), f"{folder}/out", batch_id)
        # Per key the newest window is the open one; a full newest window
        # leaves an empty open window after it.
        newest = windows.groupBy(key).agg(F.max_by(F.struct("window_no", "rows", "cnt", "ts_ms", "value"), "window_no").alias("w"))
        open_ = newest.select(
            key,
            F.when(F.col("w.rows") == F.lit(n), F.col("w.window_no") + 1).otherwise(F.col("w.window_no")).alias("window_no"),
            F.when(F.col("w.rows") == F.lit(n), F.lit(0)).otherwise(F.col("w.rows")).cast("long").alias("rows"),
            F.when(F.col("w.rows") == F.lit(n), F.lit(0)).otherwise(F.col("w.cnt")).cast("long").alias("cnt"),
            F.when(F.col("w.rows") < F.lit(n), F.col("w.ts_ms")).alias("ts_ms"),
            F.when(F.col("w.rows") == F.lit(n), F.lit(0.0)).otherwise(F.col("w.value")).alias("value"),
        )
        untouched = prior.join(open_.select(key), key, "left_anti")
        _save_keyed_carry(open_.unionByName(untouched), folder, batch_id)
        windows.unpersist()

    return handle


def keyed_first_crossing(
    folder: str,
    key: str,
    threshold: int,
    order: str = "seq",
    then_by: tuple[str, ...] = (),
    rows_per_block: int = CROSSING_ROWS_PER_BLOCK,
) -> Handler:
    """Handler for ``in_sequence``: per ``key``, the first running total whose count exceeds ``threshold``, once.

    Rows are ordered by ``order`` then ``then_by``. The carry per key is the
    running totals and a done flag; keys already done are dropped from later
    batches before any ordering. Output rows: ``key_cnt, <order>, total_cnt,
    earliest_ts_ms, total_value``.
    """
    schema = (
        StructType().add(key, "long").add("total_cnt", "long").add("min_ts", "long")
        .add("total_value", "double").add("done", "boolean")
    )

    def handle(batch: DataFrame, batch_id: int, before: int) -> None:
        spark = batch.sparkSession
        prior = _keyed_carry(spark, folder, schema, before)
        begun, done = prior.where(~F.col("done")), prior.where(F.col("done"))
        rows = join_per_key(batch, done.select(key), key, order, "left_anti").select(key, order, *then_by, "cnt", "ts_ms", "value")
        crossed = first_crossing(
            rows, key, order, threshold, rows_per_block=rows_per_block, then_by=then_by,
            start=begun.withColumnRenamed("min_ts", "earliest"),
        )
        write_batch(
            crossed.select(F.col(key).alias("key_cnt"), order, "total_cnt", F.col("earliest").alias("earliest_ts_ms"), "total_value"),
            f"{folder}/out",
            batch_id,
        )
        fresh = rows.groupBy(key).agg(F.sum("cnt").alias("total_cnt"), F.min("ts_ms").alias("min_ts"), F.sum("value").alias("total_value"))
        totals = begun.drop("done").unionByName(fresh).groupBy(key).agg(
            F.sum("total_cnt").alias("total_cnt"), F.min("min_ts").alias("min_ts"), F.sum("total_value").alias("total_value")
        )
        _save_keyed_carry(totals.withColumn("done", F.col("total_cnt") > F.lit(threshold)).unionByName(done), folder, batch_id)

    return handle
