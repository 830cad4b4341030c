"""Per-key running aggregates on a stream without putting one key's rows in one task.

A stateful fold per key would hand all of a hot key's rows in a micro-batch
to one task. Here the work is split in two stages:

1. Each micro-batch is a plain batch: the block-ordered scan computes every
   row's running values within the batch (many tasks even for one key), and
   a per-key batch summary (the batch's total, first, last, extreme) is
   kept beside the rows.
2. A second streaming query folds only the summaries, one row per key and
   batch, in per-key state (``applyInPandasWithState``), emitting for each
   (key, batch) the values carried in from earlier batches. Batch ids it
   has already folded are skipped, so a batch replayed after a restart is
   counted once.

The answer of a row combines its in-batch value with its (key, batch)
carry. Batches must arrive in arrival order, as the files of a feed do; rows from
before the last batch end the stream with an error.
Kinds are those of ``operators.ordered.running_aggregates`` over scalar
columns.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tidewater.operators.ordered import DEFAULT_ROWS_PER_BLOCK, _block_total, _combine, running_aggregates
from tidewater.streaming.runner import read_batches, to_batches, to_files, write_batch
from tidewater.streaming.sequence import require_sequence


def _summary(batch: DataFrame, key: str, order: str, spec: Mapping[str, tuple[str, Column]]) -> DataFrame:
    return batch.groupBy(key).agg(
        *[_block_total(kind, c, F.col(order)).alias(f"_bt_{name}") for name, (kind, c) in spec.items()]
    )


def _fold_summaries(key, chunks, state: GroupState, kinds: tuple[tuple[str, str, tuple[str, ...]], ...]):
    """Carry per (key, batch): the aggregate over the key's earlier batches.

    A struct maximum arrives as one column per field and is compared as a
    tuple, field by field, as Spark orders structs.
    """
    frames = [c for c in chunks if len(c)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True).sort_values("b", kind="stable")
    width = [max(1, len(fields)) for _, _, fields in kinds]
    if state.exists:
        last_b, *flat = state.get
    else:
        last_b, flat = -1, [None] * sum(width)
    carry, pos = [], 0
    for w, (_, _, fields) in zip(width, kinds):
        part = flat[pos:pos + w]
        carry.append(None if all(x is None for x in part) else (tuple(part) if fields else part[0]))
        pos += w
    out = []
    at = {c: i for i, c in enumerate(df.columns)}
    for row in df.itertuples(index=False, name=None):
        b = int(row[at["b"]])
        if b <= last_b:
            continue
        out.append((b, *_flatten(carry, kinds)))
        for i, (name, kind, fields) in enumerate(kinds):
            if fields:
                parts = tuple(_plain(row[at[f"_bt_{name}__{f}"]]) for f in fields)
                v = None if all(x is None for x in parts) else parts
            else:
                v = _plain(row[at[f"_bt_{name}"]])
            c = carry[i]
            if kind in ("sum", "count"):
                carry[i] = v if c is None else (c if v is None else c + v)
            elif kind == "max":
                carry[i] = v if c is None else (c if v is None else max(c, v))
            elif kind == "min":
                carry[i] = v if c is None else (c if v is None else min(c, v))
            elif kind == "first":
                carry[i] = v if c is None else c
            else:
                carry[i] = v if v is not None else c
        last_b = b
    state.update((last_b, *_flatten(carry, kinds)))
    if out:
        cols = ["b"] + _carry_names(kinds)
        res = pd.DataFrame(out, columns=cols)
        res.insert(0, "_key", key[0])
        yield res


def _plain(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v.item() if hasattr(v, "item") else v


def _flatten(carry, kinds):
    flat = []
    for c, (_, _, fields) in zip(carry, kinds):
        if fields:
            flat.extend(c if c is not None else [None] * len(fields))
        else:
            flat.append(c)
    return flat


def _carry_names(kinds):
    names = []
    for name, _, fields in kinds:
        names.extend([f"_cy_{name}__{f}" for f in fields] if fields else [f"_cy_{name}"])
    return names


def keyed_stream_scan(
    spark: SparkSession,
    src: DataFrame,
    folder: str,
    key: str,
    order: str,
    aggs: Mapping[str, tuple[str, Column | str]],
    inclusive: bool = True,
    files_per_trigger: int | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    on_carries: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame | None:
    """Run both stages over the available input; return every row with its running values.

    With ``on_carries`` a third streaming stage hands each batch of rows,
    with their running values, to ``on_carries(rows, batch_id)`` as soon as
    their carries commit (for incremental sinks), and nothing is returned.
    """
    spec = {name: (kind, F.col(c) if isinstance(c, str) else c) for name, (kind, c) in aggs.items()}

    def stage1(batch: DataFrame, batch_id: int) -> None:
        require_sequence(batch, folder, order, batch_id)
        rows = running_aggregates(batch, order, dict(aggs), [key], inclusive=inclusive, rows_per_block=rows_per_block)
        write_batch(rows.withColumn("b", F.lit(batch_id).cast("long")), f"{folder}/rows", batch_id)
        write_batch(_summary(batch, key, order, spec).withColumn("b", F.lit(batch_id).cast("long")), f"{folder}/summaries", batch_id)

    to_batches(src, folder, "stage1", stage1)

    empty = spark.createDataFrame([], src.schema)
    summary_schema: StructType = _summary(empty, key, order, spec).withColumn("b", F.lit(0).cast("long")).schema
    row_schema: StructType = (
        running_aggregates(empty, order, dict(aggs), [key], inclusive=inclusive).withColumn("b", F.lit(0).cast("long")).schema
    )
    kinds, flat_cols, carry_fields = [], [key, "b"], []
    for name, (kind, _) in spec.items():
        dtype = summary_schema[f"_bt_{name}"].dataType
        fields = tuple(dtype.names) if isinstance(dtype, StructType) else ()
        kinds.append((name, kind, fields))
        if fields:
            flat_cols += [F.col(f"_bt_{name}.{f}").alias(f"_bt_{name}__{f}") for f in fields]
            carry_fields += [f"_cy_{name}__{f} {dtype[f].dataType.simpleString()}" for f in fields]
        else:
            flat_cols.append(f"_bt_{name}")
            carry_fields.append(f"_cy_{name} {dtype.simpleString()}")
    kinds = tuple(kinds)

    def carried_value(name, fields):
        if not fields:
            return F.col(f"_cy_{name}")
        parts = [F.col(f"_cy_{name}__{f}") for f in fields]
        present = functools.reduce(lambda a, b: a | b, [p.isNotNull() for p in parts])
        return F.when(present, F.struct(*[p.alias(f) for p, f in zip(parts, fields)]))

    def answers():
        return [_combine(kind, carried_value(name, fields), F.col(name)).alias(name) for name, kind, fields in kinds]

    key_type = summary_schema[key].dataType.simpleString()
    carry_schema = ", ".join([f"_key {key_type}", "b long", *carry_fields])
    summaries = spark.readStream.schema(StructType(list(summary_schema.fields)).add("batch_id", "long").add("attempt", "string"))
    if files_per_trigger:
        summaries = summaries.option("maxFilesPerTrigger", files_per_trigger)
    carries = (
        summaries.parquet(f"{folder}/summaries/data")
        .select(*flat_cols)
        .groupBy(key)
        .applyInPandasWithState(
            functools.partial(_fold_summaries, kinds=kinds),
            carry_schema,
            ", ".join(["last_b long", *[f.replace("_cy_", "cy_") for f in carry_fields]]),
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    to_files(carries, folder, "carries")
    if on_carries is not None:
        # Third stage: as carries commit, join them with their batches' rows.
        def stage3(carry_batch: DataFrame, batch_id: int) -> None:
            batches = [r[0] for r in carry_batch.select("b").distinct().collect()]
            rows = read_batches(spark, f"{folder}/rows", row_schema).where(F.col("b").isin(batches))
            joined = rows.join(carry_batch.withColumnRenamed("_key", key), [key, "b"], "left")
            on_carries(joined.select(*src.columns, *answers()), batch_id)

        carry_stream = spark.readStream.schema(carry_schema).parquet(f"{folder}/carries")
        to_batches(carry_stream, folder, "stage3", stage3)
        return None
    carried = spark.read.schema(carry_schema).parquet(f"{folder}/carries").withColumnRenamed("_key", key)
    rows = read_batches(spark, f"{folder}/rows", row_schema)
    joined = rows.join(carried, [key, "b"], "left")

    return joined.select(*src.columns, *answers())


def _fold_ttl(key, chunks, state: GroupState, ttl_ms: int):
    """Per (sensor, batch): the state carried in (value, and whether it expired at the batch's first row)."""
    frames = [c for c in chunks if len(c)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True).sort_values("b", kind="stable")
    v, t_last, last_b = state.get if state.exists else (None, None, -1)
    ttl_us = ttl_ms * 1000
    out = []
    at = {c: i for i, c in enumerate(df.columns)}
    for row in df.itertuples(index=False, name=None):
        b = int(row[at["b"]])
        if b <= last_b:
            continue
        first_us, last_us = int(row[at["first_us"]]), int(row[at["last_us"]])
        reset_seq, hi_seq, hi_vc = (_plain(row[at[c]]) for c in ("reset_seq", "hi_seq", "hi_vc"))
        expired = t_last is not None and first_us - t_last >= ttl_us
        out.append((b, v, expired))
        if reset_seq is not None:
            v = hi_vc if hi_seq is not None and hi_seq >= reset_seq else None
        elif expired:
            v = hi_vc
        elif hi_vc is not None:
            v = hi_vc
        v = None if v is None else int(v)
        t_last, last_b = last_us, b
    state.update((v, t_last, last_b))
    if out:
        res = pd.DataFrame(out, columns=["b", "v_in", "expired"])
        res["v_in"] = res["v_in"].astype("Int32")
        res.insert(0, "_key", key[0])
        yield res


def ttl_stream_scan(
    spark: SparkSession,
    src: DataFrame,
    folder: str,
    key: str,
    value: str,
    order: str,
    clock: str,
    ttl_ms: int,
    keep_above: int,
    out: str = "last_high",
    files_per_trigger: int | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """The expiring last-high-level state of ``operators.running.last_high_with_ttl`` on a stream, in two stages.

    Stage 1 answers each micro-batch as if the state were empty at its start
    (block scan) and summarises each key's batch: first and last arrival,
    the latest gap of the TTL inside the batch, and the latest high level.
    Stage 2 folds those summaries into per-key state (value and last access).
    Only the key's own next row can tell that its value has expired, because
    another feed may start at an earlier clock time; so no shared watermark
    clears state, and a silent key keeps its one small row. A row then
    takes the carried value only when no gap inside the batch cut it off,
    the carried state had not expired, and no high level came earlier in
    the batch.
    """
    from tidewater.operators.running import last_high_with_ttl

    cols = list(src.columns)

    def stage1(batch: DataFrame, batch_id: int) -> None:
        require_sequence(batch, folder, order, batch_id)
        answered = last_high_with_ttl(
            batch, key, value, order, clock, ttl_ms, keep_above, out="_in_high", rows_per_block=rows_per_block,
            reset_col="_in_reset",
        ).withColumn("b", F.lit(batch_id).cast("long"))
        write_batch(answered, f"{folder}/rows", batch_id)
        high = F.when(F.col(value) > F.lit(keep_above), F.struct(F.col(order).alias("s"), F.col(value).alias("v")))
        clk = F.unix_micros(F.col(clock))
        summary = answered.groupBy(key).agg(
            F.min_by(clk, F.col(order)).alias("first_us"),
            F.max_by(clk, F.col(order)).alias("last_us"),
            F.max("_in_reset").alias("reset_seq"),
            F.max(high).alias("hi"),
        )
        write_batch(
            summary.select(
                key, F.lit(batch_id).cast("long").alias("b"), "first_us", "last_us", "reset_seq",
                F.col("hi.s").alias("hi_seq"), F.col("hi.v").alias("hi_vc"),
            ),
            f"{folder}/summaries",
            batch_id,
        )

    to_batches(src.where(F.col(value).isNotNull()), folder, "stage1", stage1)

    key_type = src.schema[key].dataType.simpleString()
    order_type = src.schema[order].dataType.simpleString()
    value_type = src.schema[value].dataType.simpleString()
    summary_schema = (
        f"{key} {key_type}, b long, first_us long, last_us long, reset_seq {order_type}, "
        f"hi_seq {order_type}, hi_vc {value_type}, batch_id long, attempt string"
    )
    carry_schema = f"_key {key_type}, b long, v_in {value_type}, expired boolean"
    carries = (
        spark.readStream.schema(summary_schema)
        .parquet(f"{folder}/summaries/data")
        .groupBy(key)
        .applyInPandasWithState(
            functools.partial(_fold_ttl, ttl_ms=ttl_ms),
            carry_schema,
            f"v {value_type}, t_last long, last_b long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    to_files(carries, folder, "carries")
    carried = spark.read.schema(carry_schema).parquet(f"{folder}/carries").withColumnRenamed("_key", key)
    row_schema = (
        StructType(list(src.schema.fields))
        .add("_in_high", src.schema[value].dataType)
        .add("_in_reset", src.schema[order].dataType)
        .add("b", "long")
    )
    rows = read_batches(spark, f"{folder}/rows", row_schema)
    joined = rows.join(carried, [key, "b"], "left")
    cut = F.col("_in_reset").isNotNull() | F.coalesce(F.col("expired"), F.lit(False))
    answer = F.when(cut, F.col("_in_high")).otherwise(F.coalesce(F.col("_in_high"), F.col("v_in")))
    return joined.select(*cols, answer.alias(out))
