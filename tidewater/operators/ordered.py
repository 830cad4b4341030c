"""Arrival-ordered scans that never put one key's rows into one task.

Ordered logic - running sums, previous values, row numbers, count windows -
is naturally a window ``partitionBy(key).orderBy(seq)``. That sends every row
of a key to a single task, and a hot key (one sensor, one shard, one bucket)
can hold a third of a table. Here a key's rows are instead cut into
contiguous ``order`` ranges ("blocks") of about ``rows_per_block`` rows:

1. ``block_plan`` counts rows and the order range per key (a map-side
   partial aggregate). Keys with more rows than ``rows_per_block`` get
   ``order div width`` as block; all others a single block 0. When no key
   is that large, the scan is a plain per-key window and step 3 is skipped.
2. The window runs per ``(key, block)``: many tasks even for one key.
3. A summary per ``(key, block)`` - a small table - is combined over the
   preceding blocks of its key (a prefix) and joined back as the "carry"
   that turns each in-block value into the whole-key value.

The order column must be integral and unique within a key (``seq``,
``line_id``), and keys must be non-null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
DEFAULT_ROWS_PER_BLOCK = 1 << 21

#: About how many rows a task orders once there are more than one such share per core.
ROWS_PER_TASK = 1 << 19

#: Up to this many heavy keys travel to every task; the rows of more are joined by key and salt.
BROADCAST_KEYS = 10_000
KEY_SALTS = 64

UNBOUNDED = Window.unboundedPreceding


def _block_of(order: Column, width: Column) -> Column:
    # floor(order / width) is non-decreasing in order, so blocks stay
    # contiguous and ordered even where the double quotient rounds.
    return F.floor(order.cast("double") / width.cast("double")).cast("long")


def block_plan(
    df: DataFrame,
    order: str,
    keys: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> tuple[DataFrame, bool]:
    """Add ``_blk`` (contiguous ranges of ``order`` within each key) and tell whether any key was split.

    Runs one small job, the per-key row count, to find keys with more than
    ``rows_per_block`` rows. When there are none every key is one block, and
    callers can use a plain per-key window.
    """
    return _counted_plan(df, order, keys, rows_per_block)[:2]


def _counted_plan(df: DataFrame, order: str, keys: Sequence[str], rows_per_block: int) -> tuple[DataFrame, bool, int]:
    """``block_plan`` with the number of rows, which the same job finds."""
    keys = list(keys)
    o = F.col(order)
    if not keys:
        stats = df.agg(
            F.count(F.lit(1)).alias("n"), F.min(o).alias("lo"), F.max(o).alias("hi")
        ).first()
        if stats["n"] <= rows_per_block:
            return df.withColumn(BLOCK, F.lit(0).cast("long")), False, stats["n"]
        blocks = math.ceil(stats["n"] / rows_per_block)
        width = max(1, math.ceil((float(stats["hi"]) - float(stats["lo"]) + 1.0) / blocks))
        return df.withColumn(BLOCK, _block_of(o, F.lit(width))), True, stats["n"]
    renamed = [f"_bk{i}" for i in range(len(keys))]
    per_key = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(o).alias("_lo"), F.max(o).alias("_hi")
    )
    heavy = (
        per_key.where(F.col("_n") > F.lit(rows_per_block))
        .select(
            *renamed,
            F.greatest(
                F.lit(1.0),
                F.ceil(
                    (F.col("_hi").cast("double") - F.col("_lo").cast("double") + 1.0)
                    / F.ceil(F.col("_n") / F.lit(rows_per_block))
                ),
            ).alias("_w"),
        )
    )
    sizes = per_key.agg(F.sum("_n").alias("rows"), F.count_if(F.col("_n") > F.lit(rows_per_block)).alias("heavy")).first()
    found, count = sizes["heavy"], sizes["rows"] or 0
    if not found:
        return df.withColumn(BLOCK, F.lit(0).cast("long")), False, count
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)]
    if found <= BROADCAST_KEYS:
        joined = df.join(F.broadcast(heavy), cond, "left")
    else:
        # Too many to broadcast: a salt spreads the rows of each key over tasks.
        salts = heavy.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(KEY_SALTS - 1))))
        salt = F.pmod(F.xxhash64(o), F.lit(KEY_SALTS)).cast("int")
        joined = df.withColumn("_row_salt", salt).join(salts, [*cond, F.col("_row_salt") == F.col("_salt")], "left")
        joined = joined.drop("_row_salt", "_salt")
    block = F.coalesce(_block_of(o, F.col("_w")), F.lit(0).cast("long"))
    return joined.withColumn(BLOCK, block).drop(*renamed, "_w"), True, count


def _spread(blocked: DataFrame, keys: Sequence[str], split: bool, rows: int) -> DataFrame:
    """``blocked`` dealt over enough tasks that the rows each one orders do not grow with the table.

    Left to themselves, partitions are merged by their compressed size, and
    ordered rows take many times that in memory.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    by = [*keys, BLOCK] if split else list(keys)
    if not by or tasks <= blocked.sparkSession.sparkContext.defaultParallelism:
        return blocked
    return blocked.repartition(tasks, *by)


def join_per_key(df: DataFrame, table: DataFrame, key: str, order: str, how: str = "left") -> DataFrame:
    """Join the rows of ``df`` with ``table``, which has one row per ``key``, with no key's rows in one task.

    A join on the bare key would shuffle all rows of a hot key together. Up to
    ``BROADCAST_KEYS`` keys travel to every task; with more, a salt drawn from
    ``order`` spreads the rows of each key.
    """
    if table.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        return df.join(F.broadcast(table), key, how)
    salts = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(KEY_SALTS - 1))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(order), F.lit(KEY_SALTS)).cast("int"))
    return salted.join(salts, [key, "_salt"], how).drop("_salt")


def assign_blocks(
    df: DataFrame,
    order: str,
    keys: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``_blk``: contiguous ranges of ``order`` within each key."""
    return block_plan(df, order, keys, rows_per_block)[0]


def in_block(keys: Sequence[str], *order: str | Column) -> Window:
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def over_blocks(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BLOCK)


def before_block(keys: Sequence[str]) -> Window:
    return over_blocks(keys).rowsBetween(UNBOUNDED, -1)


# Aggregate kinds understood by running_aggregates:
#   sum   - running sum (null while nothing is summed)
#   count - running count of rows (0 while none)
#   max / min - running extreme; structs compare field by field
#   first - value of the key's first row
#   last  - value of the latest row in the frame (the column must be non-null)
_KINDS = ("sum", "count", "max", "min", "first", "last")


def _in_frame(kind: str, c: Column, frame: Window) -> Column:
    if kind == "sum":
        return F.sum(c).over(frame)
    if kind == "count":
        return F.count(F.lit(1)).over(frame)
    if kind == "max":
        return F.max(c).over(frame)
    if kind == "min":
        return F.min(c).over(frame)
    if kind == "first":
        return F.first(c).over(frame)
    return F.last(c).over(frame)


def _block_total(kind: str, c: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "first":
        return F.min_by(c, order)
    return F.max_by(c, order)


def _carry(kind: str, c: Column, keys: Sequence[str]) -> Column:
    prior = before_block(keys)
    if kind in ("sum", "count"):
        return F.sum(c).over(prior)
    if kind == "max":
        return F.max(c).over(prior)
    if kind == "min":
        return F.min(c).over(prior)
    if kind == "first":
        return F.first(c).over(over_blocks(keys).rowsBetween(UNBOUNDED, Window.unboundedFollowing))
    return F.lag(c).over(over_blocks(keys))


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + inner
    if kind == "max":
        return F.greatest(carry, inner)
    if kind == "min":
        return F.least(carry, inner)
    if kind == "first":
        return F.coalesce(carry, inner)
    return F.coalesce(inner, carry)


def running_aggregates(
    df: DataFrame,
    order: str,
    aggs: Mapping[str, tuple[str, Column | str]],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per ``aggs`` entry: an aggregate over the key's rows up to each row.

    ``aggs`` maps an output name to ``(kind, column)``. Rows are ordered by
    ``order`` then ``then_by`` (which must make the order unique within a
    key); blocks are cut on ``order`` alone. With ``inclusive`` the frame ends
    at the row itself, otherwise just before it. The result is the same for
    any partitioning and any block size.
    """
    keys = list(keys)
    spec = {name: (kind, F.col(c) if isinstance(c, str) else c) for name, (kind, c) in aggs.items()}
    for kind, _ in spec.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    blocked, split, count = _counted_plan(df, order, keys, rows_per_block)
    sort = [order, *then_by]
    sort_key = F.struct(*[F.col(c) for c in sort]) if then_by else F.col(order)
    frame = in_block(keys, *sort).rowsBetween(UNBOUNDED, 0 if inclusive else -1)
    first_frame = in_block(keys, *sort).rowsBetween(UNBOUNDED, 0)
    rows = _spread(blocked, keys, split, count).select(
        "*",
        *[
            _in_frame(kind, c, first_frame if kind == "first" else frame).alias(f"_in_{name}")
            for name, (kind, c) in spec.items()
        ],
    )
    if not split:
        # Every key is one block: the in-block values are the answers.
        return rows.select(*df.columns, *[F.col(f"_in_{name}").alias(name) for name in spec])
    summary = blocked.groupBy(*keys, BLOCK).agg(
        *[_block_total(kind, c, sort_key).alias(f"_bt_{name}") for name, (kind, c) in spec.items()]
    )
    carry = summary.select(
        *keys,
        BLOCK,
        *[_carry(kind, F.col(f"_bt_{name}"), keys).alias(f"_cy_{name}") for name, (kind, _) in spec.items()],
    )
    joined = rows.join(carry, [*keys, BLOCK])
    out = joined.select(
        *df.columns,
        *[
            _combine(kind, F.col(f"_cy_{name}"), F.col(f"_in_{name}")).alias(name)
            for name, (kind, _) in spec.items()
        ],
    )
    return out
