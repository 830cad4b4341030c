"""Synthetic rows built in parallel from their row index, reproducibly from a seed.

Every random field is a function of ``(seed, index)`` only - a 64-bit hash
of both - so reruns, retries and any partitioning give identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def unit_double(seed: int, idx: Column, salt: str = "") -> Column:
    """A double in [0, 1) from the top 53 bits of ``xxhash64(seed, salt, idx)``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), idx)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def unit_int(seed: int, idx: Column, salt: str, n: int) -> Column:
    """An integer in [0, n) from the hash of ``(seed, salt, idx)``."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(salt), idx), F.lit(n)).cast("int")


def synthetic_partials(spark: SparkSession, n: int, seed: int, ts_ms: Column | int = 0) -> DataFrame:
    """``idx, cnt, ts_ms, value``: ``n`` raw partials ``(1, ts_ms, u)`` with ``u`` in [0, 1)."""
    idx = F.col("id")
    ts = ts_ms if isinstance(ts_ms, Column) else F.lit(int(ts_ms))
    return spark.range(0, n).select(
        idx.alias("idx"),
        F.lit(1).cast("long").alias("cnt"),
        ts.cast("long").alias("ts_ms"),
        unit_double(seed, idx, "value").alias("value"),
    )


def synthetic_readings(spark: SparkSession, n: int, seed: int, start_ms: int = 0, step_ms: int = 50, sensors: int = 10, levels: int = 10) -> DataFrame:
    """``idx, id, ts_ms, vc``: ``n`` readings built from their index, ``step_ms`` apart from ``start_ms``."""
    idx = F.col("id")
    return spark.range(0, n).select(
        idx.alias("idx"),
        F.concat(F.lit("s"), unit_int(seed, idx, "id", sensors).cast("string")).alias("id"),
        (F.lit(int(start_ms)) + idx * F.lit(int(step_ms))).alias("ts_ms"),
        unit_int(seed, idx, "vc", levels).alias("vc"),
    )


def synthetic_partials_stream(spark: SparkSession, rate: int, seed: int, timed: bool = False) -> DataFrame:
    """An unbounded stream of raw partials ``(1, ts_ms, u)`` at ``rate`` rows per second.

    ``ts_ms`` is the generation time when ``timed``, else 0.
    """
    src = spark.readStream.format("rate").option("rowsPerSecond", int(rate)).load()
    idx = F.col("value")
    ts = F.unix_millis(F.col("timestamp")) if timed else F.lit(0).cast("long")
    return src.select(
        idx.alias("idx"),
        F.lit(1).cast("long").alias("cnt"),
        ts.alias("ts_ms"),
        unit_double(seed, idx, "value").alias("value"),
    )


def synthetic_readings_stream(spark: SparkSession, rate: int, seed: int, sensors: int = 10, levels: int = 10) -> DataFrame:
    """An unbounded stream of readings at ``rate`` rows per second.

    ``idx`` is the rate source's row number; ``id`` (``s0``..) and ``vc`` are
    functions of seed and idx; ``ts_ms`` is the generation time.
    """
    src = spark.readStream.format("rate").option("rowsPerSecond", int(rate)).load()
    idx = F.col("value")
    return src.select(
        idx.alias("idx"),
        F.concat(F.lit("s"), unit_int(seed, idx, "id", sensors).cast("string")).alias("id"),
        F.unix_millis(F.col("timestamp")).alias("ts_ms"),
        unit_int(seed, idx, "vc", levels).alias("vc"),
    )
