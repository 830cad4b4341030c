"""Jobs over partial sums: merging, salting, count and tumbling windows, codecs, thresholds."""

from __future__ import annotations

import json
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidewater.functions import codec
from tidewater.functions.render import partial_pair_line
from tidewater.functions.timefmt import utc_hour_bucket
from tidewater.operators.aggregates import (
    cascade_count_windows,
    count_windows,
    dense_count_window_totals,
    merge_partials as merge,
    salted_totals,
    window_size_sweep,
)
from tidewater.operators.messages import decode_partials as decode
from tidewater.operators.ordered import running_aggregates
from tidewater.operators.running import first_crossing, running_totals_above
from tidewater.operators.windows import tumbling_sums
from tidewater.session import work_dir
from tidewater.sources.files import read_hourly_text, write_hourly_text
from tidewater.sources.synthetic import synthetic_partials
from tidewater.sources.tables import read_table
from tidewater.sources.topic import Topic, publish, read_topic, table_schema

log = logging.getLogger(__name__)

GLOBAL_WINDOW = 10          # rows per global count window
CASCADE_SIZES = (2, 2)      # count windows of 2, fed into count windows of 2
BUCKETS = 24                # bucket = int(24 * value)
BUCKET_WINDOW = 10          # rows per keyed count window
TOTAL_THRESHOLD = 10_000    # running grand total emitted above this count
CROSSING_THRESHOLD = 1_000  # per-key first crossing; production consumers use 10,000,000
TUMBLE_MS = 5_000           # tumbling window length
SALTS = 3
PUBLISH_WINDOW = 10         # rows per published pre-aggregated message
SWEEP_SIZES = (1, 2, 5, 10, 20, 50, 100, 1000, 10000)
BENCHMARK_SIZES = (1, 10, 100, 10000)
SEED = 42
PARTIALS_TOPIC = "water-partials"


def measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def merge_partials(spark: SparkSession, root: str) -> DataFrame:
    """Partials merged per count: total count, earliest time, total value."""
    return _merged_by_count(measurements(spark, root))


def _merged_by_count(m: DataFrame) -> DataFrame:
    return merge(m.withColumn("key_cnt", F.col("cnt")), ["key_cnt"]).select(
        "key_cnt",
        F.col("cnt").alias("total_cnt"),
        F.col("ts_ms").alias("earliest_ts_ms"),
        F.col("value").alias("total_value"),
    )


def salted_sum(spark: SparkSession, root: str) -> DataFrame:
    """Grand totals through three salted partials."""
    return salted_totals(measurements(spark, root), "seq", SALTS)


def global_count_windows(spark: SparkSession, root: str, n: int = GLOBAL_WINDOW) -> DataFrame:
    """Every ``n`` consecutive measurements merged; the short tail held back."""
    w = count_windows(measurements(spark, root), n, "seq")
    return w.select("window_no", "cnt", "ts_ms", "value")


def count_window_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Count windows of 2 fed into count windows of 2: totals of 4 consecutive rows."""
    w = cascade_count_windows(measurements(spark, root), CASCADE_SIZES, "seq")
    return w.select("window_no", "cnt", "value")


def _bucketed(m: DataFrame) -> DataFrame:
    # A double-to-int cast truncates toward zero.
    return m.withColumn("bucket", (F.lit(BUCKETS) * F.col("value")).cast("int"))


def keyed_bucket_count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Count windows of 10 measurements per value bucket."""
    w = count_windows(_bucketed(measurements(spark, root)), BUCKET_WINDOW, "seq", key="bucket")
    return w.select("bucket", "window_no", "cnt", "value")


def keyed_count_window_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each per-bucket count window printed as ``(count,sum)``."""
    w = keyed_bucket_count_windows(spark, root)
    return w.select("bucket", "window_no", partial_pair_line(F.col("cnt"), F.col("value")).alias("line"))


def running_total_above(spark: SparkSession, root: str) -> DataFrame:
    """Running grand totals, every one after the count passes 10000."""
    m = measurements(spark, root).select("seq", "cnt", "value")
    return running_totals_above(m, "seq", TOTAL_THRESHOLD).select("seq", "total_cnt", "total_value")


def first_threshold_crossing(spark: SparkSession, root: str, threshold: int = CROSSING_THRESHOLD) -> DataFrame:
    """Per partial count, the first running total whose count exceeds the threshold."""
    m = measurements(spark, root).withColumn("key_cnt", F.col("cnt"))
    res = first_crossing(m, "key_cnt", "seq", threshold)
    return res.select(
        "key_cnt", "seq", "total_cnt", F.col("earliest").alias("earliest_ts_ms"), "total_value"
    )


def tumbling_processing_sum(spark: SparkSession, root: str) -> DataFrame:
    """Count and sum per 5 s tumbling window of the clock column."""
    t = tumbling_sums(measurements(spark, root), "ts_ms", TUMBLE_MS)
    return t.select("window_start_ms", "window_end_ms", "cnt", "value")


def salted_window_grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Salted 5 s window partials merged into one running total, emitted above 10000."""
    m = measurements(spark, root).withColumn("salt", F.pmod(F.xxhash64("seq"), F.lit(SALTS)).cast("int"))
    per_salt = tumbling_sums(m, "ts_ms", TUMBLE_MS, keys=("salt",))
    per_window = per_salt.groupBy("window_end_ms").agg(F.sum("cnt").alias("cnt"), F.sum("value").alias("value"))
    totals = running_aggregates(
        per_window, "window_end_ms", {"total_cnt": ("sum", "cnt"), "total_value": ("sum", "value")}
    )
    return totals.where(F.col("total_cnt") > F.lit(TOTAL_THRESHOLD)).select("window_end_ms", "total_cnt", "total_value")


def encode_partials(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement as a binary message: 8-byte time key, 24-byte value."""
    m = measurements(spark, root)
    return m.select(
        "seq",
        codec.partial_key(F.col("ts_ms")).alias("key"),
        codec.encode_partial(F.col("cnt"), F.col("ts_ms"), F.col("value")).alias("value"),
    )


def partials_codec_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Encode then decode every measurement; the fields come back bit for bit."""
    enc = encode_partials(spark, root)
    v, k = F.col("value"), F.col("key")
    return enc.select(
        "seq",
        codec.read_long(v, 0).alias("cnt"),
        codec.read_long(v, 8).alias("ts_ms"),
        codec.read_double(v, 16).alias("value"),
        codec.read_long(k, 0).alias("key_ts_ms"),
    )


def _windowed_messages(m: DataFrame, n: int) -> DataFrame:
    w = count_windows(m, n, "seq")
    return w.select(
        "window_no",
        codec.partial_key(F.col("ts_ms")).alias("key"),
        codec.encode_partial(F.col("cnt"), F.col("ts_ms"), F.col("value")).alias("value"),
    )


def _window_topic_schema():
    return table_schema(StructField("window_no", LongType()))


def preaggregate_publish(spark: SparkSession, root: str, n: int = PUBLISH_WINDOW, out: str | None = None) -> DataFrame:
    """Count windows of ``n`` published as binary messages; the messages read back."""
    topic = Topic(PARTIALS_TOPIC, path=out or work_dir(spark, "preaggregate_publish"))
    publish(_windowed_messages(measurements(spark, root), n), topic, id_col="window_no")
    return read_topic(spark, topic, schema=_window_topic_schema()).select("window_no", "key", "value")


def preaggregate_and_total(
    spark: SparkSession,
    root: str,
    n: int = PUBLISH_WINDOW,
    threshold: int = CROSSING_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Pre-aggregate, publish, read back, decode, and report each count's first total above the threshold."""
    topic = Topic(PARTIALS_TOPIC, path=out or work_dir(spark, "preaggregate_and_total"))
    publish(_windowed_messages(measurements(spark, root), n), topic, id_col="window_no")
    back = read_topic(spark, topic, schema=_window_topic_schema())
    decoded = decode(back, keep=("window_no",)).withColumn("key_cnt", F.col("cnt"))
    res = first_crossing(decoded, "key_cnt", "window_no", threshold)
    return res.select("key_cnt", "total_cnt", F.col("earliest").alias("earliest_ts_ms"), "total_value")


def window_size_sum_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the rows in full count windows, for each benchmarked window size."""
    return window_size_sweep(measurements(spark, root).select("seq", "cnt", "value"), SWEEP_SIZES, "seq")


def _stand_in_rows(spark: SparkSession, root: str) -> int:
    """Synthetic jobs generate as many rows as the measurements table holds."""
    return measurements(spark, root).count()


def synthetic_partials_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """``n`` raw partials built in parallel from their index (``n`` = measurements' size)."""
    return synthetic_partials(spark, _stand_in_rows(spark, root), seed)


def synthetic_partials_hourly_files(spark: SparkSession, root: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Generated raw partials written as ``(1,u)`` lines in the folder of their write hour.

    The lines carry no index, so the read-back matches each line to its
    generated row by value (the text round-trips the double exactly).
    """
    out = out or work_dir(spark, "synthetic_partials_hourly_files")
    n = _stand_in_rows(spark, root)
    rows = synthetic_partials(spark, n, seed)
    lines = rows.select(
        utc_hour_bucket(F.unix_millis(F.current_timestamp())).alias("bucket"),
        partial_pair_line(F.col("cnt"), F.col("value")).alias("line"),
    )
    write_hourly_text(lines, out)
    back = read_hourly_text(spark, out).select(
        "bucket",
        F.regexp_extract("line", r"^\((-?[0-9]+),", 1).cast("long").alias("cnt"),
        F.regexp_extract("line", r",([^,]*)\)$", 1).cast("double").alias("value"),
    )
    return back.join(rows.select("idx", "value"), "value").select("bucket", "idx", "cnt", "value")


def synthetic_sum_benchmark(spark: SparkSession, root: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Generated partials totalled through count-window pre-aggregation, timed per window size.

    The index is dense, so a row's window is ``idx div w``: each size is one
    partially aggregated grouping with no sort. Times are logged and kept in
    a ``timings`` text file in the job folder.
    """
    n = _stand_in_rows(spark, root)
    rows = synthetic_partials(spark, n, seed)
    results, timings = [], {}
    for w in BENCHMARK_SIZES:
        started = time.perf_counter()
        total = dense_count_window_totals(rows, w).first()
        timings[w] = time.perf_counter() - started
        log.info("window size %d: %.3f s", w, timings[w])
        results.append((w, total["windows"], total["total_cnt"], float(total["total_value"])))
    out = out or work_dir(spark, "synthetic_sum_benchmark")
    spark.createDataFrame([(json.dumps({str(k): v for k, v in timings.items()}),)], "timings STRING").write.text(out)
    return spark.createDataFrame(
        results, "window_size BIGINT, windows BIGINT, total_cnt BIGINT, total_value DOUBLE"
    )
