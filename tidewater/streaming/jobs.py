"""Streaming jobs over the raw tables, read as streams: ``job(spark, root, ...) -> DataFrame``.

Each job runs its query until the available input is consumed
(``availableNow``), with its checkpoint and sinks in ``folder`` (a fresh
folder under ``spark.checkpoint.dir`` unless given; giving the same folder
again resumes from the checkpoint). It returns the committed output, read
back. ``files_per_trigger`` bounds each micro-batch by file count; without it a
micro-batch is bounded to ``DEFAULT_BYTES_PER_TRIGGER`` of input.

Event-time windows are emitted when the watermark passes them. A replay
of bounded input ends with some windows still open; ``close_at_end``
closes them as a bounded source does at its end, counting their rows from
the input (no row of an open window was ever dropped as late).
"""

from __future__ import annotations

import functools
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions import codec
from tidewater.functions.render import alert_line, reading_line
from tidewater.functions.timefmt import epoch_ms, utc_hour_bucket
from tidewater.operators import messages as msg
from tidewater.operators import words
from tidewater.operators.rows import id_rules, route_rows
from tidewater.operators.windows import raw_window_counts, top_n_per_window, tumbling_sums, window_counts, with_event_time
from tidewater.plans.lines import parsed_lines, quarantined, valid_readings
from tidewater.plans.partials import CASCADE_SIZES
from tidewater.plans.sensors import HIGH_LEVEL, ROUTES, TOP_N, TTL_MS, WINDOW_SIZE_MS, WINDOW_SLIDE_MS, newest_readings
from tidewater.session import ship_executor_code
from tidewater.sources import topic as topics
from tidewater.sources.callback import RecordingCallback
from tidewater.sources.files import MANIFEST, read_hourly_text, stream_hourly_text, write_hourly_text, write_rolled_text
from tidewater.sources.synthetic import synthetic_readings_stream as readings_generator
from tidewater.sources.tables import bounded, read_table, stream_table
from tidewater.sources.text import delimited_records
from tidewater.streaming import sequence
from tidewater.streaming.split_scan import keyed_stream_scan, ttl_stream_scan
from tidewater.streaming.runner import (
    DEFAULT_BYTES_PER_TRIGGER,
    DEFAULT_FILES_PER_TRIGGER,
    await_done,
    closed_until_ms,
    commit_attempt,
    committed_attempts,
    latest_batch,
    per_batch_writer,
    read_batches,
    read_if_written,
    run_dir,
    to_batches,
    to_files,
    write_batch,
)

WATERMARK_DELAY_MS = 3_000
READING_COLS = ("seq", "id", "ts_ms", "vc")
PARTIAL_COLS = ("seq", "cnt", "ts_ms", "value")
TUMBLE_MS = 5_000
SALTS = 3
TOTAL_THRESHOLD = 10_000
CROSSING_THRESHOLD = 1_000
COUNT_WINDOW = 10
BUCKETS = 24
TEXT_TOPIC = "sensor-text"
PARTIALS_TOPIC = "water-partials"


def _stream(spark, root, table, files_per_trigger):
    ship_executor_code(spark)
    return stream_table(
        spark, root, table, max_files_per_trigger=files_per_trigger, max_bytes_per_trigger=DEFAULT_BYTES_PER_TRIGGER
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Committed output with exactly the declared columns (folder names add none)."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*names)


# ---- sensor readings -------------------------------------------------------

def stream_running_level_sum(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Running level sum per sensor across micro-batches and restarts, with no sensor in one task.

    Each micro-batch is scanned in blocks; only per-sensor batch totals are
    folded in streaming state (``streaming.split_scan``).
    """
    d = run_dir(spark, "stream_running_level_sum", folder)
    src = _stream(spark, root, "readings", files_per_trigger).where(F.col("vc").isNotNull()).select(*READING_COLS)
    res = keyed_stream_scan(
        spark, src, d, "id", "seq", {"vc_sum": ("sum", "vc"), "_first_ts": ("first", "ts_ms")},
        files_per_trigger=files_per_trigger,
    )
    return res.select("seq", "id", F.col("_first_ts").alias("ts_ms"), "vc_sum")


def stream_level_jump_alerts(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Jump alerts with each sensor's last level carried between micro-batches, no sensor in one task."""
    d = run_dir(spark, "stream_level_jump_alerts", folder)
    src = _stream(spark, root, "readings", files_per_trigger).where(F.col("vc").isNotNull()).select(*READING_COLS)
    res = keyed_stream_scan(
        spark, src, d, "id", "seq", {"prev_vc": ("last", "vc")}, inclusive=False, files_per_trigger=files_per_trigger
    )
    prev = F.coalesce(F.col("prev_vc"), F.lit(0)).cast("int")
    alerts = res.withColumn("prev_vc", prev)
    return alerts.where(F.abs(F.col("vc").cast("long") - F.col("prev_vc").cast("long")) > F.lit(10)).select(*READING_COLS, "prev_vc")


def stream_alert_lines_hourly_files(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Streaming jump alerts as text lines in hour folders, each alert kept once across restarts.

    The alerts come from the two-stage scan; a third stage renders each
    batch's alerts as soon as its carries commit and keeps them with
    ``write_batch`` under ``bucket=yyyy-MM-dd HH`` folders.
    """
    d = run_dir(spark, "stream_alert_lines_hourly_files", folder)
    src = (
        _stream(spark, root, "readings", files_per_trigger)
        .where(F.col("vc").isNotNull())
        .select(*READING_COLS, "ingest_ts")
    )

    def write_lines(rows: DataFrame, batch_id: int) -> None:
        prev = F.coalesce(F.col("prev_vc"), F.lit(0)).cast("int")
        alerts = rows.withColumn("prev_vc", prev).where(
            F.abs(F.col("vc").cast("long") - F.col("prev_vc").cast("long")) > F.lit(10)
        )
        lines = alerts.select(
            utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket"),
            alert_line(F.col("id"), F.col("vc"), F.col("prev_vc")).alias("line"),
        )
        attempt = uuid.uuid4().hex
        write_hourly_text(lines, f"{d}/files/data/batch_id={batch_id}/attempt={attempt}")
        commit_attempt(spark, f"{d}/files", batch_id, attempt)

    keyed_stream_scan(
        spark, src, d, "id", "seq", {"prev_vc": ("last", "vc")}, inclusive=False,
        files_per_trigger=files_per_trigger, on_carries=write_lines,
    )
    chosen = committed_attempts(spark, f"{d}/files")
    lines = read_if_written(spark, f"{d}/files/data", "value STRING, batch_id LONG, attempt STRING, bucket STRING", "text")
    return lines.join(chosen, ["batch_id", "attempt"], "left_semi").select("bucket", F.col("value").alias("line"))


def stream_ttl_last_high_level(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Last level above 5 per sensor in state expiring 5 s after the sensor's last reading.

    The clock is the arrival time. A two-stage stream scan
    (``streaming.split_scan.ttl_stream_scan``) keeps one small state row per
    sensor and never folds a sensor's rows in one task.
    """
    d = run_dir(spark, "stream_ttl_last_high_level", folder)
    src = _stream(spark, root, "readings", files_per_trigger).select("seq", "id", "vc", "ingest_ts")
    res = ttl_stream_scan(
        spark, src, d, "id", "vc", "seq", "ingest_ts", TTL_MS, HIGH_LEVEL, files_per_trigger=files_per_trigger
    )
    return res.select("seq", "id", "vc", "last_high")


def stream_shard_row_counter(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Rows numbered from 0 per shard; the per-shard counters are carried from batch to batch.

    A shard holds a quarter of all rows, so each micro-batch is numbered by
    the distributed block scan rather than one task per shard.
    """
    d = run_dir(spark, "stream_shard_row_counter", folder)
    src = _stream(spark, root, "readings", files_per_trigger).select("seq", "shard")
    handler = sequence.keyed_ordinals(f"{d}/ordinals", "shard")
    to_batches(src, d, "ordinals", sequence.in_sequence(f"{d}/ordinals", handler, ("seq", "shard")))
    return sequence.read_standing(spark, f"{d}/ordinals", "out", "seq LONG, shard INT, ordinal LONG")


def stream_route_sensor_streams(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Each reading routed to one named output; one sink folder per route."""
    d = run_dir(spark, "stream_route_sensor_streams", folder)
    src = _stream(spark, root, "readings", files_per_trigger).select(*READING_COLS)
    to_files(route_rows(src, id_rules(ROUTES)), d, "routes", partition_by=("route",))
    back = _read(spark, f"{d}/routes", "seq LONG, id STRING, ts_ms LONG, vc INT, route STRING")
    return back.select("route", *READING_COLS)


def stream_readings_hourly_files(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Readings as text lines in hour folders through the exactly-once file sink."""
    d = run_dir(spark, "stream_readings_hourly_files", folder)
    src = _stream(spark, root, "readings", files_per_trigger)
    lines = src.select(
        utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket"),
        reading_line(F.col("id"), F.col("ts_ms"), F.col("vc")).alias("line"),
    )
    await_done(stream_hourly_text(lines, f"{d}/files", f"{d}/_checkpoints/files"))
    return read_hourly_text(spark, f"{d}/files")


def stream_callback_delivery(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Every arriving reading handed to user code per micro-batch, with its batch id."""
    d = run_dir(spark, "stream_callback_delivery", folder)
    src = _stream(spark, root, "readings", files_per_trigger).select(*READING_COLS)
    recorder = RecordingCallback(f"{d}/received", read_table(spark, root, "readings").select(*READING_COLS).schema)
    to_batches(src, d, "callback", recorder.for_batches())
    return recorder.recorded_batches(spark)


CURRENT_LEVELS = "id STRING, ts_ms LONG, vc INT, seq LONG"


def live_levels(spark, folder):
    """The status table that the last finished micro-batch of ``stream_current_levels`` left in ``folder``: one row per sensor."""
    schema = StructType.fromDDL(CURRENT_LEVELS)
    table = latest_batch(spark, f"{folder}/levels", schema, sys.maxsize)
    return spark.createDataFrame([], schema) if table is None else table


def stream_current_levels(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """A live status table of each sensor's newest reading by event time, replaced whole after every micro-batch.

    Late and older readings never replace newer ones, so the table depends
    neither on the order of the input nor on how it is cut. ``live_levels``
    reads it at any time.
    """
    d = run_dir(spark, "stream_current_levels", folder)

    def update(batch: DataFrame, batch_id: int) -> None:
        before = latest_batch(batch.sparkSession, f"{d}/levels", StructType.fromDDL(CURRENT_LEVELS), batch_id)
        news = newest_readings(batch)
        write_batch(news if before is None else newest_readings(before.unionByName(news)), f"{d}/levels", batch_id)

    to_batches(_stream(spark, root, "readings", files_per_trigger).select("id", "ts_ms", "vc", "seq"), d, "levels", update)
    return live_levels(spark, d)


def stream_minute_rolled_files(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, seconds=60, size=1 << 20):
    """Gateway lines archived unchanged in hour folders; files span under ``seconds`` and close at ``size`` bytes.

    Returns the manifest of all committed files, which loaders read from.
    """
    d = run_dir(spark, "stream_minute_rolled_files", folder)
    src = _stream(spark, root, "reading_lines", files_per_trigger)
    lines = src.select(utc_hour_bucket(epoch_ms(F.col("received_at"))).alias("bucket"), "received_at", "value")

    def archive(batch: DataFrame, batch_id: int) -> None:
        write_batch(write_rolled_text(batch, f"{d}/files", seconds, size), f"{d}/manifest", batch_id)

    to_batches(lines, d, "archive", archive)
    return read_batches(spark, f"{d}/manifest", MANIFEST)


# ---- event-time windows ----------------------------------------------------

def _event_levels(src: DataFrame) -> DataFrame:
    # Every row advances the watermark, also one without a level.
    timed = with_event_time(src.select("ts_ms", "vc"), "ts_ms", WATERMARK_DELAY_MS)
    return timed.where(F.col("vc").isNotNull())


def _stream_counts(levels: DataFrame) -> DataFrame:
    w = F.window("event_time", f"{WINDOW_SIZE_MS} milliseconds", f"{WINDOW_SLIDE_MS} milliseconds")
    return levels.groupBy(w.alias("w"), "vc").agg(F.count(F.lit(1)).alias("cnt")).select(
        "vc", "cnt", F.unix_millis(F.col("w.end")).alias("window_end_ms")
    )


def _open_counts(batch_levels: DataFrame, watermark: int | None, raw: bool) -> DataFrame:
    count = raw_window_counts if raw else window_counts
    if watermark is not None:
        # Only rows of windows that are still open are read.
        batch_levels = batch_levels.where(F.col("ts_ms") > F.lit(watermark - WINDOW_SIZE_MS))
    counts = count(batch_levels, "ts_ms", "vc", WINDOW_SIZE_MS, WINDOW_SLIDE_MS)
    return counts if watermark is None else counts.where(F.col("window_end_ms") > F.lit(watermark))


def stream_keyed_window_level_counts(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, close_at_end=True):
    """Per-level counts in 10 s / 5 s event-time windows, 3 s out-of-orderness, each window emitted once."""
    d = run_dir(spark, "stream_keyed_window_level_counts", folder)
    to_files(_stream_counts(_event_levels(_stream(spark, root, "readings", files_per_trigger))), d, "closed")
    closed = _read(spark, f"{d}/closed", "vc INT, cnt LONG, window_end_ms LONG")
    if not close_at_end:
        return closed
    batch = read_table(spark, root, "readings").where(F.col("vc").isNotNull()).select("ts_ms", "vc")
    return closed.unionByName(_open_counts(batch, closed_until_ms(spark, d, "closed"), raw=False).select("vc", "cnt", "window_end_ms"))


def _ranked_windows(spark, d, levels: DataFrame, batch_levels: DataFrame | None, raw: bool) -> DataFrame:
    if raw:
        w = F.window("event_time", f"{WINDOW_SIZE_MS} milliseconds", f"{WINDOW_SLIDE_MS} milliseconds")
        counts = levels.groupBy(w.alias("w"), "vc").agg(F.count(F.lit(1)).alias("cnt")).select(
            "vc", "cnt", F.unix_millis(F.col("w.end")).alias("window_end_ms")
        )
    else:
        counts = _stream_counts(levels)
    rank = functools.partial(top_n_per_window, n=TOP_N)
    to_batches(counts, d, "ranked", per_batch_writer(f"{d}/ranked", rank))
    schema = "window_end_ms LONG, vc INT, cnt LONG, rank INT"
    ranked = read_batches(spark, f"{d}/ranked", schema).select("window_end_ms", "rank", "vc", "cnt")
    if batch_levels is None:
        return ranked
    open_ranked = top_n_per_window(_open_counts(batch_levels, closed_until_ms(spark, d, "ranked"), raw), TOP_N)
    return ranked.unionByName(open_ranked.select("window_end_ms", "rank", "vc", "cnt"))


def stream_keyed_window_top_levels(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, close_at_end=True):
    """The flagship job on a stream: two most frequent levels per window, ranked as each window closes."""
    d = run_dir(spark, "stream_keyed_window_top_levels", folder)
    levels = _event_levels(_stream(spark, root, "readings", files_per_trigger))
    batch = read_table(spark, root, "readings").where(F.col("vc").isNotNull()).select("ts_ms", "vc") if close_at_end else None
    return _ranked_windows(spark, d, levels, batch, raw=False)


def stream_all_window_top_levels(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, close_at_end=True):
    """The unkeyed sliding-window report on a stream, counted from each window's raw rows."""
    d = run_dir(spark, "stream_all_window_top_levels", folder)
    levels = _event_levels(_stream(spark, root, "readings", files_per_trigger))
    batch = read_table(spark, root, "readings").where(F.col("vc").isNotNull()).select("ts_ms", "vc") if close_at_end else None
    return _ranked_windows(spark, d, levels, batch, raw=True)


def _chunk_readings(chunks: DataFrame) -> DataFrame:
    records = delimited_records(chunks.select("chunk_id", "payload"), "payload", "\n", keep=("chunk_id",))
    return parsed_lines(records, "record")


def stream_lines_top_levels(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, close_at_end=True):
    """Gateway payloads cut and parsed on the fly, then the top levels per sliding window."""
    d = run_dir(spark, "stream_lines_top_levels", folder)
    parsed = _chunk_readings(_stream(spark, root, "stream_chunks", files_per_trigger))
    to_files(quarantined(parsed, ("chunk_id", "pos", "record")), d, "quarantine")
    valid = valid_readings(_chunk_readings(_stream(spark, root, "stream_chunks", files_per_trigger)), ("chunk_id", "pos"))
    batch = None
    if close_at_end:
        batch = valid_readings(_chunk_readings(read_table(spark, root, "stream_chunks")), ("chunk_id", "pos")).select("ts_ms", "vc")
    return _ranked_windows(spark, d, _event_levels(valid), batch, raw=False)


def _window_partials(spark, root, d, files_per_trigger):
    """Sums per 5 s window over every row that has arrived, whatever its clock value.

    Each micro-batch adds its own partial sums, and reading merges them. They
    merge in any order, so no row is ever late.
    """
    src = _stream(spark, root, "measurements", files_per_trigger)
    partials = functools.partial(tumbling_sums, clock_ms="ts_ms", size_ms=TUMBLE_MS)
    to_batches(src, d, "partials", per_batch_writer(f"{d}/partials", partials))
    kept = read_batches(spark, f"{d}/partials", "window_start_ms LONG, window_end_ms LONG, cnt LONG, value DOUBLE")
    return kept.groupBy("window_start_ms", "window_end_ms").agg(F.sum("cnt").alias("cnt"), F.sum("value").alias("value"))


def stream_tumbling_processing_sum(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Count and sum per 5 s tumbling window of the clock column, over all rows so far."""
    d = run_dir(spark, "stream_tumbling_processing_sum", folder)
    return _window_partials(spark, root, d, files_per_trigger)


# ---- partial sums ----------------------------------------------------------

def stream_global_count_windows(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, n=COUNT_WINDOW):
    """Count windows of ``n`` over the whole stream; the open window's partial is carried per batch.

    Each micro-batch is ranked by the distributed block scan; only the open
    window passes between batches (see ``streaming.sequence``).
    """
    d = run_dir(spark, "stream_global_count_windows", folder)
    src = _stream(spark, root, "measurements", files_per_trigger)
    to_batches(src, d, "windows", sequence.in_sequence(f"{d}/windows", sequence.count_windows(f"{d}/windows", n), PARTIAL_COLS))
    return sequence.read_standing(spark, f"{d}/windows", "out", "window_no LONG, cnt LONG, ts_ms LONG, value DOUBLE")


def stream_count_window_cascade(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, sizes=CASCADE_SIZES):
    """Count windows of 2 fed into count windows of 2; both levels carry their open window from batch to batch."""
    d = run_dir(spark, "stream_count_window_cascade", folder)
    src = _stream(spark, root, "measurements", files_per_trigger)
    to_batches(src, d, "cascade", sequence.in_sequence(f"{d}/cascade", sequence.cascaded_count_windows(f"{d}/cascade", sizes), PARTIAL_COLS))
    return sequence.read_standing(spark, f"{d}/cascade", f"level{len(sizes) - 1}/out", "window_no LONG, cnt LONG, value DOUBLE")


def stream_keyed_bucket_count_windows(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Count windows of 10 per value bucket; each bucket's open partial is carried from batch to batch."""
    d = run_dir(spark, "stream_keyed_bucket_count_windows", folder)
    src = _stream(spark, root, "measurements", files_per_trigger).withColumn(
        "bucket", (F.lit(BUCKETS) * F.col("value")).cast("int")
    )
    handler = sequence.keyed_count_windows(f"{d}/windows", "bucket", COUNT_WINDOW)
    to_batches(src, d, "windows", sequence.in_sequence(f"{d}/windows", handler, (*PARTIAL_COLS, "bucket")))
    return sequence.read_standing(spark, f"{d}/windows", "out", "bucket INT, window_no LONG, cnt LONG, value DOUBLE")


def stream_running_total_above(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Grand running total carried from batch to batch; every total above 10000 emitted.

    Within a micro-batch the prefix sums run on the distributed block scan.
    """
    d = run_dir(spark, "stream_running_total_above", folder)
    src = _stream(spark, root, "measurements", files_per_trigger)
    to_batches(src, d, "totals", sequence.in_sequence(f"{d}/totals", sequence.running_totals_above(f"{d}/totals", TOTAL_THRESHOLD), PARTIAL_COLS))
    return sequence.read_standing(spark, f"{d}/totals", "out", "seq LONG, total_cnt LONG, total_value DOUBLE")


def stream_first_threshold_crossing(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, threshold=CROSSING_THRESHOLD):
    """Per partial count, the first total above the threshold; a carried done flag stops the key."""
    d = run_dir(spark, "stream_first_threshold_crossing", folder)
    src = _stream(spark, root, "measurements", files_per_trigger).withColumn("key_cnt", F.col("cnt"))
    handler = sequence.keyed_first_crossing(f"{d}/crossings", "key_cnt", threshold)
    to_batches(src, d, "crossings", sequence.in_sequence(f"{d}/crossings", handler, (*PARTIAL_COLS, "key_cnt")))
    schema = "key_cnt LONG, seq LONG, total_cnt LONG, earliest_ts_ms LONG, total_value DOUBLE"
    return sequence.read_standing(spark, f"{d}/crossings", "out", schema)


def stream_salted_window_grand_total(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Grand running total over 5 s windows, from window partials per salt; every total above 10000.

    Each micro-batch keeps its partials and the grand total it reached. A
    batch with later windows only adds to that total; one that changes earlier
    windows totals them again from the last total before them.
    """
    d = run_dir(spark, "stream_salted_window_grand_total", folder)
    src = _stream(spark, root, "measurements", files_per_trigger)
    salted = src.withColumn("salt", F.pmod(F.xxhash64("seq"), F.lit(SALTS)).cast("int"))
    handler = sequence.window_totals_above(f"{d}/totals", TOTAL_THRESHOLD)
    total = sequence.in_sequence(f"{d}/totals", handler, ("window_end_ms", "salt", "cnt", "value"), order="window_end_ms")
    to_batches(salted, d, "totals", lambda batch, batch_id: total(tumbling_sums(batch, "ts_ms", TUMBLE_MS, keys=("salt",)), batch_id))
    totals = sequence.read_standing(spark, f"{d}/totals", "out", "seq LONG, total_cnt LONG, total_value DOUBLE")
    return totals.withColumnRenamed("seq", "window_end_ms")


def stream_topic_publish_partials(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, n=COUNT_WINDOW):
    """Count windows of ``n`` published as binary messages carrying their window number.

    A first query forms the windows (carrying the open one between
    batches); a second streams the committed windows into the topic.
    """
    d = run_dir(spark, "stream_topic_publish_partials", folder)
    src = _stream(spark, root, "measurements", files_per_trigger)
    handler = sequence.count_windows(f"{d}/windows", n)
    # A published message cannot be taken back, so this feed must come in order.
    to_batches(src, d, "windows", sequence.in_sequence(f"{d}/windows", handler, PARTIAL_COLS, may_replace=False))
    windows = (
        bounded(spark.readStream.schema("window_no LONG, cnt LONG, ts_ms LONG, value DOUBLE"), files_per_trigger, DEFAULT_BYTES_PER_TRIGGER)
        .parquet(f"{d}/windows/out/data/*/*")
    )
    msgs = windows.select(
        "window_no",
        codec.partial_key(F.col("ts_ms")).alias("key"),
        codec.encode_partial(F.col("cnt"), F.col("ts_ms"), F.col("value")).alias("value"),
    )
    t = topics.Topic(PARTIALS_TOPIC, path=f"{d}/topic")
    await_done(topics.publish_stream(msgs, t, f"{d}/_checkpoints/topic", id_col="window_no"))
    back = topics.read_topic(spark, t, schema=topics.table_schema(StructField("window_no", LongType())))
    # A window published again after a restart carries its window number: keep one copy.
    return back.groupBy("window_no").agg(F.min(F.struct("key", "value")).alias("m")).select(
        "window_no", F.col("m.key").alias("key"), F.col("m.value").alias("value")
    )


# ---- text and messages -----------------------------------------------------

def stream_word_count(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Running word totals, updated per micro-batch; the final count of every word."""
    d = run_dir(spark, "stream_word_count", folder)
    src = _stream(spark, root, "text_lines", files_per_trigger)
    counts = words.word_totals(src, "value")
    to_batches(counts, d, "updates", per_batch_writer(f"{d}/updates"), output_mode="update")
    updates = read_batches(spark, f"{d}/updates", "word STRING, cnt LONG", with_batch_id=True)
    return updates.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def stream_parse_reading_lines(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Landing-file lines parsed into a typed table and a quarantine table, each line exactly once."""
    d = run_dir(spark, "stream_parse_reading_lines", folder)
    src = _stream(spark, root, "reading_lines", files_per_trigger)

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_lines(batch).persist()
        write_batch(valid_readings(parsed, ("line_id",)), f"{d}/readings", batch_id)
        write_batch(quarantined(parsed, ("line_id", "source_file", "value")), f"{d}/quarantine", batch_id)
        parsed.unpersist()

    to_batches(src, d, "parse", split)
    return read_batches(spark, f"{d}/readings", "line_id LONG, id STRING, ts_ms LONG, vc INT")


def stream_running_max_level(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Per valid line, the sensor's best line so far, no sensor in one task; invalid lines quarantined by a second query.

    The running maximum of ``struct(vc, line_id, ts_ms)`` is a two-stage
    stream scan (``streaming.split_scan``): the larger line id wins a tie.
    """
    d = run_dir(spark, "stream_running_max_level", folder)
    parsed = parsed_lines(_stream(spark, root, "reading_lines", files_per_trigger).select("line_id", "value"))
    to_files(quarantined(parsed, ("line_id", "value")), d, "quarantine")
    parsed = parsed_lines(_stream(spark, root, "reading_lines", files_per_trigger).select("line_id", "value"))
    valid = valid_readings(parsed, ("line_id",))
    best = F.struct(F.col("vc").alias("vc"), F.col("line_id").alias("line_id"), F.col("ts_ms").alias("ts_ms"))
    res = keyed_stream_scan(spark, valid, d, "id", "line_id", {"best": ("max", best)}, files_per_trigger=files_per_trigger)
    return res.select(
        "line_id",
        "id",
        F.col("best.line_id").alias("best_line_id"),
        F.col("best.ts_ms").alias("best_ts_ms"),
        F.col("best.vc").alias("best_vc"),
    )


def stream_delimited_record_ingest(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Arriving payloads cut into records and appended to a table, each chunk exactly once."""
    d = run_dir(spark, "stream_delimited_record_ingest", folder)
    src = _stream(spark, root, "stream_chunks", files_per_trigger)
    to_files(delimited_records(src, "payload", "\n", keep=("chunk_id",)), d, "records")
    return _read(spark, f"{d}/records", "chunk_id LONG, pos INT, record STRING")


def _topic_stream(spark, root, name, files_per_trigger):
    return topics.of_topic(_stream(spark, root, "messages", files_per_trigger), name)


def stream_topic_text_consume(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """The text topic read as a stream from the earliest record, values decoded as UTF-8."""
    d = run_dir(spark, "stream_topic_text_consume", folder)
    to_files(msg.decode_text(_topic_stream(spark, root, TEXT_TOPIC, files_per_trigger)), d, "text")
    return _read(spark, f"{d}/text", "partition INT, offset LONG, text STRING")


def stream_topic_latest_partials(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Partials that reach the topic after the job's first start, decoded; unreadable ones are quarantined.

    The offsets at which the first run found each partition are kept in
    ``folder``, so records that arrive while the job is down are read.
    """
    d = run_dir(spark, "stream_topic_latest_partials", folder)
    ends = topics.first_seen_offsets(topics.of_topic(read_table(spark, root, "messages"), PARTIALS_TOPIC), f"{d}/backlog")

    def split(batch: DataFrame, batch_id: int) -> None:
        write_batch(msg.decode_partials(batch), f"{d}/partials", batch_id)
        write_batch(msg.undecodable(batch), f"{d}/quarantine", batch_id)

    to_batches(topics.after_backlog(_topic_stream(spark, root, PARTIALS_TOPIC, files_per_trigger), ends), d, "partials", split)
    return read_batches(spark, f"{d}/partials", "partition INT, offset LONG, cnt LONG, ts_ms LONG, value DOUBLE")


def stream_topic_text_publish(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER):
    """Arriving text lines published as unkeyed UTF-8 messages carrying their line id."""
    d = run_dir(spark, "stream_topic_text_publish", folder)
    src = _stream(spark, root, "text_lines", files_per_trigger)
    msgs = src.select("line_id", F.lit(None).cast("binary").alias("key"), topics.text_value(F.col("value")).alias("value"))
    t = topics.Topic(TEXT_TOPIC, path=f"{d}/topic")
    await_done(topics.publish_stream(msgs, t, f"{d}/_checkpoints/topic", id_col="line_id"))
    back = topics.read_topic(spark, t, schema=topics.table_schema(StructField("line_id", LongType())))
    return back.select("line_id", "key", "value")


def stream_topic_consume_total(spark, root, folder=None, files_per_trigger=DEFAULT_FILES_PER_TRIGGER, threshold=CROSSING_THRESHOLD):
    """Partials topic consumed as a stream: decode, drop redeliveries, first total above the threshold per count.

    Of a message delivered several times the earliest delivery counts, among
    those in the micro-batch that first brings it. Each micro-batch is ordered by delivery (timestamp, partition, offset)
    per count on the distributed block scan, with per-count totals carried.
    """
    d = run_dir(spark, "stream_topic_consume_total", folder)
    to_files(msg.undecodable(_topic_stream(spark, root, PARTIALS_TOPIC, files_per_trigger)), d, "quarantine")
    records = msg.first_arrivals(_topic_stream(spark, root, PARTIALS_TOPIC, files_per_trigger))
    decoded = (
        msg.decode_partials(records, keep=("timestamp", "partition", "offset"))
        .withColumn("key_cnt", F.col("cnt"))
        .withColumn("_t", F.unix_micros("timestamp"))
    )
    handler = sequence.keyed_first_crossing(f"{d}/crossings", "key_cnt", threshold, order="_t", then_by=("partition", "offset"))
    columns = ("_t", "partition", "offset", "key_cnt", "cnt", "ts_ms", "value")
    to_batches(decoded, d, "crossings", sequence.in_sequence(f"{d}/crossings", handler, columns, order="_t"), output_mode="update")
    return sequence.read_standing(spark, f"{d}/crossings", "out", "key_cnt LONG, total_cnt LONG, earliest_ts_ms LONG, total_value DOUBLE")


def synthetic_readings_stream(spark, root, folder=None, rate=None, seed=42, rows=None):
    """Generated readings at ``rate`` rows per second until ``rows`` rows exist.

    ``rows`` defaults to the readings table's size, and ``rate`` to a
    quarter of it per second, so the run grows with the table but stays
    a few seconds long.
    """
    d = run_dir(spark, "synthetic_readings_stream", folder)
    n = rows if rows is not None else read_table(spark, root, "readings").count()
    rate = rate or max(20, n // 4)
    gen = readings_generator(spark, rate, seed)
    ship_executor_code(spark)
    q = (
        gen.writeStream.format("parquet")
        .option("path", f"{d}/rows")
        .option("checkpointLocation", f"{d}/_checkpoints/rows")
        .trigger(processingTime="500 milliseconds")
        .start()
    )
    seen: dict[int, int] = {}
    try:
        while sum(seen.values()) < n and q.exception() is None:
            q.awaitTermination(0.5)
            for p in q.recentProgress:
                seen[p["batchId"]] = int(p["numInputRows"])
    finally:
        q.stop()
    return _read(spark, f"{d}/rows", "idx LONG, id STRING, ts_ms LONG, vc INT").where(F.col("idx") < F.lit(n))

