"""Jobs over typed sensor readings: projections, routing, per-sensor scans, sliding top-N."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.render import alert_line, reading_line, top_n_block
from tidewater.functions.timefmt import epoch_ms, utc_hour_bucket, utc_millis_text
from tidewater.operators.ordered import running_aggregates
from tidewater.operators.rows import conditional_explode, filter_rows, id_rules, partition_by_key, project, route_rows
from tidewater.operators.running import jump_alerts, last_high_with_ttl, row_ordinal, running_sum, watermark_marks, with_previous
from tidewater.operators.windows import floor_div, on_time_window_counts, ranking_changes, raw_window_counts, top_n_per_window, window_counts
from tidewater.session import work_dir
from tidewater.sources.callback import RecordingCallback, deliver
from tidewater.sources.files import read_hourly_text, write_hourly_text
from tidewater.sources.tables import read_table

# Sliding windows of the flagship report: 10 s long, every 5 s, top 2 levels.
WINDOW_SIZE_MS = 10_000
WINDOW_SLIDE_MS = 5_000
TOP_N = 2

# Routing rules, in order: (route, sensor id).
ROUTES = (("core", "wl-core-0001"), ("nrth0", "wl-nrth-00000"))

# Sensor and level for the chained filter.
FILTER_ID = "wl-core-0001"
FILTER_LEVEL = 8

# First and second sensor of the conditional explode.
EXPLODE_FIRST_ID = "wl-core-0001"
EXPLODE_SECOND_ID = "wl-nrth-00000"

JUMP_THRESHOLD = 10
TTL_MS = 5_000
HIGH_LEVEL = 5
WATERMARK_DELAY_MS = 3_000

READING_COLS = ("seq", "id", "ts_ms", "vc")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def sensor_id_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return project(readings(spark, root), "seq", "id")


def sensor_level_filter(spark: SparkSession, root: str, sensor: str = FILTER_ID, level: int = FILTER_LEVEL) -> DataFrame:
    """Readings of one sensor, then of one level (chained predicates)."""
    r = readings(spark, root).select(*READING_COLS)
    return filter_rows(r, F.col("id") == F.lit(sensor), F.col("vc") == F.lit(level))


def conditional_level_explode(spark: SparkSession, root: str) -> DataFrame:
    """``[vc]`` for the first sensor, ``[ts_ms, vc]`` for the second, nothing for others."""
    r = readings(spark, root)
    cases = [
        (F.col("id") == F.lit(EXPLODE_FIRST_ID), [F.col("vc")]),
        (F.col("id") == F.lit(EXPLODE_SECOND_ID), [F.col("ts_ms"), F.col("vc")]),
    ]
    return conditional_explode(r.where(F.col("id").isin(EXPLODE_FIRST_ID, EXPLODE_SECOND_ID)), cases, ["seq"])


def key_partitioned_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings hash-partitioned by sensor id: equal ids share a partition."""
    return partition_by_key(readings(spark, root).select(*READING_COLS), ["id"])


def route_sensor_streams(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reading in exactly one route, each route written to its own folder in one pass."""
    out = out or work_dir(spark, "route_sensor_streams")
    routed = route_rows(readings(spark, root).select(*READING_COLS), id_rules(ROUTES))
    routed.write.partitionBy("route").parquet(out)
    back = spark.read.schema("seq BIGINT, id STRING, ts_ms BIGINT, vc INT, route STRING").parquet(out)
    return back.select("route", *READING_COLS)


def render_records(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as a ``WaterSensor{...}`` text line."""
    r = readings(spark, root)
    return r.select("seq", reading_line(F.col("id"), F.col("ts_ms"), F.col("vc")).alias("line"))


def running_level_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running level sum per sensor, other fields from the sensor's first reading."""
    r = readings(spark, root).where(F.col("vc").isNotNull()).select(*READING_COLS)
    res = running_sum(r, "id", "vc", "seq", "vc_sum", first_cols=["ts_ms"])
    return res.select("seq", "id", "ts_ms", "vc_sum")


def level_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose level jumps by more than 10 from the sensor's previous level."""
    r = readings(spark, root).select(*READING_COLS)
    return jump_alerts(r, "id", "vc", "seq", JUMP_THRESHOLD).select(*READING_COLS, "prev_vc")


def ttl_last_high_level(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the sensor's latest earlier level above 5, forgotten after 5 s without readings."""
    r = readings(spark, root).select("seq", "id", "vc", "ingest_ts")
    res = last_high_with_ttl(r, "id", "vc", "seq", "ingest_ts", TTL_MS, HIGH_LEVEL)
    return res.select("seq", "id", "vc", "last_high")


def shard_row_counter(spark: SparkSession, root: str) -> DataFrame:
    """Rows numbered from 0 per ingest shard, in arrival order."""
    r = readings(spark, root).select("seq", "shard")
    return row_ordinal(r, "shard", "seq").select("seq", "shard", "ordinal")


def readings_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event time per reading and whether it arrived behind a 3 s watermark."""
    r = readings(spark, root).select("seq", "ts_ms")
    res = watermark_marks(r, "seq", "ts_ms", WATERMARK_DELAY_MS)
    return res.select("seq", F.timestamp_millis(F.col("ts_ms")).alias("event_time"), "watermark_ms", "behind")


def _levels(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).where(F.col("vc").isNotNull()).select("ts_ms", "vc")


def keyed_window_level_counts(
    spark: SparkSession, root: str, size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS
) -> DataFrame:
    """Readings per level in every sliding window, tagged with the window end."""
    counts = window_counts(_levels(spark, root), "ts_ms", "vc", size_ms, slide_ms)
    return counts.select("vc", "cnt", "window_end_ms")


def keyed_window_top_levels(
    spark: SparkSession,
    root: str,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
    n: int = TOP_N,
) -> DataFrame:
    """The ``n`` most frequent levels per sliding window, from per-level counts (the flagship report)."""
    counts = window_counts(_levels(spark, root), "ts_ms", "vc", size_ms, slide_ms)
    return top_n_per_window(counts, n).select("window_end_ms", "rank", "vc", "cnt")


def all_window_top_levels(
    spark: SparkSession,
    root: str,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
    n: int = TOP_N,
) -> DataFrame:
    """The same ranking, counted from each window's raw rows with Spark's sliding ``window``."""
    counts = raw_window_counts(_levels(spark, root), "ts_ms", "vc", size_ms, slide_ms)
    return top_n_per_window(counts, n).select("window_end_ms", "rank", "vc", "cnt")


def top_levels_report(spark: SparkSession, root: str) -> DataFrame:
    """One text block per window listing rank, level, count and window end."""
    ranked = keyed_window_top_levels(spark, root)
    return report_blocks(ranked)


def report_blocks(ranked: DataFrame) -> DataFrame:
    """Render ranked ``(window_end_ms, rank, vc, cnt)`` rows as one report per window."""
    per_window = ranked.groupBy("window_end_ms").agg(
        F.collect_list(F.struct("rank", "vc", "cnt")).alias("_entries")
    )
    return per_window.select(
        "window_end_ms", top_n_block(F.col("_entries"), utc_millis_text(F.col("window_end_ms"))).alias("report")
    )


def readings_hourly_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reading as a text line in the folder of its arrival hour; the files read back."""
    out = out or work_dir(spark, "readings_hourly_files")
    r = readings(spark, root)
    lines = r.select(
        utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket"),
        reading_line(F.col("id"), F.col("ts_ms"), F.col("vc")).alias("line"),
    )
    write_hourly_text(lines, out)
    return read_hourly_text(spark, out)


def alert_lines_hourly_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Jump alerts as text lines in the folder of their arrival hour; the files read back."""
    out = out or work_dir(spark, "alert_lines_hourly_files")
    r = readings(spark, root).select(*READING_COLS, "ingest_ts")
    alerts = jump_alerts(r, "id", "vc", "seq", JUMP_THRESHOLD)
    lines = alerts.select(
        utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket"),
        alert_line(F.col("id"), F.col("vc"), F.col("prev_vc"), JUMP_THRESHOLD).alias("line"),
    )
    write_hourly_text(lines, out)
    return read_hourly_text(spark, out)


def routed_hourly_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Routed readings as text lines under one folder per route and hour, in one pass."""
    out = out or work_dir(spark, "routed_hourly_files")
    r = readings(spark, root)
    lines = route_rows(r, id_rules(ROUTES)).select(
        "route",
        utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket"),
        reading_line(F.col("id"), F.col("ts_ms"), F.col("vc")).alias("line"),
    )
    write_hourly_text(lines, out, folders=("route", "bucket"))
    return read_hourly_text(spark, out, folders=("route", "bucket"))


def callback_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reading handed to a callback; what the callback recorded."""
    out = out or work_dir(spark, "callback_delivery")
    r = readings(spark, root).select(*READING_COLS)
    recorder = RecordingCallback(out, r.schema)
    deliver(r, recorder)
    return recorder.recorded(spark)


def resent_reading_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Readings without resent copies: equal id, ts_ms and vc as an earlier reading.

    Each group of copies keeps its earliest arrival (smallest seq). The
    grouping is on the whole reading, not the sensor, and is partially
    aggregated, so a hot sensor costs no single task.
    """
    r = readings(spark, root)
    first = F.min(F.struct("seq", "shard", "ingest_ts")).alias("_first")
    return r.groupBy("id", "ts_ms", "vc").agg(first).select(
        F.col("_first.seq").alias("seq"), "id", "ts_ms", "vc",
        F.col("_first.shard").alias("shard"), F.col("_first.ingest_ts").alias("ingest_ts"),
    )


STUCK_LEVEL = 65535  # the value a stuck gauge reports


def stuck_sensor_hours(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-hours (by event time, UTC) with stuck readings, and whether nothing else was reported.

    One partially aggregated grouping by (sensor, hour); a hot sensor only
    adds rows to its own hour groups.
    """
    r = readings(spark, root)
    stuck = F.col("vc") == F.lit(STUCK_LEVEL)
    per_hour = r.groupBy("id", utc_hour_bucket(F.col("ts_ms")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(stuck, 1)).alias("stuck"),
        F.count(F.when(~stuck, 1)).alias("other"),
    )
    return per_hour.where(F.col("stuck") > 0).withColumn("stuck_only", F.col("other") == 0)


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, how many arrived behind the 3 s watermark, and the worst lateness."""
    r = readings(spark, root).select("seq", "id", "ts_ms")
    marked = watermark_marks(r, "seq", "ts_ms", WATERMARK_DELAY_MS)
    late_by = F.when(F.col("behind"), F.col("watermark_ms") - F.col("ts_ms"))
    return marked.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(late_by).alias("late"),
        F.max(late_by).alias("max_late_ms"),
    )


def hourly_level_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and event hour: count, minimum, maximum and mean level of real (non-null, non-stuck) readings."""
    r = readings(spark, root).where(F.col("vc").isNotNull() & (F.col("vc") != F.lit(STUCK_LEVEL)))
    return r.groupBy("id", utc_hour_bucket(F.col("ts_ms")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("mean_vc"),
    )


GAP_MS = 5_000  # arrival gaps this long or longer are reported (the state TTL)


def sensor_gap_report(spark: SparkSession, root: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Per sensor, every arrival gap of ``gap_ms`` or more: ``id, seq`` of the reading after it, ``gap_ms``.

    Arrival is ``ingest_ts`` and order is ``seq``; every reading counts,
    with or without a level. The previous arrival comes from the
    block-ordered scan, so the hot sensor is spread over many tasks.
    """
    r = readings(spark, root).select("seq", "id", F.unix_micros("ingest_ts").alias("_us"))
    prev = with_previous(r, "id", "_us", "seq", "_prev_us")
    gap = F.col("_us") - F.col("_prev_us")
    return prev.where(gap >= F.lit(gap_ms * 1000)).select(
        "id", "seq", F.call_function("div", gap, F.lit(1000)).alias("gap_ms")
    )


def shard_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest shard and arrival hour: readings, distinct sensors, and readings behind the 3 s watermark."""
    r = readings(spark, root).select("seq", "id", "ts_ms", "shard", "ingest_ts")
    marked = watermark_marks(r, "seq", "ts_ms", WATERMARK_DELAY_MS)
    return marked.groupBy("shard", utc_hour_bucket(epoch_ms(F.col("ingest_ts"))).alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("id").alias("sensors"),
        F.count(F.when(F.col("behind"), 1)).alias("late"),
    )


DAY_MS = 86_400_000


def sensor_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day: readings, resent copies, stuck values, late rows and the range of real levels.

    Copies are all but one row of each equal ``id, ts_ms, vc``. Counting those
    groups first leaves few rows for the second grouping, also for a hot sensor.
    """
    r = readings(spark, root).select("seq", "id", "ts_ms", "vc")
    groups = watermark_marks(r, "seq", "ts_ms", WATERMARK_DELAY_MS).groupBy("id", "ts_ms", "vc").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("behind"), 1)).alias("_late")
    )
    stuck = F.col("vc") == F.lit(STUCK_LEVEL)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("int"))
    return groups.groupBy("id", day.alias("day")).agg(
        F.sum("_n").alias("readings"),
        F.sum(F.col("_n") - 1).alias("resent"),
        F.sum(F.when(stuck, F.col("_n")).otherwise(0)).alias("stuck"),
        F.sum("_late").alias("late"),
        F.min(F.when(~stuck, F.col("vc"))).alias("min_vc"),
        F.max(F.when(~stuck, F.col("vc"))).alias("max_vc"),
    )


def high_water_episodes(spark: SparkSession, root: str, threshold: int = HIGH_LEVEL) -> DataFrame:
    """Per sensor, each unbroken run of readings above ``threshold`` in event-time order.

    Null and stuck levels and resent copies are skipped. The number of low
    readings so far names a run; the low reading that ends a run is counted
    with it, so that one grouping finds both. The count is a block-ordered
    scan, which spreads a hot sensor over many tasks. Places in that order are
    plain numbers, so runs are grouped by hash and not sorted a second time.
    """
    real = readings(spark, root).where(F.col("vc").isNotNull() & (F.col("vc") != F.lit(STUCK_LEVEL)))
    r = real.groupBy("id", "ts_ms", "vc").agg(F.min("seq").alias("seq"))
    high = F.col("vc") > F.lit(threshold)
    low = F.when(high, 0).otherwise(1)
    scans = {"_lows": ("sum", low), "_place": ("count", F.lit(1))}
    counted = running_aggregates(r, "ts_ms", scans, keys=["id"], then_by=["seq"])
    runs = counted.groupBy("id", (F.col("_lows") - low).alias("_run")).agg(
        F.min_by("seq", F.when(high, F.col("_place"))).alias("first_seq"),
        F.min(F.when(high, F.col("ts_ms"))).alias("start_ms"),
        F.max(F.when(high, F.col("ts_ms"))).alias("last_ms"),
        F.max(F.when(~high, F.col("ts_ms"))).alias("over_ms"),
        F.count(F.when(high, 1)).alias("readings"),
        F.max(F.when(high, F.col("vc"))).alias("peak_vc"),
    )
    return runs.where(F.col("readings") > 0).select(
        "id", "first_seq", "start_ms", "last_ms", "over_ms", "readings", "peak_vc"
    )


def late_window_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What late readings change in the published top levels per window: the ranks to correct, with old and new values."""
    marked = watermark_marks(readings(spark, root).select("seq", "ts_ms", "vc"), "seq", "ts_ms", WATERMARK_DELAY_MS)
    levels = marked.where(F.col("vc").isNotNull())
    counts = on_time_window_counts(levels, "ts_ms", "vc", "watermark_ms", WINDOW_SIZE_MS, WINDOW_SLIDE_MS)
    return ranking_changes(counts, TOP_N)


def newest_readings(df: DataFrame) -> DataFrame:
    """Per sensor of ``df(id, ts_ms, vc, seq)``, the reading with the latest event time, then the latest arrival."""
    newest = F.max(F.struct("ts_ms", "seq", "vc")).alias("r")
    return df.where(F.col("vc").isNotNull()).groupBy("id").agg(newest).select("id", "r.ts_ms", "r.vc", "r.seq")


def current_levels(spark: SparkSession, root: str) -> DataFrame:
    """The newest level of every sensor by event time."""
    return newest_readings(readings(spark, root).select("id", "ts_ms", "vc", "seq"))


MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def _real_levels(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a level that a working gauge measured."""
    return readings(spark, root).select(*READING_COLS).where(F.col("vc").isNotNull() & (F.col("vc") != F.lit(STUCK_LEVEL)))


def minute_level_series(spark: SparkSession, root: str, carry_ms: int = HOUR_MS) -> DataFrame:
    """Every live sensor's level at the end of each minute, the last known one carried for up to ``carry_ms``.

    Readings are first reduced to one row per sensor and minute, which a hot
    sensor cannot outgrow; each of these then fills the minutes up to the next.
    """
    end = (floor_div(F.col("ts_ms"), MINUTE_MS) + 1) * F.lit(MINUTE_MS)
    minutes = _real_levels(spark, root).groupBy("id", end.alias("_end")).agg(
        F.max(F.struct("ts_ms", "seq", "vc")).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    following = F.lead("_end").over(Window.partitionBy("id").orderBy("_end")) - F.lit(MINUTE_MS)
    expires = floor_div(F.col("_last.ts_ms") + F.lit(carry_ms), MINUTE_MS) * F.lit(MINUTE_MS)
    filled = minutes.withColumn("_until", F.least(following, expires)).withColumn(
        "minute_end_ms", F.explode(F.sequence("_end", "_until", F.lit(MINUTE_MS).cast("long")))
    )
    return filled.select(
        "id", "minute_end_ms", F.col("_last.vc").alias("vc"), (F.col("minute_end_ms") - F.col("_last.ts_ms")).alias("age_ms"),
        F.when(F.col("minute_end_ms") == F.col("_end"), F.col("_n")).otherwise(0).alias("readings"),
    )


def level_outliers(
    spark: SparkSession, root: str, baseline_ms: int = HOUR_MS, least: int = 10, deviations: int = 3
) -> DataFrame:
    """Readings more than ``deviations`` standard deviations off their sensor's mean level of the past hour.

    Time is cut into spans of ``baseline_ms``. A baseline is what its own span
    held so far and what is left of the span before, so each reading goes to
    two spans: to its own, and to the next, which it leaves ``baseline_ms``
    after its time. Running sums within a span then give every baseline, and no
    sensor's whole history meets in one task. Sums of squares are kept in two
    parts and the test multiplies by the count, so all stays in whole numbers.
    """
    level = F.col("vc").cast("decimal(10,0)")
    real = _real_levels(spark, root).groupBy("id", "ts_ms", "vc").agg(F.min("seq").alias("seq"))
    moves = real.withColumn("_past", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "id", "seq", "vc", "_past", (floor_div(F.col("ts_ms"), baseline_ms) + F.col("_past")).alias("_span"),
        (F.col("ts_ms") + F.col("_past") * F.lit(baseline_ms)).alias("at"),
    )
    by_time = Window.partitionBy("id", "_span").orderBy("at")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    whole = by_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    past = F.col("_past") == 1

    def baseline(value: Column) -> Column:
        left = F.sum(F.when(past, -value).otherwise(value)).over(earlier)
        return F.coalesce(F.sum(F.when(past, value)).over(whole), F.lit(0)) + F.coalesce(left, F.lit(0))

    square = F.col("vc").cast("long") * F.col("vc")
    scanned = moves.select(
        "id", "seq", "vc", "at", "_past", baseline(F.lit(1)).alias("_n"), baseline(F.col("vc").cast("long")).alias("_total"),
        baseline(F.shiftright(square, 31)).alias("_high"), baseline(square.bitwiseAND(F.lit((1 << 31) - 1))).alias("_low"),
    )
    squares = (F.col("_high").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("_low")).cast("decimal(32,0)")
    count, total = F.col("_n").cast("decimal(12,0)"), F.col("_total").cast("decimal(19,0)")
    off = (count * level - total).cast("decimal(19,0)")
    spread = (count * squares).cast("decimal(38,0)") - (total * total).cast("decimal(38,0)")
    found = scanned.where(~past & (F.col("_n") >= F.lit(least)))
    return found.where(off * off > F.lit(deviations**2) * spread).select(
        "seq", "id", F.col("at").alias("ts_ms"), "vc", F.col("_n").alias("n"), (F.col("_total") / F.col("_n")).alias("mean")
    )
