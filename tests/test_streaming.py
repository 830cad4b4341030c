"""Streams equal batches across several micro-batches and a restart from the checkpoint.

The test splits a table into files by arrival order, replays the first
files, stops, adds the rest, and resumes from the same checkpoint folder.
"""

import pytest
from pyspark.sql import functions as F

from tidewater.plans import lines, messages, partials, sensors
from tidewater.plans.compare import same_rows
from tidewater.streaming import jobs as streams


def split_table(spark, src_root, dst_root, name, order, parts):
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        path = f"{dst_root}/staging/{name}-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def publish_part(spark, staged, dst_root, name, i):
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


CASES = [
    ("readings", "seq", streams.stream_running_level_sum, sensors.running_level_sum),
    ("readings", "seq", streams.stream_level_jump_alerts, sensors.level_jump_alerts),
    ("readings", "seq", streams.stream_shard_row_counter, sensors.shard_row_counter),
    ("readings", "seq", streams.stream_ttl_last_high_level, sensors.ttl_last_high_level),
    ("readings", "seq", streams.stream_readings_hourly_files, sensors.readings_hourly_files),
    ("readings", "seq", streams.stream_alert_lines_hourly_files, sensors.alert_lines_hourly_files),
    ("readings", "seq", streams.stream_route_sensor_streams, sensors.route_sensor_streams),
    ("stream_chunks", "chunk_id", streams.stream_delimited_record_ingest, lines.delimited_record_ingest),
    ("measurements", "seq", streams.stream_global_count_windows, partials.global_count_windows),
    ("measurements", "seq", streams.stream_count_window_cascade, partials.count_window_cascade),
    ("measurements", "seq", streams.stream_keyed_bucket_count_windows, partials.keyed_bucket_count_windows),
    ("measurements", "seq", streams.stream_running_total_above, partials.running_total_above),
    ("measurements", "seq", streams.stream_first_threshold_crossing, partials.first_threshold_crossing),
    ("text_lines", "line_id", streams.stream_word_count, lines.word_totals),
    ("reading_lines", "line_id", streams.stream_running_max_level, lines.running_max_level),
    ("reading_lines", "line_id", streams.stream_parse_reading_lines, lines.parse_reading_lines),
]


@pytest.mark.parametrize("table,order,stream_job,batch_job", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_restart_equals_batch(spark, data_dir, tmp_path, table, order, stream_job, batch_job):
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path / "root")
    staged = split_table(spark, src, root, table, order, 3)
    folder = str(tmp_path / "run")
    publish_part(spark, staged[0], root, table, 0)
    publish_part(spark, staged[1], root, table, 1)
    stream_job(spark, root, folder=folder, files_per_trigger=1)
    publish_part(spark, staged[2], root, table, 2)
    got_df = stream_job(spark, root, folder=folder, files_per_trigger=1)
    expected_df = batch_job(spark, src)
    got = [tuple(r) for r in got_df.select(*expected_df.columns).collect()]
    expected = [tuple(r) for r in expected_df.collect()]
    assert same_rows(got, expected) is None, same_rows(got, expected)


IN_ANY_ORDER = [
    ("readings", streams.stream_current_levels, sensors.current_levels),
    ("readings", streams.stream_shard_row_counter, sensors.shard_row_counter),
    ("measurements", streams.stream_global_count_windows, partials.global_count_windows),
    ("measurements", streams.stream_count_window_cascade, partials.count_window_cascade),
    ("measurements", streams.stream_keyed_bucket_count_windows, partials.keyed_bucket_count_windows),
    ("measurements", streams.stream_running_total_above, partials.running_total_above),
    ("measurements", streams.stream_first_threshold_crossing, partials.first_threshold_crossing),
]


@pytest.mark.parametrize("table,stream_job,batch_job", IN_ANY_ORDER, ids=[c[1].__name__ for c in IN_ANY_ORDER])
def test_files_may_overlap_in_sequence(spark, data_dir, tmp_path, table, stream_job, batch_job):
    """Rows dealt to files at random, one file a batch, with a restart before the last."""
    src, root, folder = f"{data_dir}/sf0.001", str(tmp_path / "root"), str(tmp_path / "run")
    rows = spark.read.parquet(f"{src}/{table}.parquet").withColumn("_file", F.pmod(F.xxhash64("seq"), F.lit(4)))
    for file in range(4):
        rows.where(F.col("_file") == file).drop("_file").coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        if file >= 2:
            got_df = stream_job(spark, root, folder=folder, files_per_trigger=1)
    expected_df = batch_job(spark, src)
    got = [tuple(r) for r in got_df.select(*expected_df.columns).collect()]
    assert same_rows(got, [tuple(r) for r in expected_df.collect()]) is None


def test_published_windows_need_files_in_sequence(spark, tmp_path):
    root = str(tmp_path / "root")
    for start in (100, 0):
        spark.range(start, start + 50).selectExpr("id AS seq", "1L AS cnt", "id AS ts_ms", "0.5D AS value").coalesce(1).write.mode("append").parquet(f"{root}/measurements.parquet")
    with pytest.raises(Exception, match="needs them in order"):
        streams.stream_topic_publish_partials(spark, root, folder=str(tmp_path / "run"), files_per_trigger=1)


def test_windowed_counts_drop_only_late_rows(spark, data_dir, tmp_path):
    """Across micro-batches each window is emitted once; counts lie between on-time and all rows.

    A row is strictly on time for a window when the window's end exceeds the
    largest earlier event time (any row, with or without a level) minus 3 s.
    """
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path / "root")
    for i, staged in enumerate(split_table(spark, src, root, "readings", "seq", 4)):
        publish_part(spark, staged, root, "readings", i)
    got = streams.stream_keyed_window_level_counts(spark, root, folder=str(tmp_path / "run"), files_per_trigger=1)
    rows = {(r.window_end_ms, r.vc): r.cnt for r in got.collect()}
    assert len(rows) == got.count()
    on_time, every = {}, {}
    largest = None
    for r in sorted(spark.read.parquet(f"{src}/readings.parquet").collect(), key=lambda r: r.seq):
        if r.vc is not None:
            for end in ((r.ts_ms // 5000 + 1) * 5000, (r.ts_ms // 5000 + 2) * 5000):
                every[(end, r.vc)] = every.get((end, r.vc), 0) + 1
                if largest is None or end > largest - 3000:
                    on_time[(end, r.vc)] = on_time.get((end, r.vc), 0) + 1
        largest = r.ts_ms if largest is None else max(largest, r.ts_ms)
    assert set(on_time) <= set(rows) <= set(every)
    assert all(on_time.get(k, 0) <= rows[k] <= every[k] for k in rows)


def test_ttl_stream_carries_state_across_batches(spark, tmp_path):
    """Dense made-up readings: state must cross batch boundaries, expire at exactly 5 s, and renew on reads."""
    import datetime
    import random

    from tidewater.operators.running import last_high_with_ttl
    from tidewater.schemas import READINGS

    rnd = random.Random(9)
    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows, clock = [], {"hot": 0, "cold": 0}
    for seq in range(400):
        sensor = "hot" if rnd.random() < 0.75 else "cold"
        clock[sensor] += rnd.choice([500, 1000, 2000, 4999, 5000, 7000])
        vc = rnd.choice([1, 3, 6, 9, 12, None])
        rows.append((seq, sensor, clock[sensor], vc, 0, t0 + datetime.timedelta(milliseconds=clock[sensor])))
    root = str(tmp_path / "root")
    for part in range(4):
        chunk = rows[part * 100:(part + 1) * 100]
        spark.createDataFrame(chunk, READINGS).coalesce(1).write.mode("append").parquet(f"{root}/readings.parquet")
    got = {r.seq: r.last_high for r in streams.stream_ttl_last_high_level(spark, root, folder=str(tmp_path / "run"), files_per_trigger=1).collect()}
    df = spark.createDataFrame(rows, READINGS)
    expected = {r.seq: r.last_high for r in last_high_with_ttl(df, "id", "vc", "seq", "ingest_ts", 5000, 5).collect()}
    assert got == expected
    assert sum(1 for v in got.values() if v is not None) > 50


def test_ttl_state_outlives_a_feed_with_an_earlier_clock(spark, tmp_path):
    """Made-up readings: the second feed starts at an earlier clock time, after a restart."""
    import datetime

    from tidewater.operators.running import last_high_with_ttl
    from tidewater.schemas import READINGS

    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    root, rows = str(tmp_path / "root"), []
    for part, start in enumerate((600, 0, 20)):
        chunk = [
            (seq, "ab"[seq % 2], 0, 9 if seq % 10 < 2 else 3, 0, t0 + datetime.timedelta(seconds=start + seq % 20))
            for seq in range(part * 20, part * 20 + 20)
        ]
        rows += chunk
        spark.createDataFrame(chunk, READINGS).coalesce(1).write.mode("append").parquet(f"{root}/readings.parquet")
        if part != 1:
            got = streams.stream_ttl_last_high_level(spark, root, folder=str(tmp_path / "run"), files_per_trigger=1)
    expected = last_high_with_ttl(spark.createDataFrame(rows, READINGS), "id", "vc", "seq", "ingest_ts", 5000, 5)
    assert {r.seq: r.last_high for r in got.collect()} == {r.seq: r.last_high for r in expected.collect()}


def test_rolled_files_hold_every_line_once(spark, tmp_path):
    """Made-up lines over two hours, one file a batch, with a restart: files span under a minute and close at 200 bytes."""
    import datetime
    from collections import Counter

    t0 = datetime.datetime(2026, 3, 2, 9, 58, tzinfo=datetime.timezone.utc)
    texts = ["", "a,1,2", "a,1,2", "wl-mühle,7,9\r", "#" * 300]
    rows = [(k, "f", t0 + datetime.timedelta(seconds=7 * k % 240), texts[k % 5]) for k in range(150)]
    root, folder = str(tmp_path / "root"), str(tmp_path / "run")
    for part in range(3):
        some = spark.createDataFrame(rows[part * 50 : part * 50 + 50], "line_id LONG, source_file STRING, received_at TIMESTAMP, value STRING")
        some.coalesce(1).write.mode("append").parquet(f"{root}/reading_lines.parquet")
        if part:
            manifest = streams.stream_minute_rolled_files(spark, root, folder=folder, files_per_trigger=1, size=200).collect()
    found, lines = Counter(), Counter()
    for entry in manifest:
        with open(entry.file, "rb") as file:
            data = file.read()
        kept = data.decode().split("\n")[:-1]
        assert (len(data), len(kept)) == (entry.bytes, entry.lines)
        assert entry.bytes - len(kept[-1].encode()) - 1 < 200
        assert (entry.last_received - entry.first_received).total_seconds() < 60
        found.update((entry.bucket, line) for line in kept)
        lines[entry.bucket] += entry.lines
    assert found == Counter((r[2].strftime("%Y-%m-%d %H"), r[3]) for r in rows)
    assert len({entry.file for entry in manifest}) == len(manifest) and len(lines) == 2


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (streams.stream_topic_consume_total, messages.consume_total_to_threshold),
        (streams.stream_topic_text_consume, messages.topic_text_consume),
        (streams.stream_topic_text_publish, lines.topic_text_publish),
        (streams.stream_callback_delivery, sensors.callback_delivery),
    ],
)
def test_topic_and_callback_streams_equal_batches(spark, data_dir, stream_job, batch_job):
    root = f"{data_dir}/sf0.001"
    expected = batch_job(spark, root)
    got = stream_job(spark, root).select(*expected.columns)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) is None
