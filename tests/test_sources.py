"""Text sources and sinks on files the tests write."""

from pyspark.sql import functions as F

from tidewater.sources.files import read_hourly_text, write_hourly_text
from tidewater.sources.text import delimited_file_records, text_scan


def test_text_scan_keeps_lines_verbatim(spark, tmp_path):
    # Made-up traffic-log lines: tabs, empty fields and trailing spaces.
    lines = ["1 \t10000000001\t192.0.2.1\t\t\t10\t20\t200", "2\t10000000002\t198.51.100.7\texample.invalid\t5\t6\t404 ", ""]
    path = tmp_path / "log.txt"
    path.write_bytes("\n".join(lines).encode() + b"\nlast")
    got = [r.value for r in text_scan(spark, str(path)).collect()]
    assert got == lines + ["last"]


def test_delimited_file_records(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"a##b####c")
    got = [r.value for r in delimited_file_records(spark, str(tmp_path / "a.txt"), "##").collect()]
    assert got == ["a", "b", "", "c"]
    (tmp_path / "b.txt").write_bytes(b"a\r\nb\rc\n\nd\r")
    got = [r.value for r in delimited_file_records(spark, str(tmp_path / "b.txt"), "\n").collect()]
    assert got == ["a", "b\rc", "", "d"]


def test_hourly_text_round_trip(spark, tmp_path):
    rows = [("2026-03-02 13", "x"), ("2026-03-02 13", "y"), ("2026-03-02 14", "z")]
    df = spark.createDataFrame(rows, "bucket STRING, line STRING")
    out = str(tmp_path / "files")
    write_hourly_text(df, out, records_per_file=1)
    assert sorted(tuple(r) for r in read_hourly_text(spark, out).collect()) == sorted(rows)
    files = [p for p in (tmp_path / "files" / "bucket=2026-03-02 13").iterdir() if p.name.endswith(".txt")]
    assert len(files) == 2


def test_synthetic_readings_are_reproducible(spark):
    from tidewater.sources.synthetic import synthetic_readings

    a = {r.idx: (r.id, r.ts_ms, r.vc) for r in synthetic_readings(spark, 500, 3, start_ms=1000).collect()}
    b = {r.idx: (r.id, r.ts_ms, r.vc) for r in synthetic_readings(spark, 500, 3, start_ms=1000).repartition(4).collect()}
    assert a == b and sorted(a) == list(range(500))
    assert {v[0] for v in a.values()} <= {f"s{i}" for i in range(10)} and all(0 <= v[2] < 10 for v in a.values())
    assert [a[i][1] for i in range(3)] == [1000, 1050, 1100]


def test_synthetic_partials_stream_runs(spark, tmp_path):
    from tidewater.sources.synthetic import synthetic_partials_stream

    q = (
        synthetic_partials_stream(spark, 50, 1).writeStream.format("memory").queryName("partials_probe")
        .option("checkpointLocation", str(tmp_path / "ck")).start()
    )
    try:
        for _ in range(60):
            if q.awaitTermination(0.5) or spark.sql("SELECT count(*) FROM partials_probe").first()[0] > 0:
                break
    finally:
        q.stop()
    rows = spark.sql("SELECT * FROM partials_probe").collect()
    assert rows and all(r.cnt == 1 and r.ts_ms == 0 and 0 <= r.value < 1 for r in rows)


def test_recording_callback_keeps_latest_committed_attempt(spark, tmp_path):
    """A retried task's rows count once; an attempt that never committed is ignored."""
    from tidewater.sources.callback import RecordingCallback

    rec = RecordingCallback(str(tmp_path / "rec"), spark.createDataFrame([], "seq BIGINT, id STRING").schema)
    fs, root = rec._fs()
    for attempt, rows, commit in [(0, [(1, "a"), (2, "b")], True), (1, [(1, "a"), (2, "b"), (3, "c")], True), (2, [(9, "z")], False)]:
        base = f"{root}/partition=0/attempt={attempt}"
        fs.create_dir(base, recursive=True)
        rec._write(fs, base, rows, 0)
        if commit:
            with fs.open_output_stream(f"{base}/_COMMITTED") as m:
                m.write(b"")
    base = f"{root}/partition=1/attempt=0"
    fs.create_dir(base, recursive=True)
    rec._write(fs, base, [(4, "d")], 0)
    with fs.open_output_stream(f"{base}/_COMMITTED") as m:
        m.write(b"")
    assert sorted(tuple(r) for r in rec.recorded(spark).collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_batches_are_kept_once_without_deleting(spark, tmp_path):
    """A batch written twice (a replay after a restart) reads back once; an attempt without a commit record is ignored."""
    from tidewater.streaming.runner import read_batches, write_batch

    folder = str(tmp_path / "out")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "n BIGINT, s STRING")
    write_batch(one, folder, 0)
    write_batch(one, folder, 0)
    write_batch(spark.createDataFrame([(3, "c")], "n BIGINT, s STRING"), folder, 1)
    one.write.parquet(f"{folder}/data/batch_id=1/attempt=zzz-uncommitted")
    got = sorted(tuple(r) for r in read_batches(spark, folder, "n BIGINT, s STRING").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    assert read_batches(spark, str(tmp_path / "none"), "n BIGINT, s STRING").count() == 0


def test_hourly_files_do_not_multiply_with_tasks(spark, tmp_path):
    hour = F.concat(F.lit("2026-03-02 0"), F.col("id") % 3).alias("bucket")
    lines = spark.range(0, 300, 1, 16).select(hour, F.col("id").cast("string").alias("line"))
    write_hourly_text(lines, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").glob("*/*.txt"))) == 3
    assert read_hourly_text(spark, str(tmp_path / "files")).count() == 300
