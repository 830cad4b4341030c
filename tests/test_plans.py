"""Batch jobs stay on the JVM: no Python evaluation in their physical plans, and pruned scans."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.plans import lines, messages, partials, sensors

JOBS = [
    sensors.keyed_window_top_levels,
    sensors.all_window_top_levels,
    sensors.top_levels_report,
    sensors.running_level_sum,
    sensors.level_jump_alerts,
    sensors.ttl_last_high_level,
    sensors.shard_row_counter,
    sensors.readings_event_time,
    lines.running_max_level,
    lines.socket_word_count,
    lines.word_totals,
    lines.delimited_record_ingest,
    partials.global_count_windows,
    partials.keyed_count_window_lines,
    partials.first_threshold_crossing,
    partials.salted_window_grand_total,
    partials.partials_codec_roundtrip,
    messages.redelivered_message_dedupe,
    messages.topic_text_consume,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plan(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


def test_flagship_reads_only_two_columns(spark, data_dir):
    df = sensors.keyed_window_top_levels(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ts_ms:bigint,vc:int>" in plan
    assert "IsNotNull(vc)" in plan


def test_key_partitioning_co_locates_sensors(spark, data_dir):
    from pyspark.sql import functions as F

    df = sensors.key_partitioned_readings(spark, f"{data_dir}/sf0.01")
    spread = df.select("id", F.spark_partition_id().alias("p")).distinct().groupBy("id").count()
    assert spread.where(F.col("count") > 1).count() == 0
    assert df.count() == spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet").count()


def test_command_line_default_job(spark, data_dir, tmp_path):
    """``python -m tidewater`` runs the sliding top-N report with size, slide and n from its arguments."""
    from tidewater.__main__ import main

    out = str(tmp_path / "top")
    main(["--root", f"{data_dir}/sf0.001", "--size", "20000", "--slide", "10000", "--n", "3", "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in sensors.keyed_window_top_levels(spark, f"{data_dir}/sf0.001", 20000, 10000, 3).collect())
    assert got == expected and max(r[1] for r in got) == 3


def test_level_outliers_read_the_readings_once_and_know_each_past_hour(spark, tmp_path):
    """Made-up readings over four hours, from before 1970 on, many of them exactly an hour apart."""
    rnd = random.Random(3)
    rows = [(k, rnd.choice("ab"), rnd.randrange(-12, 60) * 300_000 + rnd.choice([0, 0, 1]), rnd.choice([1, 2, 2, 3, 90])) for k in range(400)]
    frame = spark.createDataFrame(rows, "seq LONG, id STRING, ts_ms LONG, vc INT")
    frame.withColumns({"shard": F.lit(0), "ingest_ts": F.timestamp_millis("ts_ms")}).write.parquet(str(tmp_path / "readings.parquet"))
    found = sensors.level_outliers(spark, str(tmp_path))
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    kept = {(i, t, v): s for s, i, t, v in reversed(rows)}
    expected = {}
    for (i, t, v), s in kept.items():
        past = [w for j, u, w in kept if j == i and t - 3_600_000 <= u < t]
        n, total = len(past), sum(past)
        if n >= 10 and (n * v - total) ** 2 > 9 * (n * sum(w * w for w in past) - total**2):
            expected[s] = (i, t, v, n, total / n)
    assert expected
    assert {r.seq: (r.id, r.ts_ms, r.vc, r.n, r.mean) for r in found.collect()} == expected
