"""Watermark semantics of the streaming top-N: a late row is dropped only where its window has closed.

Rows are made up for the test. Each micro-batch is one file: the data, a
spacer that lets the watermark pass 5000, a row late for the window ending
at 5000 but in time for the one ending at 10000, and a far-future sentinel
that closes the earlier windows.
"""

import datetime
import time

from tidewater.plans import sensors
from tidewater.schemas import READINGS
from tidewater.streaming import jobs as streams

BATCHES = [
    [("s1", 1000, 1), ("s1", 2000, 1), ("s2", 3000, 2), ("s3", 4000, 3), ("s1", 5000, 2), ("s2", 9000, 2)],
    [("s1", 9500, 3)],
    [("s3", 4500, 3)],
    [("s1", 60000, 9)],
]


def write_batches(spark, root, batches):
    seq = 0
    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    for i, rows in enumerate(batches):
        data = []
        for sensor, ts, vc in rows:
            data.append((seq, sensor, ts, vc, 0, t0 + datetime.timedelta(seconds=seq)))
            seq += 1
        spark.createDataFrame(data, READINGS).coalesce(1).write.mode("append").parquet(f"{root}/readings.parquet")
        time.sleep(0.05)


def top(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.window_end_ms, []).append((r.rank, r.vc, r.cnt))
    return {k: [(vc, cnt) for _, vc, cnt in sorted(v)] for k, v in out.items()}


def test_late_row_counts_only_in_open_window(spark, tmp_path):
    stream_root = str(tmp_path / "stream")
    write_batches(spark, stream_root, BATCHES)
    got = top(streams.stream_keyed_window_top_levels(
        spark, stream_root, folder=str(tmp_path / "run"), files_per_trigger=1, close_at_end=False
    ))
    assert got == {5000: [(1, 2), (2, 1)], 10000: [(2, 3), (3, 3)], 15000: [(2, 2), (3, 1)]}

    batch_root = str(tmp_path / "batch")
    write_batches(spark, batch_root, BATCHES[:3])
    assert top(sensors.keyed_window_top_levels(spark, batch_root)) == {
        5000: [(1, 2), (3, 2)], 10000: [(2, 3), (3, 3)], 15000: [(2, 2), (3, 1)]
    }
