"""Streams whose input breaks anywhere or is joined late: socket reads and topics with a backlog."""

import random
import struct
from datetime import datetime, timedelta, timezone

import pytest

from tidewater.schemas import MESSAGES
from tidewater.streaming import jobs as streams
from tidewater.streaming.reassembly import reassembled_records
from tidewater.streaming.runner import read_batches

READS = "source STRING, read_no LONG, payload STRING"


def records_of(source, text, size):
    """Records as a plain buffer finds them: an unfinished last line is none."""
    start = 0
    for number, line in enumerate(text.split("\n")[:-1]):
        last = start + len(line)
        yield source, number, line.removesuffix("\r"), start // size, last // size
        start = last + 1


@pytest.mark.parametrize("size", [1, 3, 50])
def test_records_outlive_every_break(spark, tmp_path, size):
    """Made-up lines of three gateways; reads are dealt to files at random, with a restart after each file."""
    rnd = random.Random(size)
    pieces = ["", "\r", "a,1,2\r", "wl-mühle,7,9", "\r\r", "x" * 40]
    texts = {name: "\n".join(rnd.choice(pieces) for _ in range(n)) + end for name, n, end in [("a", 40, "\n"), ("b", 25, ""), ("c", 1, "\n\n")]}
    reads = [(s, k // size, t[k : k + size]) for s, t in texts.items() for k in range(0, len(t), size)]
    rnd.shuffle(reads)
    third = len(reads) // 3 + 1
    for at in range(0, len(reads), third):
        spark.createDataFrame(reads[at : at + third], READS).coalesce(2).write.mode("append").parquet(str(tmp_path / "reads"))
        stream = spark.readStream.schema(READS).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "reads"))
        found = [tuple(r) for r in reassembled_records(stream, str(tmp_path / "run")).collect()]
        assert len(found) == len(set(found))
    assert sorted(found) == sorted(r for s, t in texts.items() for r in records_of(s, t, size))


def test_records_of_no_reads_and_null_payloads(spark, tmp_path):
    folder = str(tmp_path / "reads")
    spark.createDataFrame([], READS).write.parquet(folder)
    stream = spark.readStream.schema(READS).parquet(folder)
    assert reassembled_records(stream, str(tmp_path / "run")).count() == 0
    spark.createDataFrame([("a", 0, "x"), ("a", 1, None), ("a", 2, "y\n")], READS).write.mode("append").parquet(folder)
    found = reassembled_records(spark.readStream.schema(READS).parquet(folder), str(tmp_path / "run"))
    assert [tuple(r) for r in found.collect()] == [("a", 0, "xy", 0, 2)]


def add_messages(spark, root, *places):
    """Made-up partials at each (partition, offset); a null count stands for a value too short to decode."""
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    value = lambda cnt: b"short" if cnt is None else struct.pack(">qqd", cnt, -5, 0.25) + b"more"
    rows = [(None, value(cnt), streams.PARTIALS_TOPIC, part, offset, at, 0) for part, offset, cnt in places]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/messages.parquet")


def test_the_backlog_stays_unread_over_restarts(spark, tmp_path):
    root, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    run = lambda: sorted(map(tuple, streams.stream_topic_latest_partials(spark, root, folder=folder, files_per_trigger=1).collect()))
    add_messages(spark, root, (0, 3, 1), (0, 7, 1), (1, 2, 1))
    assert run() == []
    add_messages(spark, root, (0, 8, 2), (0, 9, None), (2, 0, 3))
    add_messages(spark, root, (1, 5, 4))
    newer = [(0, 8, 2, -5, 0.25), (1, 5, 4, -5, 0.25), (2, 0, 3, -5, 0.25)]
    assert run() == newer == run()
    rejected = read_batches(spark, f"{folder}/quarantine", "topic STRING, partition INT, offset LONG, value_bytes INT")
    assert [tuple(r)[1:] for r in rejected.collect()] == [(0, 9, 5)]


def test_the_earliest_delivery_of_a_message_counts(spark, tmp_path):
    """Made-up partials of 600: ``a`` is delivered again after ``b`` and ``c``, in its own file and in a later one."""
    root, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def totals_after(*deliveries):
        rows = [
            (name.encode(), struct.pack(">qqd", cnt, 7, value), streams.PARTIALS_TOPIC, 0, second, start + timedelta(seconds=second), 0)
            for name, cnt, value, second in deliveries
        ]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/messages.parquet")
        return sorted(map(tuple, streams.stream_topic_consume_total(spark, root, folder=folder, files_per_trigger=1).collect()))

    a, b, c = ("a", 600, 1.0), ("b", 600, 10.0), ("c", 600, 100.0)
    assert totals_after((*a, 4), (*c, 3), (*b, 2), (*a, 1), ("d", 700, 1.0, 5)) == [(600, 1200, 7, 11.0)]
    assert totals_after((*a, 6), ("d", 700, 1.0, 7)) == [(600, 1200, 7, 11.0)]
    assert totals_after(("e", 700, 2.0, 8)) == [(600, 1200, 7, 11.0), (700, 1400, 7, 3.0)]
