"""Jobs without reference SQL, checked against plain Python over the same rows."""

import re
import struct
from collections import Counter, defaultdict

import pytest

from tidewater.plans import lines, messages, partials
from tidewater.sources.synthetic import synthetic_partials


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows_of(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def test_encode_partials_bytes(spark, root):
    m = {r.seq: r for r in rows_of(spark, root, "measurements")}
    for r in partials.encode_partials(spark, root).collect():
        src = m[r.seq]
        assert bytes(r.value) == struct.pack(">qqd", src.cnt, src.ts_ms, src.value)
        assert bytes(r.key) == struct.pack(">q", src.ts_ms)


def _decoded(msgs):
    out = {}
    for r in msgs:
        if r.topic == "water-partials" and r.value is not None and len(r.value) >= 24:
            out[(r.partition, r.offset)] = struct.unpack(">qqd", bytes(r.value)[:24])
    return out


def test_decode_partials(spark, root):
    expected = _decoded(rows_of(spark, root, "messages"))
    got = {(r.partition, r.offset): (r.cnt, r.ts_ms, r.value) for r in messages.decode_partials(spark, root).collect()}
    assert got.keys() == expected.keys()
    for k, (c, t, v) in expected.items():
        assert got[k][:2] == (c, t)
        assert struct.pack(">d", got[k][2]) == struct.pack(">d", v)


def test_topic_text_consume(spark, root):
    expected = {
        (r.partition, r.offset): (None if r.value is None else bytes(r.value).decode("utf-8", errors="replace"))
        for r in rows_of(spark, root, "messages")
        if r.topic == "sensor-text"
    }
    got = {(r.partition, r.offset): r.text for r in messages.topic_text_consume(spark, root).collect()}
    assert got == expected


def _first_deliveries(msgs):
    first = {}
    for r in sorted((r for r in msgs if r.topic == "water-partials"), key=lambda r: (r.timestamp, r.partition, r.offset)):
        first.setdefault((None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value)), r)
    return list(first.values())


def test_message_window_totals(spark, root):
    unique = _first_deliveries(rows_of(spark, root, "messages"))
    expected = defaultdict(lambda: [0, 0, 0.0])
    for k, (c, t, v) in _decoded(unique).items():
        e = expected[(t // 5000) * 5000]
        e[0] += 1
        e[1] += c
        e[2] += v
    got = {r.window_start_ms: (r.messages, r.cnt, r.value) for r in messages.message_partials_window_totals(spark, root).collect()}
    assert got.keys() == expected.keys()
    for k, (n, c, v) in expected.items():
        assert got[k][:2] == (n, c) and got[k][2] == pytest.approx(v)


def test_consume_total_to_threshold(spark, root):
    unique = sorted(_first_deliveries(rows_of(spark, root, "messages")), key=lambda r: (r.timestamp, r.partition, r.offset))
    decoded = _decoded(unique)
    totals, expected = {}, {}
    for r in unique:
        if (r.partition, r.offset) not in decoded:
            continue
        c, t, v = decoded[(r.partition, r.offset)]
        if c in expected:
            continue
        tc, tm, tv = totals.get(c, (0, None, 0.0))
        tc, tm, tv = tc + c, t if tm is None else min(tm, t), tv + v
        totals[c] = (tc, tm, tv)
        if tc > 100:
            expected[c] = (tc, tm, tv)
    got = {r.key_cnt: (r.total_cnt, r.earliest_ts_ms, r.total_value) for r in messages.consume_total_to_threshold(spark, root, threshold=100).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][:2] == expected[k][:2] and got[k][2] == pytest.approx(expected[k][2])


def test_keyed_count_window_lines(spark, root):
    windows = {(r.bucket, r.window_no): r for r in partials.keyed_bucket_count_windows(spark, root).collect()}
    got = partials.keyed_count_window_lines(spark, root).collect()
    assert len(got) == len(windows)
    for r in got:
        w = windows[(r.bucket, r.window_no)]
        m = re.fullmatch(r"\((\d+),(\d+\.\d+)\)", r.line)
        assert m, r.line
        assert int(m.group(1)) == w.cnt and float(m.group(2)) == w.value
        assert len(m.group(2)) <= len(repr(w.value)) + 8


VALID = re.compile(r"[+-]?[0-9]+")


def test_socket_lines_top_levels(spark, root):
    counts = Counter()
    for r in rows_of(spark, root, "stream_chunks"):
        pieces = r.payload.split("\n")
        if pieces[-1] == "":
            pieces = pieces[:-1]
        for rec in pieces:
            rec = rec[:-1] if rec.endswith("\r") else rec
            f = rec.split(",")
            if len(f) < 3 or not VALID.fullmatch(f[1]) or not VALID.fullmatch(f[2]):
                continue
            ts, vc = int(f[1]), int(f[2])
            if not (-(2**63) <= ts < 2**63 and -(2**31) <= vc < 2**31):
                continue
            for end in ((ts // 5000 + 1) * 5000, (ts // 5000 + 2) * 5000):
                counts[(end, vc)] += 1
    per_window = defaultdict(list)
    for (end, vc), c in counts.items():
        per_window[end].append((-c, vc))
    expected = {(end, i + 1): (vc, -c) for end, xs in per_window.items() for i, (c, vc) in enumerate(sorted(xs)[:2])}
    got = {(r.window_end_ms, r.rank): (r.vc, r.cnt) for r in lines.socket_lines_top_levels(spark, root).collect()}
    assert got == expected


def test_synthetic_partials_laws(spark):
    n = 100_000
    a = synthetic_partials(spark, n, 7)
    rows = a.collect()
    assert sorted(r.idx for r in rows) == list(range(n))
    assert all(r.cnt == 1 and r.ts_ms == 0 and 0.0 <= r.value < 1.0 for r in rows)
    assert abs(sum(r.value for r in rows) / n - 0.5) < 0.01
    again = {r.idx: r.value for r in synthetic_partials(spark, n, 7).repartition(13).collect()}
    assert again == {r.idx: r.value for r in rows}
    assert {r.idx: r.value for r in synthetic_partials(spark, 10, 8).collect()} != {r.idx: r.value for r in rows[:10]}


def test_synthetic_sum_benchmark(spark, root):
    got = {r.window_size: r for r in partials.synthetic_sum_benchmark(spark, root).collect()}
    n = spark.read.parquet(f"{root}/measurements.parquet").count()
    values = {r.idx: r.value for r in synthetic_partials(spark, n, partials.SEED).collect()}
    for w, r in got.items():
        full = (n // w) * w
        assert (r.windows, r.total_cnt) == (n // w, full)
        assert r.total_value == pytest.approx(sum(values[i] for i in range(full)))


def test_preaggregate_publish_decodes_to_count_windows(spark, root):
    windows = {r.window_no: (r.cnt, r.ts_ms, r.value) for r in partials.global_count_windows(spark, root).collect()}
    got = {}
    for r in partials.preaggregate_publish(spark, root).collect():
        got[r.window_no] = struct.unpack(">qqd", bytes(r.value))
        assert bytes(r.key) == bytes(r.value)[8:16]
    assert got.keys() == windows.keys()
    for k, (c, t, v) in windows.items():
        assert got[k][:2] == (c, t) and got[k][2] == pytest.approx(v)


def test_parse_quarantine_holds_every_bad_line(spark, root, tmp_path):
    out = str(tmp_path / "parse")
    typed = lines.parse_reading_lines(spark, root, out=out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.columns == ["line_id", "source_file", "value", "reason"]
    total = spark.read.parquet(f"{root}/reading_lines.parquet").count()
    assert typed.count() + bad.count() == total
    assert typed.join(bad, "line_id").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "null line", "fewer than 3 fields", "ts is not a 64-bit integer", "vc is not a 32-bit integer"
    }


def test_routes_land_in_their_own_folders(spark, root, tmp_path):
    import os

    from tidewater.plans import sensors

    out = str(tmp_path / "routes")
    routed = sensors.route_sensor_streams(spark, root, out=out)
    folders = sorted(p for p in os.listdir(out) if p.startswith("route="))
    assert folders == ["route=core", "route=main", "route=nrth0"]
    assert routed.count() == spark.read.parquet(f"{root}/readings.parquet").count()


def test_decode_quarantine_has_every_rejected_record(spark, root, tmp_path):
    out = str(tmp_path / "decode")
    decoded = messages.decode_partials(spark, root, out=out)
    rejected = spark.read.parquet(f"{out}/quarantine")
    records = spark.read.parquet(f"{root}/messages.parquet").where("topic = 'water-partials'")
    assert decoded.count() + rejected.count() == records.count()
    assert all(r.value_bytes is None or r.value_bytes < 24 for r in rejected.collect())
