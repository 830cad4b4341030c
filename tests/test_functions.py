"""Column expressions on small literal rows, including edge cases."""

from pyspark.sql import functions as F
from tidewater.functions.parsing import parse_reading
from tidewater.functions.render import plain_double_text, reading_line
from tidewater.functions.text import space_tokens, split_records, utf8_text
from tidewater.functions.timefmt import utc_hour_bucket, utc_millis_text


def test_space_tokens_follow_java_split(spark):
    lines = ["a  b ", " a", "", "  ", "x\ty", "a b   "]
    df = spark.createDataFrame([(x,) for x in lines], "l STRING")
    got = [r.t for r in df.select(space_tokens(F.col("l")).alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"], ["a", "b"]]


def test_strict_reading_parse(spark):
    # Made-up malformed reading lines alongside valid ones.
    lines = ["s1,1,2", "s1,+1,2,extra", "s1,1", "s1, 1,2", "s1,1,2.0", "s1,1,2147483648", "s1,1,2\r", "", "S1,-5,-7", ",9223372036854775807,0", "s1,9223372036854775808,0"]
    df = spark.createDataFrame([(x,) for x in lines], "l STRING")
    got = [tuple(r.p) for r in df.select(parse_reading(F.col("l")).alias("p")).collect()]
    ok = [(g[0], g[1], g[2]) for g in got if g[3] is None]
    assert ok == [("s1", 1, 2), ("s1", 1, 2), ("S1", -5, -7), ("", 9223372036854775807, 0)]
    assert sum(1 for g in got if g[3] is not None) == 7


def test_split_records(spark):
    df = spark.createDataFrame([("a##b####c",), ("a\r\nb\rc\n",), ("x\n\r",), ("\n\n",), ("",)], "p STRING")
    hashes = df.limit(1).select(split_records(F.col("p"), "##").alias("r")).first().r
    assert hashes == ["a", "b", "", "c"]
    lf = [r.r for r in df.select(split_records(F.col("p"), "\n").alias("r")).collect()]
    assert lf[1:] == [["a", "b\rc"], ["x", ""], ["", ""], []]


def test_utf8_repair(spark):
    # Deliberately ill-formed UTF-8, made up for the test.
    vals = [b"ok", b"\xff\xfe", b"a\xe2\x82", "café".encode(), b"", None]
    df = spark.createDataFrame([(v,) for v in vals], "b BINARY")
    got = [r.t for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [v.decode("utf-8", errors="replace") if v is not None else None for v in vals]


def test_render_and_time_text(spark):
    df = spark.createDataFrame([("s1", 1, 1), ("x'y", -3, None)], "id STRING, ts BIGINT, vc INT")
    got = [r.l for r in df.select(reading_line(F.col("id"), F.col("ts"), F.col("vc")).alias("l")).collect()]
    assert got == ["WaterSensor{id='s1', ts=1, vc=1}", "WaterSensor{id='x'y', ts=-3, vc=null}"]
    t = spark.createDataFrame([(1772409605000,), (-1,), (0,)], "ms BIGINT").select(
        utc_millis_text(F.col("ms")).alias("a"), utc_hour_bucket(F.col("ms")).alias("b")
    ).collect()
    assert [(r.a, r.b) for r in t] == [
        ("2026-03-02 00:00:05.000", "2026-03-02 00"),
        ("1969-12-31 23:59:59.999", "1969-12-31 23"),
        ("1970-01-01 00:00:00.000", "1970-01-01 00"),
    ]


def test_plain_double_text_is_shortest_positional(spark):
    vals = [4.75, 10.0, 0.1, 0.0004007349163087638, 5.4089788407885035e-05, 1e7, 123456789.5, 1e-4, -2.5e-5, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v DOUBLE")
    got = [r.t for r in df.select(plain_double_text(F.col("v")).alias("t")).collect()]
    assert got == ["4.75", "10.0", "0.1", "0.0004007349163087638", "0.000054089788407885035", "10000000.0", "123456789.5", "0.0001", "-0.000025", "0.0"]
    assert [float(x) for x in got] == vals


def test_partial_and_state_templates(spark):
    from tidewater.functions.render import partial_line, state_line

    df = spark.createDataFrame([(1, 2, 0.5, "s1", None), (3, 0, 1e-5, "s2", 7)], "c BIGINT, t BIGINT, v DOUBLE, k STRING, s INT")
    got = df.select(
        partial_line(F.col("c"), F.col("v")).alias("a"),
        partial_line(F.col("c"), F.col("v"), F.col("t")).alias("b"),
        state_line(F.col("k"), F.col("s")).alias("c"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("MyNum{count=1, value=0.5}", "MyData{count=1, timestamp=2, value=0.5}", "s1 null"),
        ("MyNum{count=3, value=0.00001}", "MyData{count=3, timestamp=0, value=0.00001}", "s2 7"),
    ]


def test_event_time_on_batch_keeps_rows(spark):
    from tidewater.operators.windows import with_event_time

    df = spark.createDataFrame([(1000,), (500,)], "ts BIGINT")
    rows = with_event_time(df, "ts", 3000).collect()
    assert [r.event_time.timestamp() for r in rows] == [1.0, 0.5]
