"""Partial-sum operators on nine literal partials: cnt 1, value 1..9, ts_ms 1000 * value."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.aggregates import cascade_count_windows, count_windows, dense_count_window_totals, merge_partials, salted_totals, window_size_sweep
from tidewater.operators.running import first_crossing, running_totals_above
from tidewater.operators.windows import tumbling_sums


@pytest.fixture(scope="module")
def nine(spark):
    rows = [(i, 1, 1000 * v, float(v)) for i, v in enumerate(range(1, 10))]
    return spark.createDataFrame(list(reversed(rows)), "seq BIGINT, cnt BIGINT, ts_ms BIGINT, value DOUBLE")


def test_merge_and_salt(nine):
    m = merge_partials(nine.withColumn("g", F.lit(0)), ["g"]).first()
    assert (m.cnt, m.ts_ms, m.value) == (9, 1000, 45.0)
    s = salted_totals(nine, "seq", 3).first()
    assert (s.total_cnt, s.total_value) == (9, 45.0)


@pytest.mark.parametrize("block", [1, 10_000])
def test_count_windows(nine, block):
    got = [(r.cnt, r.value) for r in count_windows(nine, 2, "seq", rows_per_block=block).orderBy("window_no").collect()]
    assert got == [(2, 3.0), (2, 7.0), (2, 11.0), (2, 15.0)]
    cascade = [(r.cnt, r.value) for r in cascade_count_windows(nine, [2, 2], "seq", rows_per_block=block).orderBy("window_no").collect()]
    assert cascade == [(4, 10.0), (4, 26.0)]
    keyed = count_windows(nine.withColumn("odd", F.pmod("value", F.lit(2)).cast("int")), 2, "seq", key="odd", rows_per_block=block)
    got = {(r.odd, r.window_no): (r.cnt, r.value) for r in keyed.collect()}
    assert got == {(1, 0): (2, 4.0), (1, 1): (2, 12.0), (0, 0): (2, 6.0), (0, 1): (2, 14.0)}


def test_thresholds(nine):
    above = [(r.total_cnt, r.total_value) for r in running_totals_above(nine, "seq", 7).orderBy("seq").collect()]
    assert above == [(8, 36.0), (9, 45.0)]
    first = first_crossing(nine.withColumn("k", F.lit(1)), "k", "seq", 7).collect()
    assert [(r.total_cnt, r.total_value, r.earliest) for r in first] == [(8, 36.0, 1000)]


def test_sweep_and_tumbling(nine):
    sweep = {r.window_size: (r.windows, r.total_cnt, r.total_value) for r in window_size_sweep(nine, [1, 2, 4, 20], "seq").collect()}
    assert sweep == {1: (9, 9, 45.0), 2: (4, 8, 36.0), 4: (2, 8, 36.0), 20: (0, 0, 0.0)}
    t = {r.window_start_ms: (r.cnt, r.value) for r in tumbling_sums(nine, "ts_ms", 5000).collect()}
    assert t == {0: (4, 10.0), 5000: (5, 35.0)}


@pytest.mark.parametrize("block", [3, 50, 10_000])
def test_largest_values(spark, block):
    import random

    from tidewater.operators.aggregates import largest_values

    rnd = random.Random(11)
    values = rnd.sample(range(-5000, 10**7), 900) + [10**12]
    df = spark.createDataFrame([(v,) for v in values], "s BIGINT").repartition(7)
    for k in (1, 5, 64, 900, 2000):
        assert largest_values(df, "s", k, rows_per_block=block) == sorted(values, reverse=True)[:k]


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
@pytest.mark.parametrize("shuffled", [False, True])
def test_dense_window_totals_leave_out_the_short_window(spark, n, shuffled):
    rows = spark.range(0, 500, 1, 7).selectExpr("id AS idx", "id % 3 AS cnt", "CAST(id AS DOUBLE) AS value")
    rows = rows.repartition(5, "cnt") if shuffled else rows
    covered = range(500 // n * n)
    expected = (500 // n, sum(k % 3 for k in covered), float(sum(covered)))
    assert tuple(dense_count_window_totals(rows, n).first()) == expected
    assert tuple(dense_count_window_totals(rows.limit(0), n).first()) == (0, 0, 0.0)
