"""Block-ordered scans equal a plain Python fold, whatever the block size and partitioning.

The rows are built here: one hot key holding most rows, several small keys,
gaps in the order column, and repeated values.
"""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.aggregates import count_windows
from tidewater.operators.ordered import running_aggregates
from tidewater.operators.running import first_crossing, jump_alerts, last_high_with_ttl, running_argmax

SCHEMA = "seq BIGINT, k STRING, v INT, t BIGINT"


def make_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows, seq = [], 1000
    for _ in range(n):
        seq += rnd.choice([1, 1, 2, 7, 100])
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}"
        rows.append((seq, k, rnd.choice([0, 3, 5, 6, 11, 20, 20, 40]), rnd.choice([0, 1000, 4999, 5000, 7000])))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_key(rows):
    out = {}
    for r in sorted(rows):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("block", [1, 3, 50, 10_000])
def test_running_aggregates_match_fold(df, rows, block):
    res = running_aggregates(
        df,
        "seq",
        {"s": ("sum", "v"), "c": ("count", F.lit(1)), "m": ("max", "v"), "f": ("first", "t"), "l": ("last", "v")},
        ["k"],
        inclusive=False,
        rows_per_block=block,
    )
    got = {r["seq"]: (r["s"], r["c"], r["m"], r["f"], r["l"]) for r in res.collect()}
    expected = {}
    for k, rs in by_key(rows).items():
        for i, r in enumerate(rs):
            before = rs[:i]
            expected[r[0]] = (
                sum(x[2] for x in before) if before else None,
                len(before),
                max(x[2] for x in before) if before else None,
                rs[0][3],
                before[-1][2] if before else None,
            )
    assert got == expected


@pytest.mark.parametrize("block", [2, 10_000])
def test_global_running_sum(df, rows, block):
    res = running_aggregates(df, "seq", {"s": ("sum", "v")}, rows_per_block=block)
    got = {r["seq"]: r["s"] for r in res.collect()}
    total, expected = 0, {}
    for r in sorted(rows):
        total += r[2]
        expected[r[0]] = total
    assert got == expected


@pytest.mark.parametrize("block", [1, 4, 10_000])
def test_jump_alerts_and_argmax(df, rows, block):
    alerts = jump_alerts(df, "k", "v", "seq", 10, rows_per_block=block)
    got = {(r["seq"], r["prev_vc"]) for r in alerts.collect()}
    expected = set()
    best_got = {r["seq"]: (r["best"]["v"], r["best"]["seq"]) for r in running_argmax(df, "k", "v", "seq", [], rows_per_block=block).collect()}
    best_expected = {}
    for k, rs in by_key(rows).items():
        prev, best = 0, None
        for r in rs:
            if abs(r[2] - prev) > 10:
                expected.add((r[0], prev))
            prev = r[2]
            if best is None or r[2] >= best[0]:
                best = (r[2], r[0])
            best_expected[r[0]] = best
    assert got == expected
    assert best_got == best_expected


@pytest.mark.parametrize("block", [1, 5, 10_000])
def test_ttl_state_matches_fold(spark, block):
    rnd = random.Random(3)
    rows, seq, clock = [], 0, {}
    for _ in range(400):
        seq += rnd.randint(1, 3)
        k = "hot" if rnd.random() < 0.7 else "cold"
        clock[k] = clock.get(k, 0) + rnd.choice([0, 1000, 4999, 5000, 6000])
        rows.append((seq, k, rnd.choice([1, 5, 6, 9, None]), clock[k]))
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING, v INT, c BIGINT").withColumn(
        "clk", F.timestamp_millis("c")
    )
    res = last_high_with_ttl(df, "k", "v", "seq", "clk", 5000, 5, rows_per_block=block)
    got = {r["seq"]: r["last_high"] for r in res.collect()}
    expected = {}
    for k in ("hot", "cold"):
        state, last_clock = None, None
        for r in sorted(x for x in rows if x[1] == k and x[2] is not None):
            if last_clock is not None and r[3] - last_clock >= 5000:
                state = None
            expected[r[0]] = state
            if r[2] > 5:
                state = r[2]
            last_clock = r[3]
    assert got == expected


@pytest.mark.parametrize("block", [1, 6, 10_000])
def test_first_crossing(spark, block):
    rnd = random.Random(5)
    rows = [(i * 3, rnd.choice([1, 1, 1, 2, 5]), rnd.randint(0, 9), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, cnt BIGINT, ts_ms BIGINT, value DOUBLE").withColumn("key", F.col("cnt"))
    res = first_crossing(df, "key", "seq", 40, rows_per_block=block)
    got = {r["key"]: (r["seq"], r["total_cnt"], r["earliest"], r["total_value"]) for r in res.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        tc, tv, tm = 0, 0.0, None
        for r in sorted(x for x in rows if x[1] == key):
            tc, tv = tc + r[1], tv + r[3]
            tm = r[2] if tm is None else min(tm, r[2])
            if tc > 40:
                expected[key] = (r[0], tc, tm, tv)
                break
    assert got == expected


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_count_windows_keyed_and_global(df, rows, block):
    d = df.withColumnRenamed("v", "value").withColumn("cnt", F.lit(1).cast("long")).withColumnRenamed("t", "ts_ms")
    keyed = {(r["k"], r["window_no"]): (r["cnt"], r["value"]) for r in count_windows(d, 4, "seq", key="k", rows_per_block=block).collect()}
    expected = {}
    for k, rs in by_key(rows).items():
        for w in range(len(rs) // 4):
            part = rs[4 * w: 4 * w + 4]
            expected[(k, w)] = (4, sum(x[2] for x in part))
    assert keyed == {k: (c, int(v)) for k, (c, v) in keyed.items()} == expected
    glob = {r["window_no"]: r["ts_ms"] for r in count_windows(d, 10, "seq", rows_per_block=block).collect()}
    srt = sorted(rows)
    assert glob == {w: min(x[3] for x in srt[10 * w: 10 * w + 10]) for w in range(len(srt) // 10)}


def test_hot_key_is_split_into_bounded_contiguous_blocks(spark):
    """One key holds a third of the rows; no (key, block) group grows past about twice the block size."""
    from tidewater.operators.ordered import BLOCK, assign_blocks

    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}") for i in range(30_000)]
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING")
    blocked = assign_blocks(df, "seq", ["k"], rows_per_block=1_000)
    sizes = blocked.groupBy("k", BLOCK).agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    hot = sorted((r.lo, r.hi, r.n) for r in sizes.where(F.col("k") == "hot").collect())
    assert len(hot) >= 10 and max(n for _, _, n in hot) <= 2_000
    assert all(a[1] < b[0] for a, b in zip(hot, hot[1:]))
    assert sizes.where(F.col("k") != "hot").agg(F.max(BLOCK)).first()[0] == 0


@pytest.mark.parametrize("broadcast_keys", [10_000, 0])
def test_heavy_keys_are_never_joined_on_the_key_alone(spark, monkeypatch, capsys, broadcast_keys):
    monkeypatch.setattr(ordered, "BROADCAST_KEYS", broadcast_keys)
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.when(F.col("id") % 10 < 9, "hot").otherwise("cold").alias("k"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocked, split = ordered.block_plan(rows, "seq", ["k"], rows_per_block=50)
        blocked.explain()
        plan = capsys.readouterr().out
        blocks = {(r.k, r._blk): r.n for r in blocked.groupBy("k", "_blk").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert split and sum(blocks.values()) == 1000 and max(blocks.values()) <= 60
    assert ("BroadcastHashJoin" in plan) == (broadcast_keys > 0)
    assert broadcast_keys or "_row_salt" in plan


@pytest.mark.parametrize("few", [0, 10])
def test_a_join_per_key_spreads_a_hot_key(spark, monkeypatch, few):
    monkeypatch.setattr(ordered, "BROADCAST_KEYS", few)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000, numPartitions=4).select(F.col("id").alias("seq"), F.when(F.col("id") < 990, 1).otherwise(2).alias("key"))
        table = spark.createDataFrame([(1, 5)], "key INT, held LONG")
        joined = ordered.join_per_key(rows, table, "key", "seq").withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.seq, r.key, r.held) for r in joined) == [(k, 1, 5) if k < 990 else (k, 2, None) for k in range(1000)]
    assert len({r.part for r in joined if r.key == 1}) > 1


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_a_crossing_goes_on_from_earlier_totals(spark, block):
    rows = [(key, seq, 2, 100 - seq, 0.5) for key in (1, 2, 3) for seq in range(10)]
    df = spark.createDataFrame(rows, "key LONG, seq LONG, cnt LONG, ts_ms LONG, value DOUBLE")
    start = spark.createDataFrame([(1, 7, 50, 3.0), (2, 1, 99, 1.0), (4, 9, 0, 1.0)], "key LONG, total_cnt LONG, earliest LONG, total_value DOUBLE")
    found = first_crossing(df, "key", "seq", 10, rows_per_block=block, start=start)
    columns = ("key", "seq", "total_cnt", "earliest", "total_value")
    assert sorted(map(tuple, found.select(*columns).collect())) == [(1, 1, 11, 50, 4.0), (2, 4, 11, 96, 3.5), (3, 5, 12, 95, 3.0)]


@pytest.mark.parametrize("block", [20, 10_000])
def test_the_rows_of_one_task_do_not_grow_with_the_table(spark, monkeypatch, block):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    tasks = 4 * spark.sparkContext.defaultParallelism
    rows = spark.range(10 * tasks).select(F.col("id").alias("seq"), (F.col("id") % 40).alias("k"))
    found = running_aggregates(rows, "seq", {"n": ("count", F.lit(1))}, ["k"], rows_per_block=block)
    found = found.withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.seq, r.n) for r in found) == [(k, k // 40 + 1) for k in range(10 * tasks)]
    assert len({r.part for r in found}) > 8
