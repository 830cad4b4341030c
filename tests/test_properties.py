"""Property: block-ordered scans equal a sequential fold for any rows, block size and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.ordered import running_aggregates

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-50, 50)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, block=st.integers(1, 8), parts=st.integers(1, 5), gap=st.integers(1, 9))
def test_running_aggregates_equal_fold(spark, rows, block, parts, gap):
    data = [(i * gap - 100, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq BIGINT, k STRING, v INT").repartition(parts)
    res = running_aggregates(
        df,
        "seq",
        {"s": ("sum", "v"), "n": ("count", F.lit(1)), "lo": ("min", "v"), "last": ("last", "v")},
        ["k"],
        inclusive=True,
        rows_per_block=block,
    )
    got = {r["seq"]: (r["s"], r["n"], r["lo"], r["last"]) for r in res.collect()}
    expected, state = {}, {}
    for seq, k, v in data:
        s, n, lo = state.get(k, (0, 0, None))
        s, n, lo = s + v, n + 1, v if lo is None else min(lo, v)
        state[k] = (s, n, lo)
        expected[seq] = (s, n, lo, v)
    assert got == expected
