"""Windowed streams equal their batch jobs over several micro-batches, a restart and a rerun without new input."""

import shutil

import pytest

from tidewater.plans import lines, partials, sensors
from tidewater.streaming import jobs as streams
from tidewater.streaming import sequence


def rounded(frame):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in frame.collect())


@pytest.mark.parametrize(
    ("table", "stream", "batch"),
    [
        ("measurements", streams.stream_tumbling_processing_sum, partials.tumbling_processing_sum),
        ("measurements", streams.stream_salted_window_grand_total, partials.salted_window_grand_total),
    ],
)
def test_window_sums_lose_no_row(spark, data_dir, tmp_path, table, stream, batch):
    root, parts = tmp_path / "tables", tmp_path / "parts"
    spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").repartition(4).write.parquet(str(parts))
    files = sorted(parts.glob("*.parquet"))
    (root / f"{table}.parquet").mkdir(parents=True)
    for some in (files[:3], files[3:], []):
        for file in some:
            shutil.copy(file, root / f"{table}.parquet" / file.name)
        result = stream(spark, str(root), folder=str(tmp_path / "run"), files_per_trigger=1)
        expected = batch(spark, str(root)).select(result.columns)
        assert rounded(result) == rounded(expected)
    assert result.count() > 0


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (streams.stream_keyed_window_level_counts, sensors.keyed_window_level_counts),
        (streams.stream_keyed_window_top_levels, sensors.keyed_window_top_levels),
        (streams.stream_all_window_top_levels, sensors.all_window_top_levels),
        (streams.stream_lines_top_levels, lines.socket_lines_top_levels),
    ],
)
def test_a_rerun_adds_nothing(spark, data_dir, tmp_path, stream, batch):
    root = f"{data_dir}/sf0.001"
    first = rounded(stream(spark, root, folder=str(tmp_path)))
    again = stream(spark, root, folder=str(tmp_path))
    assert rounded(again) == first == rounded(batch(spark, root).select(again.columns))


@pytest.mark.parametrize(
    "job", [streams.stream_keyed_window_level_counts, streams.stream_keyed_window_top_levels, streams.stream_all_window_top_levels, streams.stream_lines_top_levels]
)
def test_a_run_that_ends_before_closing_windows_repeats_none(spark, data_dir, tmp_path, job):
    """The first run stops right after its last micro-batch; the next one closes what is still open, once."""
    root = f"{data_dir}/sf0.001"
    job(spark, root, folder=str(tmp_path), close_at_end=False)
    resumed = job(spark, root, folder=str(tmp_path)).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, job(spark, root).collect()))


def test_the_grand_total_goes_on_from_the_last_batch(spark, tmp_path):
    """Made-up partials: later windows add to the kept total, and a late row shifts all totals behind it."""
    root, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    schema = "seq LONG, cnt LONG, ts_ms LONG, value DOUBLE"

    def totals_after(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/measurements.parquet")
        return sorted(map(tuple, streams.stream_salted_window_grand_total(spark, root, folder=folder).collect()))

    assert totals_after((1, 9_000, 1_000, 1.0), (2, 2_000, 6_000, 1.0)) == [(10_000, 11_000, 2.0)]
    assert totals_after((3, 5, 12_000, 1.0)) == [(10_000, 11_000, 2.0), (15_000, 11_005, 3.0)]
    kept = sequence.standing_batches(spark, f"{folder}/totals")
    assert [(r.after, r.reached) for r in kept] == [(-1, 10_000), (0, 15_000)]
    assert totals_after((4, 2_000, 0, 1.0)) == [(5_000, 11_000, 2.0), (10_000, 13_000, 3.0), (15_000, 13_005, 4.0)]
