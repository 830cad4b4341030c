"""Command-line entry point: ``python -m tidewater [job] --root DIR [options]``.

The default job is the sliding-window top-N report: for every window of
``--size`` ms sliding by ``--slide`` ms, the ``--n`` most frequent water
levels. ``socket-top-levels`` runs the same report straight from gateway
payloads (``stream_chunks``). Results are written as Parquet to ``--out``,
or printed when no output folder is given. Submit with ``spark-submit``
or run locally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.plans import lines, sensors


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default="top-levels", choices=["top-levels", "socket-top-levels"])
    parser.add_argument("--root", required=True, help="folder holding the raw tables")
    parser.add_argument("--size", type=int, default=sensors.WINDOW_SIZE_MS, help="window length in ms")
    parser.add_argument("--slide", type=int, default=sensors.WINDOW_SLIDE_MS, help="window slide in ms")
    parser.add_argument("--n", type=int, default=sensors.TOP_N, help="levels kept per window")
    parser.add_argument("--out", help="Parquet output folder; printed when absent")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.job == "top-levels":
        result = sensors.keyed_window_top_levels(spark, args.root, args.size, args.slide, args.n)
    else:
        result = lines.socket_lines_top_levels(spark, args.root, args.size, args.slide, args.n)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.orderBy("window_end_ms", "rank").show(50, truncate=False)


if __name__ == "__main__":
    main()
