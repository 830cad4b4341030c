"""Running streaming queries over bounded replays and reading their committed output."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.session import ship_executor_code, work_dir

# Micro-batches are bounded by bytes unless a file count is given.
DEFAULT_FILES_PER_TRIGGER = None
DEFAULT_BYTES_PER_TRIGGER = 1 << 30


def run_dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given or work_dir(spark, name)


def await_done(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def to_files(
    df: DataFrame,
    folder: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Append ``df`` to ``<folder>/<name>`` until the available input is consumed.

    The file sink commits each micro-batch in its log; readers of the
    folder see committed files only, so a restart neither loses nor repeats
    rows. The checkpoint lives in ``<folder>/_checkpoints/<name>``.
    """
    ship_executor_code(df.sparkSession)
    writer = (
        df.writeStream.format(fmt)
        .option("path", f"{folder}/{name}")
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return await_done(writer.start())


def to_batches(df: DataFrame, folder: str, name: str, fn: Callable[[DataFrame, int], None], output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch to ``fn(batch_df, batch_id)`` until the available input is consumed."""
    ship_executor_code(df.sparkSession)
    writer = (
        df.writeStream.foreachBatch(fn)
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    return await_done(writer.start())


def read_if_written(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """The files under ``path``, or no rows where nothing was written yet; any other failure is raised."""
    reader = spark.read.schema(schema)
    try:
        return reader.option("lineSep", "\n").text(path) if fmt == "text" else reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def closed_until_ms(spark: SparkSession, folder: str, name: str) -> int | None:
    """The event-time watermark that query ``name`` has reached, in epoch milliseconds.

    It is read from the query's own checkpoint, so it is right even if a run
    ended right after its last micro-batch.
    """
    planned = spark.read.text(f"{folder}/_checkpoints/{name}/offsets/*")
    reached = F.try_variant_get(F.try_parse_json("value"), "$.batchWatermarkMs", "long")
    return planned.agg(F.max(reached)).first()[0]


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Keep one micro-batch's rows under ``folder``, never deleting anything.

    The rows go to a new attempt folder ``data/batch_id=<k>/attempt=<id>``;
    once that write has committed, a one-row record of the attempt is
    appended to ``commits``. A batch run again after a restart writes
    another attempt with the same rows; ``read_batches`` keeps one.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{folder}/data/batch_id={batch_id}/attempt={attempt}")
    commit_attempt(df.sparkSession, folder, batch_id, attempt)


COMMITS = "batch_id LONG, attempt STRING, committed_ns LONG"


def commit_attempt(spark: SparkSession, folder: str, batch_id: int, attempt: str) -> None:
    """Append the record that makes an attempt's files count."""
    record = spark.createDataFrame([(int(batch_id), attempt, time.time_ns())], COMMITS)
    record.write.mode("append").parquet(f"{folder}/commits")


def committed_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id`` and its first committed ``attempt``."""
    commits = read_if_written(spark, f"{folder}/commits", COMMITS)
    return commits.groupBy("batch_id").agg(F.min_by("attempt", "committed_ns").alias("attempt"))


def latest_batch(spark: SparkSession, folder: str, schema: StructType, before: int) -> DataFrame | None:
    """The rows kept for the last batch under ``before``, read from its own folder only."""
    last = committed_attempts(spark, folder).where(F.col("batch_id") < F.lit(before)).orderBy(F.desc("batch_id")).first()
    if last is None:
        return None
    path = f"{folder}/data/batch_id={last['batch_id']}/attempt={last['attempt']}"
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, folder: str, schema: str | StructType, with_batch_id: bool = False) -> DataFrame:
    """The rows ``write_batch`` kept: every batch once, from its first committed attempt."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = list(fields.names)
    full = StructType(list(fields.fields)).add("batch_id", "long").add("attempt", "string")
    data = read_if_written(spark, f"{folder}/data", full)
    chosen = committed_attempts(spark, folder)
    kept = data.join(chosen, ["batch_id", "attempt"], "left_semi")
    return kept.select(*names, "batch_id") if with_batch_id else kept.select(*names)


def per_batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler keeping each batch's rows with ``write_batch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, folder, batch_id)

    return write
