"""Jobs over raw text: reading lines, socket payloads, free text and the traffic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidewater.functions.parsing import parse_reading
from tidewater.operators import words
from tidewater.operators.running import running_argmax
from tidewater.operators.windows import top_n_per_window, window_counts
from tidewater.plans.sensors import TOP_N, WINDOW_SIZE_MS, WINDOW_SLIDE_MS
from tidewater.session import work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.text import delimited_records
from tidewater.sources.topic import Topic, publish, read_topic, table_schema, text_value

RECORD_DELIMITER = "\n"
TEXT_TOPIC = "sensor-text"

PARSED = ("line_id", "id", "ts_ms", "vc")


def parsed_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Add ``_p``: the strict parse of ``text`` (``id, ts_ms, vc, reason``)."""
    return lines.withColumn("_p", parse_reading(F.col(text)))


def valid_readings(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return parsed.where(F.col("_p.reason").isNull()).select(
        *keep, F.col("_p.id").alias("id"), F.col("_p.ts_ms").alias("ts_ms"), F.col("_p.vc").alias("vc")
    )


def quarantined(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return parsed.where(F.col("_p.reason").isNotNull()).select(*keep, F.col("_p.reason").alias("reason"))


def parse_reading_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed readings from raw lines; bad lines go to a quarantine table with a reason.

    Both tables are written; the typed one is returned, read back.
    """
    out = out or work_dir(spark, "parse_reading_lines")
    parsed = parsed_lines(read_table(spark, root, "reading_lines"))
    quarantined(parsed, ("line_id", "source_file", "value")).write.parquet(f"{out}/quarantine")
    valid_readings(parsed, ("line_id",)).write.parquet(f"{out}/readings")
    return spark.read.schema("line_id BIGINT, id STRING, ts_ms BIGINT, vc INT").parquet(f"{out}/readings")


def running_max_level(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per valid line, the sensor's highest-level line so far; the newer line wins a tie."""
    out = out or work_dir(spark, "running_max_level")
    parsed = parsed_lines(read_table(spark, root, "reading_lines").select("line_id", "value"))
    quarantined(parsed, ("line_id", "value")).write.parquet(f"{out}/quarantine")
    valid = valid_readings(parsed, ("line_id",))
    best = running_argmax(valid, "id", "vc", "line_id", ["ts_ms"])
    return best.select(
        "line_id",
        "id",
        F.col("best.line_id").alias("best_line_id"),
        F.col("best.ts_ms").alias("best_ts_ms"),
        F.col("best.vc").alias("best_vc"),
    )


def delimited_record_ingest(spark: SparkSession, root: str, delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """Socket payloads cut into records on a delimiter, with their positions."""
    chunks = read_table(spark, root, "stream_chunks").select("chunk_id", "payload")
    return delimited_records(chunks, "payload", delimiter, keep=("chunk_id",))


def socket_lines_top_levels(
    spark: SparkSession,
    root: str,
    size_ms: int = WINDOW_SIZE_MS,
    slide_ms: int = WINDOW_SLIDE_MS,
    n: int = TOP_N,
    out: str | None = None,
) -> DataFrame:
    """Top levels per sliding window straight from gateway payloads; bad records quarantined."""
    out = out or work_dir(spark, "socket_lines_top_levels")
    records = delimited_record_ingest(spark, root)
    parsed = parsed_lines(records, "record")
    quarantined(parsed, ("chunk_id", "pos", "record")).write.parquet(f"{out}/quarantine")
    valid = valid_readings(parsed, ("chunk_id", "pos"))
    counts = window_counts(valid.select("ts_ms", "vc"), "ts_ms", "vc", size_ms, slide_ms)
    return top_n_per_window(counts, n).select("window_end_ms", "rank", "vc", "cnt")


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines (partially aggregated per task first)."""
    return words.word_totals(read_table(spark, root, "text_lines").select("value"), "value")


def socket_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per token in arrival order, the word's count so far (emitted at every occurrence)."""
    lines_ = read_table(spark, root, "text_lines").select("line_id", "value")
    return words.running_word_counts(lines_, "value", "line_id")


def topic_text_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Text lines published as unkeyed UTF-8 messages; the messages read back."""
    out = out or work_dir(spark, "topic_text_publish")
    topic = Topic(TEXT_TOPIC, path=out)
    lines = read_table(spark, root, "text_lines").select("line_id", "value")
    msgs = lines.select("line_id", F.lit(None).cast("binary").alias("key"), text_value(F.col("value")).alias("value"))
    publish(msgs, topic, id_col="line_id")
    back = read_topic(spark, topic, schema=table_schema(StructField("line_id", LongType())))
    return back.select("line_id", "key", "value")


def traffic_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw traffic log as unparsed lines, read with a declared schema."""
    return read_table(spark, root, "traffic_lines").select("line_id", "value")


def phone_traffic_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests and bytes per phone number of the traffic log; unreadable lines quarantined.

    Bytes are counted from the end of a line, as lines without a host have one
    field more. A valid line has 7 fields or more, a phone, and bytes up and
    down of 1 to 12 digits.
    """
    out = out or work_dir(spark, "phone_traffic_totals")
    fields = F.split("value", "\t", -1)
    number = lambda place: F.regexp_extract(F.get(fields, F.size(fields) - place), r"\A[0-9]{1,12}\z", 0)
    parsed = read_table(spark, root, "traffic_lines").select(
        "line_id", "value", F.get(fields, F.lit(1)).alias("phone"), number(3).alias("_up"), number(2).alias("_down"),
        F.size(fields).alias("_fields"),
    )
    valid = F.coalesce((F.col("_fields") >= 7) & (F.col("phone") != "") & (F.col("_up") != "") & (F.col("_down") != ""), F.lit(False))
    parsed.where(~valid).select("line_id", "value").write.parquet(f"{out}/quarantine")
    up, down = F.col("_up").cast("long"), F.col("_down").cast("long")
    return parsed.where(valid).groupBy("phone").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(up).alias("bytes_up"), F.sum(down).alias("bytes_down"),
        F.sum(up + down).alias("bytes_total"),
    )


def unified_reading_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every measurement once, from typed readings, landing files and gateway payloads, with how often each delivered it.

    The history and a quarantine of unreadable lines and records, with their
    path and text, are written as tables; the history is returned, read back.
    """
    out = out or work_dir(spark, "unified_reading_history")
    texts = read_table(spark, root, "reading_lines").select(F.lit("files").alias("path"), F.col("value").alias("text")).unionByName(
        delimited_record_ingest(spark, root).select(F.lit("gateways").alias("path"), F.col("record").alias("text"))
    )
    parsed = parsed_lines(texts, "text")
    quarantined(parsed, ("path", "text")).write.parquet(f"{out}/quarantine")
    typed = read_table(spark, root, "readings").where(F.col("vc").isNotNull()).select(F.lit("readings").alias("path"), "id", "ts_ms", "vc")
    came_by = lambda path: F.count(F.when(F.col("path") == F.lit(path), True)).alias(f"from_{path}")
    every = typed.unionByName(valid_readings(parsed, ("path",)))
    every.groupBy("id", "ts_ms", "vc").agg(*map(came_by, ("readings", "files", "gateways"))).write.parquet(f"{out}/history")
    schema = "id STRING, ts_ms BIGINT, vc INT, from_readings BIGINT, from_files BIGINT, from_gateways BIGINT"
    return spark.read.schema(schema).parquet(f"{out}/history")
