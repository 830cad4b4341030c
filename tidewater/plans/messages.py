"""Jobs over message-bus records: text and binary partial topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.messages import decode_partials as decode
from tidewater.operators.messages import decode_text, first_deliveries, undecodable
from tidewater.operators.running import first_crossing
from tidewater.operators.windows import floor_div
from tidewater.session import work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.topic import of_topic

TEXT_TOPIC = "sensor-text"
PARTIALS_TOPIC = "water-partials"
TUMBLE_MS = 5_000
CROSSING_THRESHOLD = 1_000  # production consumers use 10,000,000


def topic_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return of_topic(read_table(spark, root, "messages"), topic)


def topic_text_consume(spark: SparkSession, root: str) -> DataFrame:
    """The text topic's values decoded as UTF-8, keys ignored, redeliveries kept."""
    return decode_text(topic_records(spark, root, TEXT_TOPIC))


def decode_partials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Binary partials decoded; records too short to decode are quarantined with their length."""
    out = out or work_dir(spark, "decode_partials")
    records = topic_records(spark, root, PARTIALS_TOPIC)
    undecodable(records).write.parquet(f"{out}/quarantine")
    return decode(records)


def redelivered_message_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of every partials message (equal key and value bytes are one message)."""
    return first_deliveries(topic_records(spark, root, PARTIALS_TOPIC)).select("partition", "offset", "key", "value")


def message_partials_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, deduplicated partials totalled per 5 s window of their earliest time."""
    unique = first_deliveries(topic_records(spark, root, PARTIALS_TOPIC))
    d = decode(unique, keep=())
    start = floor_div(F.col("ts_ms"), TUMBLE_MS) * F.lit(TUMBLE_MS)
    return d.groupBy(start.alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("cnt").alias("cnt"), F.sum("value").alias("value")
    )


def consume_total_to_threshold(
    spark: SparkSession, root: str, threshold: int = CROSSING_THRESHOLD, out: str | None = None
) -> DataFrame:
    """Per decoded count, the first running total above the threshold, in delivery order."""
    out = out or work_dir(spark, "consume_total_to_threshold")
    records = topic_records(spark, root, PARTIALS_TOPIC)
    undecodable(records).write.parquet(f"{out}/quarantine")
    unique = first_deliveries(records)
    d = decode(unique, keep=("timestamp", "partition", "offset")).withColumn(
        "_t", F.unix_micros(F.col("timestamp"))
    ).withColumn("key_cnt", F.col("cnt"))
    res = first_crossing(d, "key_cnt", "_t", threshold, then_by=("partition", "offset"))
    return res.select("key_cnt", "total_cnt", F.col("earliest").alias("earliest_ts_ms"), "total_value")
