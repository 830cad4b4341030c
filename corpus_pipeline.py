"""A pipeline that turns raw documents into clean, deduplicated and encoded training text.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns a table that is written and read again before the next
one starts. All but the last return the columns of ``docs``. Null keys, texts
and other values, repeated rows, empty tables and extra columns pass through;
a stage drops only the documents that its operator rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import leaked_items, passage_indexes
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.personal_data import masked, personal_spans
from tidewater.llm.pieces import encode_and_decode
from tidewater.llm.tables import documents, save, tokenizer_file
from tidewater.llm.toxicity import fit_toxicity, toxicity

TOXIC = 0.7
# Worker processes outlive a stage, so what the last one remembers weighs on the next run's first.
REMEMBERED_WORDS = 50_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels of the folder, stays under ``TOXIC``."""
    model = fit_toxicity(docs, documents(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return docs.filter(toxicity(model, F.col("text"))["score"] < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of five-word shingles: the one with the smallest key."""
    removed = near_duplicates(docs, size=5, percent=80).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the folder's benchmark."""
    kept = docs
    for index in passage_indexes(docs, documents(spark, sf_dir, "benchmark")):
        kept = kept.filter(F.size(leaked_items(index, F.col("text"))) == 0)
    return kept


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    found = personal_spans(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", F.col("text")))
    text = masked(F.col("text"), F.col("spans"))
    return found.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = docs.select("doc_id", encode_and_decode(model, F.col("text"), REMEMBERED_WORDS).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_pieces"), "coded.ids", "coded.text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
