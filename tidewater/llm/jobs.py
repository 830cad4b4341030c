"""Jobs ``job(spark, root)`` that apply the text operators to whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import leaked_items, passage_indexes
from tidewater.llm.host_quality import judge_quality
from tidewater.llm.hosts import judge_urls
from tidewater.llm.id_files import id_width, read_id_files, write_id_files
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.personal_data import personal_spans, span_text
from tidewater.llm.pieces import encode_and_decode
from tidewater.llm.quality import fit_quality, measured, quality_score
from tidewater.llm.separators import document_token_counts
from tidewater.llm.tables import documents, fold, tokenizer_file
from tidewater.llm.top_scores import top_scores
from tidewater.llm.toxicity import fit_toxicity, toxicity


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, root), size=3, percent=85)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one key fold in five is held out of the fit."""
    found = measured(documents(spark, root), "doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = documents(spark, root, "labels").select("doc_id", "quality")
    model = fit_quality(found.filter(~F.col("held_out")).join(labels, "doc_id"), "doc_id", "statistics", "quality")
    return found.select("doc_id", "held_out", quality_score(model, F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; one key fold in three is held out of the fit."""
    docs = documents(spark, root).withColumn("held_out", fold("doc_id", 3) == 1)
    labels = documents(spark, root, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.filter(~F.col("held_out")), labels, "doc_id", "text", "toxic")
    return (
        docs.select("doc_id", "held_out", toxicity(model, F.col("text")).alias("found"))
        .select("doc_id", "held_out", F.col("found.score").alias("score"), F.col("found.sentences").alias("sentences"))
        .select(
            "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
            F.filter("sentences", lambda s: s["score"] >= 0.5).alias("offending"),
        )
    )


END_OF_TEXT = 50256
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by url rules and by trust spread over host links."""
    return judge_urls(documents(spark, root, "pages"), URL_RULES)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules for every document and for the sources that documents come from."""
    return judge_quality(documents(spark, root))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data lies in every document, with counts of the fixed kinds."""
    found = personal_spans(documents(spark, root).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_email"), count(1).alias("n_ip"), count(2).alias("n_card"), count(3).alias("n_phone"),
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] < 4)).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
    )


def id_file_contents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of every document to indexed binary shards and read each document back by key."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_folder).decode()
    shards = write_id_files(documents(spark, root), tokenizer, end_id=2)
    return read_id_files(shards, id_width(tokenizer)).withColumnRenamed("key", "doc_id")


def separator_token_counts(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of every document, found in flat id files by their end-of-text ids."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_folder).decode()
    return document_token_counts(documents(spark, root), tokenizer, END_OF_TEXT)


def piece_ids(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_folder)
    coded = documents(spark, root).select("doc_id", encode_and_decode(model, F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_pieces"), "coded.ids", "coded.text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item's words found in order."""
    docs = documents(spark, root).select("doc_id", "text")
    found = [docs.select("doc_id", F.inline(leaked_items(index, F.col("text")))) for index in passage_indexes(docs, documents(spark, root, "benchmark"))]
    empty = spark.createDataFrame([], "doc_id long, item long, share double")
    return reduce(DataFrame.unionByName, found, empty).withColumnRenamed("item", "item_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_scores(documents(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
