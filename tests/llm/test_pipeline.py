"""The corpus pipeline on the small tables, odd rows included."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(150).withColumn("spans", F.lit(1)).withColumn("kept", F.lit("x"))
    extra = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), *docs.columns[2:])
    docs = docs.unionByName(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.columns == docs.columns
        assert result.filter("doc_id is null and text is null").count() == 1
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == docs.count()
