"""Every text job and pipeline stage over tables without rows."""

import corpus_pipeline
import pytest

from tidewater.llm import jobs

TABLES = ("documents", "pages", "labels", "benchmark", "embeddings")
JOBS = [
    jobs.piece_ids, jobs.benchmark_leaks, jobs.quality_scores, jobs.page_verdicts, jobs.id_file_contents,
    jobs.near_duplicate_documents, jobs.separator_token_counts, jobs.toxicity_scores, jobs.document_quality_rules,
    jobs.personal_data, jobs.nearest_vectors,
]


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_the_pipeline_passes_no_documents_on(spark, empty):
    coded = corpus_pipeline.run(spark, empty)
    assert (coded.columns, coded.count()) == (["doc_id", "n_pieces", "ids", "text"], 0)
