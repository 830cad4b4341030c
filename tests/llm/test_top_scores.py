"""Exact top scores against all inner products of small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.top_scores import SortedLists, top_scores

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(vectors, k):
    found = set()
    for query, own in vectors.items():
        if query % 3 == 0:
            scores = [(-int(own @ other), key) for key, other in vectors.items() if key != query and len(other) == len(own)]
            found |= {(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_rows", [16, 1 << 14])
def test_top_scores_equal_all_products(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = {k: rng.normal(size=8) for k in range(400)}
    vectors |= {k: vectors[1] for k in range(400, 520)} | {520: np.zeros(8), 521: np.ones(8) * 1e6, 522: np.ones(3), 525: np.ones(3) * 2, 528: np.zeros(0)}
    odd = [(600, None), (603, [1.0, None]), (606, [math.nan] * 8), (609, [math.inf] * 8), (None, [1.0] * 8), (0, vectors[0].tolist())]
    rows = [(k, v.tolist(), "x") for k, v in vectors.items()] + [(k, v, None) for k, v in odd]
    found = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, block_rows=block_rows).collect()
    whole = {k: np.floor(256 * v).astype(np.int64) for k, v in vectors.items()}
    assert {tuple(r) for r in found} == expected(whole, 5)
    assert len(found) == len(set(found))


def test_bounds_hold_while_lists_are_read():
    rng = np.random.default_rng(4)
    vectors, queries = rng.integers(-50, 50, (99, 6)), rng.integers(-50, 50, (7, 6)).astype(float)
    lists = SortedLists(vectors)
    for share in (1 / 2, 1 / 8, 0):
        lists.read_until(share)
        lowest, highest = lists.bounds(queries)
        assert (lowest <= queries @ vectors.T).all() and (queries @ vectors.T <= highest).all()
    assert (lowest == highest).all()


def test_no_vectors_give_no_rows(spark):
    assert top_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
