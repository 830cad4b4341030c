"""The trie of made-up conversations against plain Python dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from tidewater.llm.conversation_trie import DoubleArrayTrie, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected_nodes(conversations):
    """``conversations`` maps ids to tuples of (role, text)."""
    beginnings = {turns[:d] for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {b: sorted(c for c, turns in conversations.items() if turns[: len(b)] == b) for b in beginnings}
    found = set()
    for b in beginnings:
        below = [x for x in beginnings if x[: len(b)] == b]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in beginnings) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in members[b] if conversations[c] == b)
        children = sum(len(x) == len(b) + 1 for x in below)
        parent = members[b[:-1]][0] if b else None
        found.add((members[b][0], len(b), parent, len(members[b]), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [1, 1 << 20])
def test_trie_equals_dictionaries(spark, shard_turns):
    rng = random.Random(8)
    turns = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("", "déjà vu"), ("user", "long " * 3000)]
    talks = {c: tuple(rng.choice(turns) for _ in range(rng.randint(1, 5))) for c in range(60)}
    talks |= {c: talks[3] for c in range(100, 140)} | {200: (turns[0],) * 70, 201: ()}
    rows = [(c, k or None, role or None, text or None, 1) for c, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id", 0)], SCHEMA), ids, shard_turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == expected_nodes(talks)
    assert len(found) == len(set(found))


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_walk_leaves_the_trie_where_no_turn_fits():
    paths = [[0, 1, 2], [0, 1, 5], [0, 3], [4], [4, 0, 1]]
    flat = lambda rows: (np.array([t for row in rows for t in row]), np.cumsum([0, *map(len, rows)]))
    trie = DoubleArrayTrie(*flat(paths))
    nodes = trie.walk(*flat(paths))
    assert (nodes > 0).all() and len(set(nodes.tolist())) == 8
    assert (trie.walk(*flat([[0, 2, 1], [5], [4, 0, 3]])) > 0).tolist() == [True, False, False, False, True, True, False]
