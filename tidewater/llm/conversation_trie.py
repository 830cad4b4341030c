"""Which conversations begin alike, as a trie of turns with sums over its subtrees.

Equal conversations travel as one path of turns. Paths are sorted and cut into
shards of neighbouring ones, so that a busy beginning spreads over as many
shards as it needs. Each shard packs its paths into a double-array trie: the
child of node ``s`` over turn ``c`` is place ``base[s] + c``, if ``check`` names
``s`` there. A shard shares nodes with other shards only along its first and
last path; those nodes are merged over all shards, and all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import save

SHARD_TURNS = 1 << 20
FREE = -1
NO_ENDS = hashlib.sha256().hexdigest()

NODE_SUMS = "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SHARD_TYPES = (
    f"conv_id long, depth long, parent_conv_id long, parent_key binary, n_convs long, {NODE_SUMS}, "
    "shared_key binary, size long, paths array<string>"
)


class DoubleArrayTrie:
    """A trie over sequences of dense turn ids, packed level by level into two arrays."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray):
        """Sequence ``k`` is ``turns[starts[k] : starts[k + 1]]``."""
        self.base, self.check = np.zeros(1, np.int64), np.full(1, FREE)
        self.check[0] = 0
        self.used = 1
        lengths = np.diff(starts)
        self.levels = [np.zeros(1, np.int64)]
        at, going = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths > 0)
        while len(going):
            depth = len(self.levels) - 1
            steps = np.stack([at[going], turns[starts[going] + depth]])
            (parents, codes), inverse = np.unique(steps, axis=1, return_inverse=True)
            places = self._place(parents, codes)
            at[going] = places[inverse.ravel()]
            self.levels.append(places)
            going = going[lengths[going] > depth + 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find places for the children of one level, which come sorted by parent and turn."""
        owners, first, count = np.unique(parents, return_index=True, return_counts=True)
        places = np.empty(len(codes), np.int64)
        only = first[count == 1]
        self._grow(self.used + len(only))
        free = np.flatnonzero(self.check[: self.used] == FREE)[: len(only)]
        places[only] = np.append(free, np.arange(self.used, self.used + len(only) - len(free)))
        self.base[parents[only]] = places[only] - codes[only]
        self.check[places[only]] = parents[only]
        self.used = max(self.used, int(places[only].max(initial=0)) + 1)
        for owner, begin, n in zip(owners[count > 1].tolist(), first[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            apart = codes[begin : begin + n] - codes[begin]
            self._grow(self.used + int(apart[-1]) + 1)
            tried = np.flatnonzero(self.check[max(0, self.used - 64) : self.used] == FREE) + max(0, self.used - 64)
            fits = (self.check[np.minimum(tried[:, None] + apart, len(self.check) - 1)] == FREE).all(1) if n <= 64 else np.zeros(0, bool)
            place = int(tried[fits.argmax()]) if fits.any() else self.used
            self._grow(place + int(apart[-1]) + 1)
            places[begin : begin + n] = place + apart
            self.base[owner] = place - codes[begin]
            self.check[place + apart] = owner
            self.used = max(self.used, place + int(apart[-1]) + 1)
        return places

    def walk(self, turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The node after each turn of each sequence, laid out as ``turns``; -1 from where a sequence leaves the trie."""
        nodes, lengths = np.full(len(turns), -1), np.diff(starts)
        at, going, depth = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths > 0), 0
        while len(going):
            here = starts[going] + depth
            step = self.base[at[going]] + turns[here]
            inside = (step > 0) & (step < len(self.check))
            inside[inside] = self.check[step[inside]] == at[going[inside]]
            going, step, here = going[inside], step[inside], here[inside]
            nodes[here], at[going] = step, step
            depth += 1
            going = going[lengths[going] > depth]
        return nodes


def _prefix_keys(turns: list[bytes]) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.md5(keys[-1] + turn).digest())
    return keys


def shard_nodes(paths: pa.Table, name: str) -> pa.Table:
    """All nodes of one shard of sorted ``paths``; those on its first and last path carry keys and are to be merged."""
    column = paths["turns"].combine_chunks()
    digests = column.flatten()
    turns = digests.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int64)
    trie = DoubleArrayTrie(turns, starts)
    nodes, size = trie.walk(turns, starts), trie.used
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    convs, ids = paths["n"].to_numpy(), paths["conv_id"].to_numpy()
    count, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(count, nodes, convs[owner])
    np.minimum.at(smallest, nodes, ids[owner])
    count[0], smallest[0] = convs.sum(), ids.min()
    text = np.zeros(size, np.int64)
    text[nodes] = paths["sizes"].combine_chunks().flatten().to_numpy()
    ends = np.zeros(size, np.int64) - 1
    ends[np.where(lengths > 0, nodes[np.maximum(starts[1:] - 1, 0)] if len(nodes) else 0, 0)] = np.arange(len(lengths))

    shared, keys, sides = np.zeros(size, bool), {0: b""}, {}
    for side, k in (("first", 0), ("last", len(lengths) - 1)):
        along = [0, *nodes[starts[k] : starts[k + 1]].tolist()]
        keys |= dict(zip(along, _prefix_keys(digests[starts[k] : starts[k + 1]].to_pylist()), strict=True))
        for node in along:
            sides.setdefault(node, []).append(f"{name}-{side}")
    shared[list(keys)] = True

    children = np.zeros(size, np.int64)
    leaves, saved = np.zeros(size, np.int64), np.where(shared, 0, (count - 1) * text)
    for level in reversed(trie.levels):
        leaves[level] += (children[level] == 0) & ~shared[level]
        final = level[~shared[level] & (level > 0)]
        for sums, values in ((children, 1), (leaves, leaves[final]), (saved, saved[final])):
            np.add.at(sums, trie.check[final], values)

    depth = np.concatenate([np.full(len(level), d) for d, level in enumerate(trie.levels)])
    every = np.concatenate(trie.levels)
    parents = trie.check[every]
    none = pa.scalar(NO_ENDS)
    sha = paths["ends_sha256"].combine_chunks().take(pa.array(ends[every], mask=ends[every] < 0)).fill_null(none)
    held = lambda values, mask: pa.array(values[every], mask=mask)
    return pa.table(
        {
            "conv_id": smallest[every], "depth": depth, "parent_conv_id": pa.array(smallest[parents], mask=shared[parents]),
            "parent_key": pa.array([keys[p] if s and d else None for p, s, d in zip(parents.tolist(), shared[parents], depth, strict=True)], pa.binary()),
            "n_convs": count[every], "n_children": children[every], "n_leaves": leaves[every], "saved_tokens": saved[every], "ends_sha256": sha,
            "shared_key": pa.array([keys.get(node) for node in every.tolist()], pa.binary()), "size": text[every],
            "paths": pa.array([sides.get(node) for node in every.tolist()], pa.list_(pa.string())),
        }
    )


def _packed_in_shards(shard_turns: int):
    """Cuts sorted paths into shards of about ``shard_turns`` turns and packs each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        nodes = lambda: shard_nodes(pa.Table.from_batches(held), str(held[0]["conv_id"][0])).to_batches()
        for batch in (b for b in batches if b.num_rows):
            held.append(batch)
            turns += len(batch["turns"].flatten())
            if turns >= shard_turns:
                yield from nodes()
                held, turns = [], 0
        if held:
            yield from nodes()

    return pack


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of equal names: its first id, count, and a hash of its ids that is fed row by row."""
    name, first, count, digest = None, None, 0, None
    finished = lambda: pa.RecordBatch.from_pylist([{"conv_id": first, "n": count, "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for here, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if here != name or digest is None:
                if digest is not None:
                    yield finished()
                name, first, count, digest = here, key, 1, hashlib.sha256(b"%d" % key)
            else:
                count += 1
                digest.update(b",%d" % key)
    if digest is not None:
        yield finished()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as a 16-byte digest, with the ``sizes`` of their texts in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    known = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    everyone = conversations.filter("conv_id is not null").select("conv_id").distinct().join(known, "conv_id", "full")
    found = F.coalesce("turns", F.array().cast("array<struct<turn: long, digest: binary, size: int>>"))
    return everyone.select("conv_id", found["digest"].alias("turns"), found["size"].alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node is the sequence of the first ``depth`` turns of its members; the
    root has none. Returned are ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (what sharing saves in the subtree: for each node its
    members less one, times the bytes of its last text) and ``ends_sha256``
    (hash of the ids, in order and joined by commas, of members that end there).

    ``conversations(conv_id)`` may add conversations without turns. Null turns
    come first and equal ones in a fixed order; a null role or text is empty.
    Rows without ``conv_id`` are left out. No conversations give no nodes. A
    task holds one conversation's turns as about 30 bytes each.
    """
    convs = save(conversation_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    named = convs.select(F.md5(F.array_join(F.transform("turns", F.hex), "").cast("binary")).alias("name"), "conv_id")
    ends = named.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(_ends, "conv_id long, n long, ends_sha256 string")
    paths = save(convs.join(ends, "conv_id"), "conversation-distinct-paths")
    sorted_paths = paths.repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = save(sorted_paths.select("turns", "sizes", "conv_id", "n", "ends_sha256").mapInArrow(_packed_in_shards(shard_turns), SHARD_TYPES), "conversation-nodes")
    shared = save(_merged(nodes.filter("shared_key is not null")), "conversation-shared-nodes")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    known = nodes.filter("shared_key is null").select(*columns, "parent_key").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_key"))
    return known.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns)


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes that shards share, merged by key, with sums over their subtrees.

    Every node is counted on one of the paths through it. Sums from the end of
    each path, added up over the paths through a node, cover its subtree once.
    """
    merged = parts.groupBy(F.col("shared_key").alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("own_children"), F.sum("n_leaves").alias("own_leaves"), F.sum("saved_tokens").alias("own_saved"),
        F.max("size").alias("size"), F.min(F.array_min("paths")).alias("path"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    below = merged.filter("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    counted = save(
        merged.join(below, "key", "left").withColumn("n_children", F.col("own_children") + F.coalesce("more", F.lit(0)))
        .withColumn("leaves", F.col("own_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", F.col("own_saved") + (F.col("n_convs") - 1) * F.col("size")),
        "conversation-merged-nodes",
    )
    along = parts.select(F.col("shared_key").alias("key"), F.explode("paths").alias("on")).join(counted.select("key", "depth", "path", "leaves", "saved"), "key")
    rest = Window.partitionBy("on").orderBy(F.desc("depth"))
    counts_here = F.col("on") == F.col("path")
    summed = along.select("key", *[F.sum(F.when(counts_here, F.col(c)).otherwise(0)).over(rest).alias(c) for c in ("leaves", "saved")])
    totals = summed.groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    return counted.drop("leaves", "saved").join(totals, "key")
