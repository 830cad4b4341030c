"""Token ids of documents in raw binary shards with constant-time access by document key.

A shard is two files: ``*.ids`` holds nothing but little-endian ids, document
after document in ascending key order, and ``*.index`` maps a key to its
stretch of ids with a minimal perfect hash. Each slot keeps the key's 64-bit
fingerprint, so a key that was never stored is told apart.

Tasks name their files themselves and return one row per finished shard.
Only shards in that written list count, so the files of a lost or repeated
task are never read.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.tables import save
from tidewater.llm.words import mixed
from tidewater.session import work_dir

CACHED_PIECES = 700_000
LONGEST_CACHED = 48
NO_KEY = -(2**63)
SHARD_TYPES = "path string, first_key long, ids long"


class PieceEncoder:
    """Encodes texts as packed ids, remembering the ids of frequent words.

    A text is cut before each single blank: the tokenizer's pattern also
    starts a new piece there, so the pieces encode alike alone and in the text.
    Texts with runs of blanks go through the tokenizer whole.
    """

    def __init__(self, tokenizer: str, width: str, plain_text: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = plain_text
        self.width = width
        self.known: dict[str, bytes] = {}

    def _fresh(self, pieces: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return {piece: np.array(e.ids, self.width).tobytes() for piece, e in zip(pieces, found, strict=True)}

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return self._fresh([text])[text]
        first, *rest = text.split(" ")
        known = self.known
        missing = {piece for piece in rest if piece not in known}
        if missing:
            fresh = self._fresh([f" {piece}" for piece in missing])
            fresh = {piece[1:]: ids for piece, ids in fresh.items()}
            if len(known) < CACHED_PIECES:
                known.update((piece, ids) for piece, ids in fresh.items() if len(piece) <= LONGEST_CACHED)
            packed = b"".join([known[piece] if piece not in fresh else fresh[piece] for piece in rest])
        else:
            packed = b"".join(map(known.__getitem__, rest))
        return self._fresh([first])[first] + packed if first else packed


@lru_cache(maxsize=2)
def piece_encoder(tokenizer: str, width: str, plain_text: bool) -> PieceEncoder:
    """One encoder per worker process, so that tasks share what it remembers.

    Every core runs a task of its own, so the tokenizer starts no threads.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(tokenizer, width, plain_text)


@dataclass
class KeyIndex:
    """A minimal perfect hash over distinct 64-bit keys with a fingerprint per slot.

    Level by level, keys that land alone in a bit array keep their place and
    the others move on; a key's slot is the rank of its bit. A fingerprint is
    a bijection of the key, so it both proves a key and gives it back.
    """

    sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    ends: np.ndarray
    begins: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> KeyIndex:
        prints = mixed(keys.astype(np.int64).view(np.uint64))
        rest, sizes, bits = prints, [], []
        while len(rest):
            size = 2 * len(rest) + 1
            places = cls._places(rest, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            rest = rest[~alone[places]]
        index = cls(np.array(sizes, np.int64), np.concatenate([*bits, np.zeros(0, bool)]), prints, ends, begins)
        slots = index._slots(prints)
        order = np.empty(len(slots), np.int64)
        order[slots] = np.arange(len(slots))
        index.fingerprints, index.begins, index.ends = prints[order], begins[order], ends[order]
        return index

    @staticmethod
    def _places(prints: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(prints + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, prints: np.ndarray) -> np.ndarray:
        ranks = np.cumsum(self.bits) - 1
        slots, open_rows, base = np.full(len(prints), -1), np.arange(len(prints)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = base + self._places(prints[open_rows], level, size)
            hit = self.bits[places]
            slots[open_rows[hit]] = ranks[places[hit]]
            open_rows, base = open_rows[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each key's ids; -1 for keys that are not stored."""
        prints = mixed(np.asarray(keys, np.int64).view(np.uint64))
        slots = self._slots(prints)
        stored = slots >= 0
        stored[stored] = self.fingerprints[slots[stored]] == prints[stored]
        return np.where(stored, self.begins[slots], -1) if len(self.begins) else slots, np.where(stored, self.ends[slots], -1) if len(self.ends) else slots

    def keys(self) -> np.ndarray:
        """All stored keys, ascending."""
        value = self.fingerprints
        for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
            value = value ^ (value >> np.uint64(shift)) ^ (value >> np.uint64(min(2 * shift, 63))) * np.uint64(2 * shift < 64)
            value = value * np.uint64(pow(factor, -1, 1 << 64))
        return np.sort(value.view(np.int64))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=np.packbits(self.bits), fingerprints=self.fingerprints, begins=self.begins, ends=self.ends)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> KeyIndex:
        held = np.load(io.BytesIO(data))
        bits = np.unpackbits(held["bits"], count=int(held["sizes"].sum())).astype(bool)
        return cls(held["sizes"], bits, held["fingerprints"], held["ends"], held["begins"])


def id_width(tokenizer: str) -> str:
    """Two bytes an id where the vocabulary allows it, else four."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def write_id_files(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", plain_text: bool = False
) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write shards in ascending key order.

    ``tokenizer`` is the JSON text of a tokenizer. Returns one row per shard:
    ``path`` without its ending, ``first_key``, ``ids``. A null text counts
    as empty and has the end id alone. Rows that share a key lie side by side
    and answer as one entry; null keys do so too, before all others. An empty
    table gives no shards.
    """
    folder, width = work_dir(docs.sparkSession, "token-ids"), id_width(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer, width, plain_text), np.array([end_id], width).tobytes()
        files, place = file_system(folder)
        name = f"part-{uuid.uuid4().hex}"
        keys, sizes, out = [], [], None
        for batch in batches:
            if out is None:
                files.create_dir(place, recursive=True)
                out = files.open_output_stream(f"{place}/{name}.ids")
            for value in batch.column(1):
                packed = encoder.encode(value.as_py() or "") + end
                sizes.append(len(packed))
                out.write(packed)
            keys.append(batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        ends = np.cumsum(np.array(sizes, np.int64)) // int(width[2])
        every = np.concatenate(keys)
        last = np.flatnonzero(np.append(every[1:] != every[:-1], True))
        index = KeyIndex.build(every[last], np.concatenate([[0], ends[last][:-1]]), ends[last])
        with files.open_output_stream(f"{place}/{name}.index") as target:
            target.write(index.dump())
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_key": int(every[0]), "ids": int(ends[-1])}])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return save(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, SHARD_TYPES), "token-id-shards")


def write_flat_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts into plain id files, one for each part of the table, without moving texts or keeping an index.

    ``end_id`` closes every document and stands nowhere else. Returns one row
    per document: ``file`` (the number of the part), ``path`` without its
    ending, ``document`` (its place in the file, from 0) and ``key``. A null
    text counts as empty; null and repeated keys are kept as they are.
    """
    folder, width = work_dir(docs.sparkSession, "flat-ids"), id_width(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer, width, True), np.array([end_id], width).tobytes()
        number, path, written, out = TaskContext.get().partitionId(), f"{folder}/part-{uuid.uuid4().hex}", 0, None
        for batch in (b for b in batches if b.num_rows):
            out = out or new_file(f"{path}.ids")
            for value in batch.column(1):
                out.write(encoder.encode(value.as_py() or "") + end)
            places = pa.array(np.arange(written, written + batch.num_rows))
            written += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * batch.num_rows, pa.int64()), pa.array([path] * batch.num_rows), places, batch.column(0)], ["file", "path", "document", "key"]
            )
        if out:
            out.close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return save(rows.mapInArrow(write, "file long, path string, document long, key long"), "flat-id-documents")


def new_file(path: str) -> pa.NativeFile:
    """A file for writing, with its folder made where the file system has folders."""
    files, place = file_system(path)
    files.create_dir(os.path.dirname(place), recursive=True)
    return files.open_output_stream(place)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the place there; a path without a scheme is a local one."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def open_file(path: str) -> pa.NativeFile:
    """A shard file for reading, on any file system that Arrow knows."""
    files, place = file_system(path)
    return files.open_input_file(place)


def read_id_files(shards: DataFrame, width: str) -> DataFrame:
    """Every stored document, looked up by key: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in key order, and the
    checksum covers its ids as little-endian 32-bit integers.
    """
    before = F.coalesce(F.sum("ids").over(Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p, s) for batch in batches for p, s in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            with open_file(f"{path}.index") as source:
                index = KeyIndex.load(source.read())
            keys = index.keys()
            begins, ends = index.find(keys)
            with open_file(f"{path}.ids") as source:
                ids = np.frombuffer(source.read(), width)
            sums = [zlib.crc32(ids[b:e].astype("<u4").tobytes()) for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=keys == NO_KEY), pa.array(start + begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                ["key", "start", "n_tokens", "ids_crc32"],
            )

    placed = save(shards.select("path", before.alias("start")), "token-id-starts")
    spread = placed.repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
