"""SentencePiece encoding and decoding with forward states shared between words.

Text is marked (a blank becomes ``▁``) and cut into words that start with their
marks, and between letters and symbols, as far as the model has no piece that
joins them. No piece reaches over such a cut. The distinct new words of a batch
are sorted, which lists them as a depth-first walk of their trie, and every word
starts from the forward states of the beginning it shares with the one before.

The state of a beginning is its last piece. Unigram models take the piece with
the best total score. Byte-pair models take the one piece that merging would
leave there: of all ways to end a text, exactly one has a last piece that does
not merge with the piece before it. So both kinds get the library's own ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from tidewater.llm.memory import lean

MARK = "▁"
CACHED_WORDS = 500_000
LONGEST_CACHED = 48
CACHED_PAIRS = 500_000
#: Texts whose words, ids and decoded text a task holds at a time.
TEXTS_AT_ONCE = 256
UNIGRAM = 1
NORMAL, UNKNOWN, BYTE = 1, 2, 6

#: A piece that may come next: its length, itself, and whether it can stand behind each piece met so far.
Option = tuple[int, str, dict[str, bool]]
#: What a text's end leaves to the next letter: the beginning of longer pieces, and the pieces that end it.
Ending = tuple[str, list[Option]]
#: One merge of a text: its cost, and the first and the last part before it.
Merge = tuple[float, str, str]


class Pieces:
    """The pieces of a SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        self.processor = SentencePieceProcessor(model_proto=model)
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next((k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN), 0)
        self.beginnings = {piece[:end] for piece in self.ids for end in range(1, len(piece))}
        self.words = self._word_pattern()
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.raw = pa.array([self._raw(p) for p in proto.pieces], pa.binary())
        self.packed = {piece: k.to_bytes(4, "little") for piece, k in self.ids.items()}
        self.endings: dict[str, Ending] = {}
        self.options: dict[str, Option] = {}
        self.pairs = 0
        self.merges: dict[str, list[Merge] | None] = {}
        self.known: dict[str, bytes] = {}

    def _raw(self, piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return {NORMAL: piece.piece, UNKNOWN: " \u2047 "}.get(piece.type, "").encode()

    def _word_pattern(self) -> re.Pattern:
        """Matches marks with the letters or the symbols behind them. A letter that a piece joins with a symbol counts as a symbol."""
        pairs = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        pairs = [pair for pair in pairs if MARK not in pair]
        symbols = {letter for pair in pairs for letter in pair if not re.match(r"\w", letter)}
        reached = 0
        while reached < len(symbols):
            reached = len(symbols)
            symbols.update(*(pair for pair in pairs if not symbols.isdisjoint(pair)))
        joined = "".join(map(re.escape, sorted(letter for letter in symbols if re.match(r"\w", letter))))
        others = f"(?:[^\\w{MARK}]|[{joined}])+" if joined else f"[^\\w{MARK}]+"
        return re.compile(f"{MARK}*[^\\W{joined}]+|{MARK}*{others}|{MARK}+")

    def _merges(self, text: str) -> list[Merge] | None:
        """How byte-pair merging joins ``text``: the best-scored neighbours first, leftmost on ties; None if parts remain."""
        parts, merges = list(text), []
        while len(parts) > 1:
            joined = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return None
            cost, k = min(joined)
            merges.append((cost, parts[0], parts[-1]))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [*merges, (inf, text, text)]

    def stay_apart(self, one: str, two: str) -> bool:
        """Whether merging the joined text of two pieces leaves just these two.

        Each is merged as if alone, the cheaper merge of both first, until a merge across their border comes before.
        """
        for piece in (one, two):
            if piece not in self.merges:
                self.merges[piece] = self._merges(piece)
        left, right = self.merges[one], self.merges[two]
        if left is None or right is None:
            return False
        at = to = 0
        while True:
            (cost, _, end), (later, start, _) = left[at], right[to]
            across = -self.scores.get(end + start, -inf)
            if across < cost and across <= later:
                return False
            if cost == later == inf:
                return True
            if cost <= later:
                at += 1
            else:
                to += 1

    def _option(self, piece: str) -> Option:
        if piece not in self.options:
            self.options[piece] = len(piece), piece, {"": True}
            if piece not in self.packed:
                unknown = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
                self.packed[piece] = np.array(unknown, "<i4").tobytes()
        return self.options[piece]

    def _forget(self) -> None:
        self.endings.clear()
        self.options.clear()
        self.merges.clear()
        self.pairs = 0

    def ends(self, tail: str) -> Ending:
        """The part of ``tail`` that longer pieces may still start with, and the pieces that end it, longest first."""
        if len(self.endings) >= CACHED_PAIRS:
            self._forget()
        starts = range(len(tail))
        options = [self._option(tail[k:]) for k in starts if tail[k:] in self.ids or k == len(tail) - 1]
        found = next((tail[k:] for k in starts if tail[k:] in self.beginnings), ""), options
        self.endings[tail] = found
        return found

    def _merged_end(self, options: list[Option], lasts: list[str], totals: list[float]) -> str:
        """The one last piece that merging leaves."""
        for length, piece, behind in options:
            last = lasts[-length]
            apart = behind.get(last)
            if apart is None:
                if self.pairs >= CACHED_PAIRS:
                    self._forget()
                apart = behind[last] = self.stay_apart(last, piece)
                self.pairs += 1
            if apart:
                return piece
        raise ValueError(f"no piece ends {lasts[-1] + options[-1][1]!r}")

    def _best_end(self, options: list[Option], lasts: list[str], totals: list[float]) -> str:
        """The last piece of the best-scored way to cut the text, whose total joins ``totals``."""
        ways = [totals[-length] + self.scores.get(piece, self.unknown_score) for length, piece, _ in options]
        totals.append(max(ways))
        return options[ways.index(totals[-1])][1]

    def _ids(self, word: str, lasts: list[str]) -> bytes:
        """Packed ids of ``word``, whose beginnings end with the pieces ``lasts``."""
        found, end = [], len(word)
        while end:
            piece = lasts[end]
            found.append(self.packed[piece])
            end -= len(piece)
        return b"".join(reversed(found))

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed 32-bit ids of each word, from one depth-first walk over the words' trie."""
        found, previous, tails, lasts, totals = {}, "", [""], [""], [0.0]
        extend = self._best_end if self.unigram else self._merged_end
        endings = self.endings
        for word in sorted(words):
            shared = 0
            for letter, before in zip(word, previous):
                if letter != before:
                    break
                shared += 1
            del tails[shared + 1 :], lasts[shared + 1 :], totals[shared + 1 :]
            tail = tails[-1]
            for letter in word[shared:]:
                tail, options = endings.get(tail + letter) or self.ends(tail + letter)
                lasts.append(extend(options, lasts, totals))
                tails.append(tail)
            found[word] = self._ids(word, lasts)
            previous = word
        return found

    def encode(self, texts: list[str], remembered: int = CACHED_WORDS) -> list[bytes]:
        """Packed 32-bit ids of each text, remembering up to ``remembered`` words, pairs and endings for later calls."""
        cut = [self.words.findall(self.processor.normalize(text)) for text in texts]
        found = {word: self.known.get(word) for word in set().union(*cut)}
        fresh = self.encode_words(word for word, ids in found.items() if ids is None)
        found.update(fresh)
        if len(self.known) < remembered:
            self.known.update((word, ids) for word, ids in fresh.items() if len(word) <= LONGEST_CACHED)
        if max(self.pairs, len(self.endings)) > remembered:
            self._forget()
        packed = [b"".join(map(found.__getitem__, words)) for words in cut]
        return packed if self.bytes else [self._one_unknown(ids) for ids in packed]

    def _one_unknown(self, packed: bytes) -> bytes:
        """``packed`` ids in which unknown letters in a row share one id."""
        ids = np.frombuffer(packed, "<i4")
        return ids[np.append(True, (ids[1:] != self.unknown) | (ids[:-1] != self.unknown))[: len(ids)]].tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list gives an empty text."""
        start, end = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        pieces = self.raw.take(ids.values.slice(start, end - start))
        texts = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, start), pieces), b"")
        texts = pc.if_else(ids.is_valid(), texts, b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
        texts = pc.replace_substring(texts, MARK, " ")
        return pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1) if self.prefixed else texts


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """One model per worker process, so that tasks share the words it remembers."""
    return Pieces(model)


def _blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches`` in order, at most ``TEXTS_AT_ONCE`` at a time."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _id_lists(model: bytes, texts: pa.Array, remembered: int) -> pa.ListArray:
    """Piece ids of an Arrow column of texts."""
    packed = pieces(model).encode([t or "" for t in texts.to_pylist()], remembered)
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_pieces(model: bytes, text: Column, remembered: int = CACHED_WORDS) -> Column:
    """Piece ids of whole texts. A null or empty text has none.

    Each worker process remembers the ids of up to ``remembered`` words, at
    about 250 bytes each; fewer cost time and change no result.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in lean(_blocks(batches)):
            yield _id_lists(model, block, remembered)

    return encode(text)


def decode_pieces(model: bytes, ids: Column) -> Column:
    """The text that piece ids stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in lean(_blocks(batches)):
            yield pieces(model).decode(block)

    return decode(ids)


def encode_and_decode(model: bytes, text: Column, remembered: int = CACHED_WORDS) -> Column:
    """``ids`` as ``encode_pieces`` gives them and ``text``, decoded from these ids.

    Both come from one pass, so a task needs one worker process and one copy of the model, not two.
    """

    @F.arrow_udf("ids array<int>, text string")
    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in lean(_blocks(batches)):
            ids = _id_lists(model, block, remembered)
            yield pa.StructArray.from_arrays([ids, pieces(model).decode(ids)], ["ids", "text"])

    return recode(text)
