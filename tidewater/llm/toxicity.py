"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score is a logistic function of weights of the words in it, and a
document's score is the noisy-or of its sentences: the chance that at least
one is toxic. Fitting needs only document labels, yet the fitted weights also
point at the offending sentences. A term that a document repeats weighs more,
as a word that is harmless once may not be when it keeps coming back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.tables import bounded_sample, save

TRAINING_ROWS = 3_000
MAX_TERMS = 4096
PREFIXES = (4, 5, 6)
CACHED_WORDS = 200_000

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


def terms(word: str) -> Iterator[str]:
    """The word in lower case, marked as whole, and its longer beginnings."""
    word = word.lower()
    yield f"={word}"
    for size in PREFIXES:
        if len(word) >= size:
            yield word[:size]


def again(term: str) -> str:
    """The term that stands beside ``term`` wherever a document holds it more than once."""
    return f"{term}+"


def marked_terms(found: Iterable[str], counts: Counter[str]) -> set[str]:
    """``found`` and, for what ``counts`` has more than once in the document, the marks of that."""
    found = set(found)
    return found | {again(term) for term in found if counts[term] > 1}


@dataclass
class ToxicityModel:
    """Term weights, the bias of a sentence, and the chance left for a document without any term."""

    weights: dict[str, float]
    bias: float
    leak: float
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "leak": self.leak, "_known": {}}

    def known_terms(self, word: str) -> tuple[str, ...]:
        """Terms with a weight in one blank-separated piece of text."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            found = tuple(t for part in WORD.findall(word) for t in terms(part) if t in self.weights or again(t) in self.weights)
            self._known[word] = found
        return found

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of each sentence that holds a known term."""
        counts = Counter(term for word in text.split() for term in self.known_terms(word))
        spans = []
        for match in SENTENCE.finditer(text):
            found = [term for word in match[0].split() for term in self.known_terms(word)]
            if found:
                total = sum(self.weights.get(term, 0.0) for term in marked_terms(found, counts))
                spans.append((*match.span(), float(1 / (1 + np.exp(-(self.bias + total))))))
        return spans

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        if not text or not any(map(self.known_terms, set(text.split()))):
            return self.leak, []
        spans = self.sentences(text)
        clean = (1 - self.leak) * np.prod([1 - s for _, _, s in spans])
        return float(1 - clean), spans


def term_counts(text: str) -> Counter[str]:
    return Counter(term for word in WORD.findall(text) for term in terms(word))


def document_terms(labelled: DataFrame) -> DataFrame:
    """``label`` and the distinct terms of each document of ``labelled(id, text, label)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 100) for b in lean(batches) for at in range(0, b.num_rows, 100)):
            found = [list(marked_terms(counts, counts)) for counts in map(term_counts, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(found, pa.list_(pa.string()))], ["label", "terms"])

    return labelled.mapInArrow(cut, "label int, terms array<string>")


def telling_sentences(labelled: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``id``, ``label`` and the terms of each sentence that holds a term of ``vocabulary``."""
    wanted = frozenset(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            rows = []
            for row, text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = term_counts(text)
                if not wanted.isdisjoint(marked_terms(counts, counts)):
                    found = (sorted(marked_terms(term_counts(sentence), counts) & wanted) for sentence in SENTENCE.findall(text))
                    rows += [{"id": row, "label": label, "terms": x} for x in found if x]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("label", pa.int32()), ("terms", pa.list_(pa.string()))]))

    return labelled.mapInArrow(cut, "id long, label int, terms array<string>")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int = TRAINING_ROWS, max_terms: int = MAX_TERMS
) -> ToxicityModel:
    """Fit on texts of ``docs``, at most ``rows`` of each label 0 and 1 that ``labels(key, label)`` gives.

    The sample is drawn by a hash of the key before any text is read, so only
    its keys travel. Spark counts the documents of each label that hold a
    term; the ``max_terms`` terms that most favour toxic documents are kept.
    The sentences that hold one of them are few and short, and the noisy-or
    weights are fitted to them with numpy. Rows with a null key, label or text
    are left out; keys may have any type. Without toxic rows every score is
    the same small number.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropDuplicates(["_key"])
    known = save(docs.select(F.col(key).alias("_key")).distinct().join(known.filter("label in (0, 1)"), "_key"), "toxicity-labels")
    keys = [bounded_sample(known.filter(F.col("label") == value), "_key", rows) for value in (0, 1)]
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).filter("text is not null")
    sample = texts.join(F.broadcast(keys[0].unionByName(keys[1])), "_key")
    chosen = save(sample.select(F.monotonically_increasing_id().alias("id"), "text", "label"), "toxicity-sample")
    chosen = chosen.repartition(chosen.sparkSession.sparkContext.defaultParallelism)
    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    held = (
        document_terms(chosen).select("label", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    )
    odds = F.log((F.col("bad") + 0.1) / (toxic + 0.2)) - F.log((F.col("good") + 0.1) / (clean + 0.2))
    best = held.filter("bad > 1").withColumn("odds", odds).filter("odds > 2").orderBy(F.desc(F.col("bad") * F.col("odds")), "term")
    vocabulary = [r["term"] for r in best.select("term").limit(max_terms).collect()]
    return _fit_noisy_or(telling_sentences(chosen, vocabulary).collect(), vocabulary, toxic, 0.5 / (toxic + clean + 1))


def _fit_noisy_or(sentences, vocabulary: list[str], toxic: int, leak: float, steps: int = 400) -> ToxicityModel:
    """Gradient ascent (Adam) on the likelihood of the document labels."""
    if not sentences:
        return ToxicityModel({}, 0.0, leak)
    place = {term: k for k, term in enumerate(vocabulary)}
    documents = {row: k for k, row in enumerate(dict.fromkeys(s["id"] for s in sentences))}
    of = np.array([documents[s["id"]] for s in sentences])
    label = np.zeros(len(documents))
    label[of] = [s["label"] for s in sentences]
    line = np.repeat(np.arange(len(sentences)), [len(s["terms"]) for s in sentences])
    term = np.array([place[t] for s in sentences for t in s["terms"]])
    leak = max(leak, (toxic - label.sum()) / (toxic + 1) * 0.05)
    values = np.zeros(len(vocabulary) + 1)
    values[-1] = -2.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = 1 / (1 + np.exp(-(values[-1] + np.bincount(line, values[term], len(sentences)))))
        clean = np.bincount(of, np.log1p(-np.minimum(scores, 1 - 1e-9)), len(documents)) + np.log1p(-leak)
        chance = -np.expm1(clean)
        pull = scores * (label / np.maximum(chance, 1e-9) * np.exp(clean) - (1 - label))[of]
        slope = np.append(np.bincount(term, pull[line], len(vocabulary)), pull.sum()) - 0.02 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({t: float(values[k]) for t, k in place.items()}, float(values[-1]), float(leak))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """``score`` from 0 to 1 and ``sentences``, the spans that hold a known term with their scores.

    Offsets count characters from 0, ends exclusive. A null or empty text has
    the model's lowest score and no spans.
    """

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for batch in lean(batches):
            found = [model.score(value.as_py()) for value in batch]
            spans = pa.array([[dict(zip(("start", "end", "score"), s, strict=True)) for s in spans] for _, spans in found], pa.list_(span))
            yield pa.StructArray.from_arrays([pa.array([score for score, _ in found], pa.float64()), spans], ["score", "sentences"])

    return judge(text)
